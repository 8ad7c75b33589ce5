"""DuckDB reference queries for :mod:`shelfwise.plans.loading`."""

FIELDS_CTE = r"""
split AS (
    SELECT *, list_transform(
        CASE WHEN dataset = 'sales'
            THEN regexp_extract_all(line_text || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)
            ELSE regexp_extract_all(line_text || ';', '("(?:\\"|[^"])*"|[^;]*);', 1)
        END,
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END
    ) AS fields
    FROM csv_lines WHERE trim(line_text, ' ') <> ''
),
headers AS (
    SELECT file_name, min(line_no) AS header_line, arg_min(fields, line_no) AS names
    FROM split GROUP BY file_name
),
data AS (
    SELECT *, list_transform(names, lambda name: lower(name)) AS folded
    FROM split JOIN headers USING (file_name) WHERE line_no > header_line
)"""

# Required columns per dataset, as (source header, target column, SQL type).
REQUIRED_COLUMNS = {
    "sales": [
        ("Rank", "sales_rank", "BIGINT"),
        ("Name", "game_name", "VARCHAR"),
        ("Platform", "platform", "VARCHAR"),
        ("Year", "release_year", "VARCHAR"),
        ("Genre", "genre", "VARCHAR"),
        ("Publisher", "publisher", "VARCHAR"),
        ("NA_Sales", "na_sales", "DOUBLE"),
        ("EU_Sales", "eu_sales", "DOUBLE"),
        ("JP_Sales", "jp_sales", "DOUBLE"),
        ("Other_Sales", "other_sales", "DOUBLE"),
    ],
    "ratings": [
        ("UserID", "user_id", "VARCHAR"),
        ("ISBN", "isbn", "VARCHAR"),
        ("BookRating", "book_rating", "INTEGER"),
    ],
    "books": [
        ("ISBN", "isbn", "VARCHAR"),
        ("BookTitle", "book_title", "VARCHAR"),
        ("BookAuthor", "book_author", "VARCHAR"),
        ("YearOfPublication", "year_of_publication", "INTEGER"),
        ("Publisher", "publisher", "VARCHAR"),
        ("ImageURLS", "image_url_s", "VARCHAR"),
        ("ImageURLM", "image_url_m", "VARCHAR"),
        ("ImageURLL", "image_url_l", "VARCHAR"),
    ],
    "users": [
        ("UserID", "user_id", "VARCHAR"),
        ("Location", "user_location", "VARCHAR"),
        ("Age", "age", "VARCHAR"),
    ],
}


def _field_sql(header: str) -> str:
    return f"nullif(fields[list_position(folded, '{header.lower()}')], '')"


def is_valid_number(expr: str, sql_type: str) -> str:
    """Return a SQL predicate that checks whether ``expr`` is a valid number of ``sql_type``."""
    pattern = r"[+-]?[0-9]+(\.[0-9]+)?" if sql_type == "DOUBLE" else "[+-]?[0-9]+"
    return f"(regexp_full_match({expr}, '{pattern}') AND TRY_CAST({expr} AS {sql_type}) NOTNULL)"


def _loadable_predicate(dataset: str) -> str:
    predicates = [f"dataset = '{dataset}'"]
    for header, _, sql_type in REQUIRED_COLUMNS[dataset]:
        predicates.append(f"list_contains(folded, '{header.lower()}')")
        if sql_type != "VARCHAR":
            predicates.append(
                f"({_field_sql(header)} IS NULL OR {is_valid_number(_field_sql(header), sql_type)})"
            )
    return " AND ".join(predicates)


def _build_load_query(dataset: str) -> str:
    select_list = ", ".join(
        f"TRY_CAST({_field_sql(header)} AS {sql_type}) AS {column}"
        for header, column, sql_type in REQUIRED_COLUMNS[dataset]
    )
    return f"""
WITH {FIELDS_CTE}
SELECT file_name, line_no, {select_list} FROM data WHERE {_loadable_predicate(dataset)}"""


LOAD_SALES_FILES = _build_load_query("sales")
LOAD_RATING_FILES = _build_load_query("ratings")
LOAD_BOOK_FILES = _build_load_query("books")
LOAD_USER_FILES = _build_load_query("users")

_REQUIRED_NAMES = ", ".join(
    f"('{dataset}', {[header for header, _, _ in columns]})"
    for dataset, columns in REQUIRED_COLUMNS.items()
)

FILE_LOAD_REPORT = f"""
WITH {FIELDS_CTE},
layouts(dataset, required) AS (VALUES {_REQUIRED_NAMES}),
counts AS (
    SELECT file_name, count(*) AS lines, count(*) FILTER (len(fields) <> len(names)) AS ragged,
        count(*) FILTER ({" OR ".join(map(_loadable_predicate, REQUIRED_COLUMNS))}) AS loaded
    FROM data GROUP BY file_name
),
files AS (
    SELECT *, list_transform(coalesce(names, []), lambda name: lower(name)) AS folded
    FROM (SELECT DISTINCT file_name, dataset FROM csv_lines)
    JOIN layouts USING (dataset) LEFT JOIN headers USING (file_name)
)
SELECT file_name, dataset,
    nullif(array_to_string(
        list_filter(required, lambda name: NOT list_contains(folded, lower(name))), ','
    ), '') AS missing_columns,
    coalesce(lines, 0) AS data_lines, coalesce(ragged, 0) AS ragged_lines,
    coalesce(lines - loaded, 0) AS rejected_lines, coalesce(loaded, 0) AS loaded_lines
FROM files LEFT JOIN counts USING (file_name)"""

INFER_FILE_SCHEMAS = f"""
WITH {FIELDS_CTE},
header_fields AS (
    SELECT file_name, generate_subscripts(names, 1)::INTEGER AS column_no,
        unnest(names) AS column_name
    FROM headers
),
cells AS (
    SELECT file_name, column_no, column_name, nullif(fields[column_no], '') AS cell
    FROM header_fields LEFT JOIN data USING (file_name)
)
SELECT file_name, column_no, column_name,
    CASE
        WHEN bool_and({is_valid_number("cell", "INTEGER")}) FILTER (cell NOTNULL) THEN 'int'
        WHEN bool_and({is_valid_number("cell", "BIGINT")}) FILTER (cell NOTNULL) THEN 'bigint'
        WHEN bool_and({is_valid_number("cell", "DOUBLE")}) FILTER (cell NOTNULL) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS n_values,
    if(inferred_type = 'string', 0, count(*) FILTER (regexp_matches(cell, '^0[0-9]'))) AS zeros_lost
FROM cells GROUP BY file_name, column_no, column_name"""
