"""DuckDB reference queries for the exact results of :mod:`shelfwise.plans.prediction`."""

from shelfwise.plans.sales_sql import SALES_GLOBAL_TOTAL

_SPLIT_EXPR = "if(md5('42|' || sales_rank) < 'cccccccd', 'train', 'test') AS side"

SALES_TRAIN_TEST_SPLIT = f"SELECT sales_rank, {_SPLIT_EXPR} FROM game_sales"

USABLE_LISTINGS = f"""
SELECT sales_rank, platform, release_year, genre, publisher, global_sales, {_SPLIT_EXPR}
FROM ({SALES_GLOBAL_TOTAL})
WHERE platform || release_year || genre || publisher || global_sales IS NOT NULL"""

_LABELS_CTE = f"""
usable AS ({USABLE_LISTINGS}),
attributes(block, attribute) AS (
    VALUES (1, 'platform'), (2, 'release_year'), (3, 'genre'), (4, 'publisher')
),
stacked AS (
    SELECT sales_rank, side, global_sales, block, attribute,
        [platform, release_year, genre, publisher][block] AS label
    FROM usable, attributes
),
labels AS (
    SELECT block, attribute, label, count(*) AS n_rows, avg(global_sales) AS mean_sales,
        row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, label) - 1 AS label_index,
        count(*) OVER (PARTITION BY block) - 1 AS width
    FROM stacked WHERE side = 'train' GROUP BY block, attribute, label
),
known AS (
    SELECT * FROM stacked JOIN labels USING (block, attribute, label)
    QUALIFY count(*) OVER (PARTITION BY sales_rank) = 4
)"""

SALES_CATEGORY_INDEX = f"""
WITH {_LABELS_CTE}
SELECT attribute, label, n_rows, label_index::INTEGER AS label_index FROM labels"""

SALES_FEATURE_LEGEND = f"""
WITH {_LABELS_CTE}
SELECT attribute, label, (count(*) OVER () - 4)::INTEGER AS vector_size,
    if(label_index < width, row_number() OVER (ORDER BY block, label_index) - block, NULL)::INTEGER
        AS "position"
FROM labels"""

SALES_FEATURE_VECTORS = f"""
WITH {_LABELS_CTE}
SELECT sales_rank, side, global_sales, vector_size,
    max("position") FILTER (block = 1) AS platform_position,
    max("position") FILTER (block = 2) AS year_position,
    max("position") FILTER (block = 3) AS genre_position,
    max("position") FILTER (block = 4) AS publisher_position
FROM known JOIN ({SALES_FEATURE_LEGEND}) USING (attribute, label)
GROUP BY sales_rank, side, global_sales, vector_size"""

SALES_BASELINE_RMSE = f"""
WITH {_LABELS_CTE},
misses AS (
    SELECT attribute AS predictor, mean_sales - global_sales AS miss FROM known WHERE side = 'test'
    UNION ALL
    SELECT 'mean', (SELECT avg(global_sales) FROM usable WHERE side = 'train') - global_sales
    FROM known WHERE side = 'test' AND block = 1
)
SELECT predictor, count(miss) AS scored_rows, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT attribute AS predictor FROM attributes UNION SELECT 'mean')
LEFT JOIN misses USING (predictor) GROUP BY predictor"""

SALES_ATTRIBUTE_EFFECTS = f"""
WITH {_LABELS_CTE},
centred AS (
    SELECT attribute, label, global_sales, avg(global_sales) OVER () AS overall,
        avg(global_sales) OVER (PARTITION BY attribute, label) AS own
    FROM stacked
)
SELECT attribute, count(label) AS n_rows, count(DISTINCT label) AS n_labels,
    CASE WHEN min(global_sales) < max(global_sales)
        THEN sum((own - overall) ** 2) / sum((global_sales - overall) ** 2)
    END AS explained_share
FROM attributes LEFT JOIN centred USING (attribute) GROUP BY attribute"""
