"""Feature engineering for sales listings: train/test split, label encoding and mean baselines."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from shelfwise.functions.hashing import DEFAULT_SEED, TRAIN_FRACTION, in_training_split
from shelfwise.functions.nulls import all_not_null
from shelfwise.functions.sales import ATTRIBUTES, MILLION, REGIONS, to_units
from shelfwise.operators.joins import lookup
from shelfwise.operators.ranking import with_row_number
from shelfwise.operators.sales import with_global_sales

POSITION_COLUMNS = {
    "platform": "platform_position",
    "release_year": "year_position",
    "genre": "genre_position",
    "publisher": "publisher_position",
}


def filter_complete_listings(sales: DataFrame) -> DataFrame:
    """Keep listings with no null attributes or regional sales, and add ``global_sales``."""
    return with_global_sales(sales.filter(all_not_null(*ATTRIBUTES, *REGIONS)))


def with_train_test_split(
    sales: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``side`` column (``train`` or ``test``), assigned deterministically by sales rank."""
    is_train = in_training_split("sales_rank", share=train_fraction, seed=seed)
    return sales.withColumn("side", when(is_train, "train").otherwise("test"))


def split(
    sales: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Split the complete listings into training and test sets."""
    listings = filter_complete_listings(sales)
    is_train = in_training_split("sales_rank", share=train_fraction, seed=seed)
    return listings.filter(is_train), listings.filter(~is_train)


def rmse(prediction: Column) -> Column:
    """Return an aggregate expression for the root mean squared error against ``global_sales``."""
    return sqrt(avg(F.pow(prediction - col("global_sales"), 2)))


def is_scorable() -> Column:
    """Return a predicate for rows with no unseen labels. Use after :meth:`LabelEncoding.index`."""
    return all_not_null(*(f"{attribute}_index" for attribute in ATTRIBUTES))


def aggregate_listings(listings: DataFrame) -> DataFrame:
    """Group complete listings by all attributes, computing ``n_rows`` and total ``units``."""
    return listings.groupBy(*ATTRIBUTES).agg(
        count("*").alias("n_rows"), F.sum(to_units("global_sales")).alias("units")
    )


def to_singleton_groups(listings: DataFrame) -> DataFrame:
    """Represent each complete listing as a single-row group with ``n_rows`` and ``units``."""
    units = to_units("global_sales").alias("units")
    return listings.select(*ATTRIBUTES, "sales_rank", lit(1).alias("n_rows"), units)


def _group_by_label(df: DataFrame, *value_cols: str) -> GroupedData:
    unpivoted = df.unpivot(list(value_cols), list(ATTRIBUTES), "attribute", "label")
    return unpivoted.groupBy("attribute", "label")


@dataclass(frozen=True)
class LabelEncoding:
    """Zero-based indices for training labels, ordered by descending frequency, then by code point.

    The ordering matches ``StringIndexer``, but the vocabulary is stored in the ``labels`` DataFrame
    and joined to the input, so it does not have to fit in a single process's memory.
    """

    labels: DataFrame
    sizes: dict[str, int]
    train_rows: int
    mean_sales: float | None

    @classmethod
    def fit(cls, train: DataFrame) -> "LabelEncoding":
        """Fit the encoding on complete listings."""
        return cls.fit_pooled(to_singleton_groups(train))

    @classmethod
    def fit_pooled(cls, groups: DataFrame) -> "LabelEncoding":
        """Fit the encoding on the output of :func:`aggregate_listings`."""
        counts = _group_by_label(groups, "n_rows", "units").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("units").alias("units")
        )
        return cls.from_table(
            with_row_number(counts, ["attribute", desc("n_rows"), "label"])
        )

    @classmethod
    def from_table(cls, labels: DataFrame) -> "LabelEncoding":
        """Restore the encoding from a stored ``labels`` table, collecting one row per attribute."""
        attribute_stats = labels.groupBy("attribute").agg(
            count("*").alias("size"),
            F.min("place").alias("start"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("units").alias("units"),
        )
        sizes = dict.fromkeys(ATTRIBUTES, 0)
        start = lit(0)
        train_rows = 0
        mean_sales = None
        for stats in attribute_stats.collect():
            sizes[stats.attribute] = stats.size
            start = when(col("attribute") == stats.attribute, stats.start).otherwise(
                start
            )
            train_rows = stats.n_rows
            mean_sales = stats.units / MILLION / stats.n_rows
        indexed = labels.withColumn("label_index", (col("place") - start).cast("int"))
        return cls(indexed, sizes, train_rows, mean_sales)

    def blocks(self, drop_last: bool = True) -> dict[str, range]:
        """Return each attribute's range of feature indices, optionally dropping its last label."""
        widths = [max(self.sizes[attribute] - drop_last, 0) for attribute in ATTRIBUTES]
        ends = accumulate(widths)
        return {
            name: range(end - width, end)
            for name, width, end in zip(ATTRIBUTES, widths, ends)
        }

    def index(self, df: DataFrame) -> DataFrame:
        """Add ``<attribute>_index`` and ``<attribute>_mean`` columns, null for unseen labels."""
        mean = col("units") / MILLION / col("n_rows")
        for attribute in ATTRIBUTES:
            vocabulary = self.labels.filter(col("attribute") == attribute)
            vocabulary = vocabulary.select("label", "label_index", mean)
            names = attribute, f"{attribute}_index", f"{attribute}_mean"
            df = lookup(df, vocabulary.toDF(*names), [attribute], "left")
        return df

    def with_positions(self, indexed: DataFrame) -> DataFrame:
        """Add ``vector_size`` and each attribute's one-hot position (null for its last label)."""
        blocks = self.blocks()
        columns = {"vector_size": lit(sum(map(len, blocks.values())))}
        for attribute, block in blocks.items():
            index = col(f"{attribute}_index")
            columns[POSITION_COLUMNS[attribute]] = when(
                index < len(block), index + block.start
            )
        return indexed.withColumns(columns)

    def with_features(self, scorable: DataFrame, drop_last: bool = True) -> DataFrame:
        """Add a sparse one-hot ``features`` vector. All rows must be indexed and scorable."""
        varying_attributes = [
            attribute for attribute in ATTRIBUTES if self.sizes[attribute] > 1
        ]
        index_cols = [f"{attribute}_index" for attribute in varying_attributes]
        feature_cols = [f"{attribute}_part" for attribute in varying_attributes]
        if varying_attributes:
            # Set the cardinality in the column metadata so the encoder can fit without a scan.
            for attribute, index_col in zip(varying_attributes, index_cols):
                nominal = {"type": "nominal", "num_vals": self.sizes[attribute]}
                scorable = scorable.withMetadata(index_col, {"ml_attr": nominal})
            encoder = OneHotEncoder(
                inputCols=index_cols, outputCols=feature_cols, dropLast=drop_last
            )
            encoded = encoder.fit(scorable).transform(scorable)
        else:
            # Regressors reject empty vectors. A constant feature makes them predict the mean.
            feature_cols = ["constant"]
            encoded = scorable.withColumn("constant", lit(0.0))
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        return assembler.transform(encoded).drop(*feature_cols)


def encode_splits(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one-hot positions for both splits and a one-row summary of dropped listing counts."""
    encoding = LabelEncoding.fit(split(sales)[0])
    indexed = encoding.index(with_train_test_split(with_global_sales(sales)))
    has_labels = all_not_null(*ATTRIBUTES)
    has_sales = all_not_null(*REGIONS)
    dropped_counts = indexed.agg(
        count_if(~has_labels).alias("null_label_rows"),
        count_if(has_labels & ~has_sales).alias("null_sales_rows"),
        count_if(has_labels & has_sales & ~is_scorable()).alias("unseen_label_rows"),
    )
    encoded = encoding.with_positions(indexed.filter(has_sales & is_scorable()))
    columns = [
        "sales_rank",
        "side",
        "global_sales",
        "vector_size",
        *POSITION_COLUMNS.values(),
    ]
    return encoded.select(*columns), dropped_counts


def label_positions(encoding: LabelEncoding) -> DataFrame:
    """Map each training label to its ``position`` in the feature vector."""
    index = col("label_index")
    blocks = encoding.blocks()
    positions = [
        when(
            (col("attribute") == attribute) & (index < len(block)), index + block.start
        )
        for attribute, block in blocks.items()
    ]
    return encoding.labels.select(
        "attribute",
        "label",
        lit(sum(map(len, blocks.values()))).alias("vector_size"),
        coalesce(*positions).alias("position"),
    )


def baseline_errors(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the test RMSE of the overall training mean and each attribute's per-label means."""
    encoding = LabelEncoding.fit(train)
    predictors = {"mean": lit(encoding.mean_sales).cast("double")}
    predictors |= {attribute: col(f"{attribute}_mean") for attribute in ATTRIBUTES}
    errors = [rmse(prediction).alias(name) for name, prediction in predictors.items()]
    scored = encoding.index(test).filter(is_scorable())
    summary = scored.agg(count("*").alias("scored_rows"), *errors)
    unpivoted = summary.unpivot("scored_rows", list(predictors), "predictor", "rmse")
    return unpivoted.select("predictor", "scored_rows", "rmse")


def attribute_effects(sales: DataFrame) -> DataFrame:
    """Compute the fraction of sales variance explained by each attribute alone (eta squared)."""
    listings = filter_complete_listings(sales)
    target = col("global_sales")
    sum_of_squares = when(F.min(target) < F.max(target), var_pop(target) * count("*"))
    overall = listings.agg(
        struct(avg(target).alias("mean"), sum_of_squares.alias("spread"))
    ).scalar()
    label_stats = _group_by_label(listings, "global_sales").agg(
        count("*").alias("n"), avg(target).alias("mean")
    )
    label_stats = label_stats.withColumn("overall", overall).withColumn(
        "share", expr("try_divide(n * pow(mean - overall.mean, 2), overall.spread)")
    )

    def summarize_effect(attribute: str) -> Column:
        matches_attribute = col("attribute") == attribute
        explained_share = F.sum(when(matches_attribute, col("share")))
        return struct(
            lit(attribute).alias("attribute"),
            coalesce(F.sum(when(matches_attribute, col("n"))), lit(0)).alias("n_rows"),
            count_if(matches_attribute).alias("n_labels"),
            when(explained_share > 1, 1.0)
            .otherwise(explained_share)
            .alias("explained_share"),
        )

    effects = array(*map(summarize_effect, ATTRIBUTES)).alias("effects")
    return label_stats.agg(effects).select(inline("effects"))
