"""Daily aggregates and age cohorts from the ratings stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    to_date,
    try_divide,
    when,
)

from shelfwise.functions.ratings import UNSCORED, is_valid_score
from shelfwise.operators.grouping import sum_measures
from shelfwise.operators.joins import lookup
from shelfwise.operators.ratings import (
    DEFAULTS,
    Settings,
    cohort_weights,
    filter_positive_ratings,
)
from shelfwise.sources.journal import Batch, append_partitions
from shelfwise.sources.storage import Folder, materialize
from shelfwise.sources.tables import RATING_COLUMNS
from shelfwise.streaming.feeds import FeedJob, first_deliveries


class DailyRatings(FeedJob):
    """Aggregate ratings per book and day, deduplicating by event ID.

    Events that arrive more than ``max_delay`` after their event time go to the ``late_events``
    table instead. Lateness is based on the event's own timestamps rather than a watermark, so it
    does not depend on batch boundaries or file arrival order.
    """

    def __init__(self, folder: Folder, max_delay: str = "24 hours"):
        super().__init__(folder)
        self.max_delay = max_delay

    def update(self, df: DataFrame, batch: Batch) -> None:
        df = first_deliveries(df, "event_id", batch)
        is_late = F.expr(f"arrived_at > rated_at + INTERVAL {self.max_delay}")
        rating = when(~col("withdrawn"), col("book_rating"))
        aggregations = {
            "n_events": count("*"),
            "n_withdrawn": count_if("withdrawn"),
            "n_zero": count_if(rating == UNSCORED),
            "n_scored": count_if(is_valid_score(rating)),
            "score_total": F.sum(when(is_valid_score(rating), rating)),
        }
        counts_df = (
            df.filter(~is_late & isnotnull("isbn"))
            .groupBy("isbn", to_date("rated_at").alias("rating_day"))
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        )
        batch.add(
            "counts",
            counts_df,
            fold=lambda partial_df: sum_measures(partial_df, aggregations),
        )
        batch.add("late_events", df.filter(is_late))

    def result(self) -> DataFrame:
        partial_df = self.journal.read("counts")
        daily_df = sum_measures(
            partial_df, set(partial_df.columns) - {"isbn", "rating_day"}
        )
        mean = try_divide("score_total", "n_scored")
        return daily_df.withColumn("mean_rating", mean).drop("score_total")


class CohortRouting(FeedJob):
    """Append positive ratings, with zeros imputed, to ``cohorts/age_range=<n>`` by user cohort."""

    _SCHEMA = (
        "event_id bigint, age_range int, user_id string, isbn string, book_rating int,"
        " n_matches bigint"
    )

    def __init__(self, folder: Folder, users: DataFrame, settings: Settings = DEFAULTS):
        super().__init__(folder)
        self.cohorts = folder / "cohorts"
        self.weights = materialize(cohort_weights(users), "cohorts")
        self.settings = settings

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        positive_df = filter_positive_ratings(
            stream_df.filter("NOT withdrawn"), self.settings
        )
        return positive_df.select("event_id", *RATING_COLUMNS)

    def update(self, df: DataFrame, batch: Batch) -> None:
        routed_df = lookup(
            first_deliveries(df, "event_id", batch), self.weights, ["user_id"]
        )
        append_partitions(routed_df, self.cohorts, "age_range", batch.batch_id)

    def result(self) -> DataFrame:
        cohorts_df = self.folder.spark.read.schema(self._SCHEMA).parquet(
            self.cohorts.path
        )
        return cohorts_df.select("event_id", "age_range", *RATING_COLUMNS, "n_matches")
