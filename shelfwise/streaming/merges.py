"""Merge change feeds into the rating and sales tables in micro-batches.

Each batch only appends its latest change per key to a log, so cost scales with batch size rather
than table size. The base table is merged with the log on read or publish. Withdrawals stay in the
log as tombstones, so an older, late-arriving change cannot undo them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, concat_ws, isnull, lit, when

from shelfwise.operators import merge
from shelfwise.sources.journal import Batch
from shelfwise.sources.storage import Folder
from shelfwise.streaming.feeds import FeedJob


def get_missing_key_changes(changes_df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the distinct changes that have a null key column, with a rejection ``reason``."""
    missing_keys = concat_ws(
        " and ", *(when(isnull(name), name) for name in key_columns)
    )
    reason = concat(lit("no "), missing_keys)
    return changes_df.filter(missing_keys != "").distinct().withColumn("reason", reason)


class RatingMerge(FeedJob):
    """Apply rating upserts and deletes. Events without a user ID or ISBN go to ``quarantine``."""

    def __init__(self, folder: Folder, ratings: DataFrame):
        super().__init__(folder)
        self.ratings = ratings

    def update(self, df: DataFrame, batch: Batch) -> None:
        batch.add("events", merge.latest_events(df), fold=merge.latest_events)
        batch.add("quarantine", get_missing_key_changes(df, *merge.RATING_KEY))

    def result(self) -> DataFrame:
        return merge.merge_ratings(self.ratings, self.journal.read("events"))


class ListingMerge(FeedJob):
    """Upsert listings. Reports without a ``sales_rank`` go to ``quarantine``."""

    def __init__(self, folder: Folder, sales: DataFrame):
        super().__init__(folder)
        self.sales = sales

    def update(self, df: DataFrame, batch: Batch) -> None:
        batch.add("reports", merge.latest_reports(df), fold=merge.latest_reports)
        batch.add("quarantine", get_missing_key_changes(df, "sales_rank"))

    def result(self) -> DataFrame:
        return merge.merge_listings(self.sales, self.journal.read("reports"))
