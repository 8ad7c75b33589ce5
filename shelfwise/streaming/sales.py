"""Sales reports and predictions updated incrementally from the listings stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from shelfwise.functions.sales import (
    ATTRIBUTES,
    REGIONS,
    sum_sales,
    to_millions,
    to_units,
)
from shelfwise.ml.features import filter_complete_listings
from shelfwise.ml.regression import SalesModels, forest
from shelfwise.operators.grouping import sum_measures
from shelfwise.operators.merge import latest_reports
from shelfwise.operators.sales import (
    best_year_order,
    with_best_region,
    with_global_sales,
)
from shelfwise.sources.journal import Batch
from shelfwise.sources.storage import Folder, materialize
from shelfwise.streaming.feeds import FeedJob, first_deliveries
from shelfwise.streaming.merges import get_missing_key_changes


class YearLeaders(FeedJob):
    """Track yearly sales and top listings, and flag the best year. State is one row per year."""

    output_mode = "complete"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        global_sales = col("global_sales")
        sort_key = struct(
            global_sales.isNull(), -global_sales, "sales_rank", "game_name"
        )
        return (
            with_global_sales(stream_df)
            .groupBy("release_year")
            .agg(
                count("*").alias("n_listings"),
                sum_sales("global_sales").alias("year_sales"),
                F.min(sort_key)["sales_rank"].alias("top_rank"),
                F.min(sort_key)["game_name"].alias("top_game_name"),
            )
        )

    def update(self, df: DataFrame, batch: Batch) -> None:
        best_year_df = (
            df.orderBy(*best_year_order("year_sales")).limit(1).select("release_year")
        )
        is_best = col("release_year").eqNullSafe(best_year_df.scalar())
        batch.replace("years", df.withColumn("is_best", is_best))

    def result(self) -> DataFrame:
        return self.journal.read("years")


class GenreRegions(FeedJob):
    """Track each genre's top-selling region as listings are inserted, updated or change genre.

    For each listing in a batch, the previous version is subtracted from the stored totals and the
    latest version is added. Other listings are not re-aggregated.
    """

    def __init__(self, folder: Folder, sales: DataFrame):
        super().__init__(folder)
        self.sales = sales.select("sales_rank", "genre", *REGIONS)

    def update(self, df: DataFrame, batch: Batch) -> None:
        batch.add("quarantine", get_missing_key_changes(df, "sales_rank"))
        reports_df = latest_reports(
            df.select(*self.sales.columns, "reported_at", "update_id")
        )
        reports_df = batch.add("reports", reports_df, fold=latest_reports)
        versions_df = self.sales.unionByName(
            self.journal.read_with("reports", reports_df.limit(0)),
            allowMissingColumns=True,
        )
        prior_df = materialize(
            versions_df.join(reports_df, "sales_rank", "left_semi"), "versions"
        )
        deltas_df = _get_genre_contributions(latest_reports(prior_df), -1).unionByName(
            _get_genre_contributions(
                latest_reports(prior_df.unionByName(reports_df)), 1
            )
        )
        state_df = self.journal.find("sums")
        if state_df is None:
            state_df = _get_genre_contributions(self.sales, 1)
        measures = [name for name in deltas_df.columns if name != "genre"]
        totals_df = sum_measures(state_df.unionByName(deltas_df), measures).filter(
            "n_listings > 0"
        )
        batch.replace("genres", _get_best_regions(batch.replace("sums", totals_df)))

    def result(self) -> DataFrame:
        return self.journal.read("genres")


def _get_genre_contributions(listings_df: DataFrame, sign: int) -> DataFrame:
    """Return each listing's signed genre contribution. Non-null counts distinguish 0 from null."""
    units = [(sign * to_units(region)).alias(region) for region in REGIONS]
    counts = [
        (sign * isnotnull(region).cast("long")).alias(f"n_{region}")
        for region in REGIONS
    ]
    return listings_df.select(
        "genre", lit(sign).cast("long").alias("n_listings"), *units, *counts
    )


def _get_best_regions(totals_df: DataFrame) -> DataFrame:
    regional_sales = [
        when(col(f"n_{region}") > 0, to_millions(col(region))).alias(region)
        for region in REGIONS
    ]
    return with_best_region(totals_df.select("genre", "n_listings", *regional_sales))


class SalesScoring(FeedJob):
    """Predict sales for each report with a saved model, deduplicating by update ID.

    Reports with a category unseen in training are kept, with ``scorable`` set to false.
    """

    def __init__(self, folder: Folder, model_folder: Folder):
        super().__init__(folder)
        self.models = SalesModels.load(model_folder)

    @classmethod
    def trained_on(cls, folder: Folder, sales: DataFrame) -> "SalesScoring":
        """Create a job from the forest in ``<folder>/model``, fitting and saving it if missing."""
        model_folder = folder / "model"
        model_folder.make_once(
            lambda staging: SalesModels.fit(
                filter_complete_listings(sales), {"forest": forest}
            ).save(staging)
        )
        return cls(folder, model_folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        columns = ["update_id", "sales_rank", "global_sales", *ATTRIBUTES]
        return with_global_sales(stream_df).select(*columns)

    def update(self, df: DataFrame, batch: Batch) -> None:
        df = first_deliveries(df, "update_id", batch)
        scored_df = self.models.predict(df).withColumnRenamed(
            "forest_prediction", "prediction"
        )
        reports_df = scored_df.unionByName(
            self.models.unscorable(df), allowMissingColumns=True
        )
        is_scorable = isnotnull("prediction").alias("scorable")
        batch.add(
            "predictions",
            reports_df.select(
                "update_id", "sales_rank", "global_sales", is_scorable, "prediction"
            ),
        )

    def result(self) -> DataFrame:
        return self.journal.read("predictions")
