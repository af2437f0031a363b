"""Build and incrementally refresh the stored master table shared by training, scoring and reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from duewatch.errors import InputError
from duewatch.orders.geography import mean_centroids
from duewatch.orders.master import (
    MASTER_COLUMNS,
    join_order_facts,
    filter_tables_to_orders,
)
from duewatch.orders.reviews import impute_scores, compute_median_score
from duewatch.orders.updates import (
    ORDER_VERSION,
    PendingOrderUpdates,
    with_null_version,
)
from duewatch.reports.overview import label_balance
from duewatch.session import run_concurrently
from duewatch.sources.files import StoredPath
from duewatch.sources.keyed_table import KeyedTable
from duewatch.sources.schemas import EXPORTS
from duewatch.sources.scratch import store, temporary_table
from duewatch.sources.tables import Tables
from duewatch.sources.versions import SnapshotTable

log = logging.getLogger(__name__)

MASTER = "order_master"


class StoredMaster:
    """A versioned Parquet table. A build publishes a new base snapshot, and a refresh upserts into the latest one.

    In addition to the master columns, it stores each order's version, whether the order was in the export, and
    whether its review score is imputed. The centroids are stored alongside it, so existing and new rows are geocoded
    consistently and the geolocation table is read only once.
    """

    _COLUMNS = (*MASTER_COLUMNS, "score_imputed", "is_exported", *ORDER_VERSION)

    def __init__(self, spark: SparkSession, master_dir: str):
        self._spark = spark
        self.location = f"{master_dir}/{MASTER}"
        self._table = KeyedTable(
            spark, f"{self.location}/orders", "order_id", ORDER_VERSION
        )
        self._centroids = SnapshotTable(spark, f"{self.location}/centroids")
        self._waiting = PendingOrderUpdates(spark, f"{self.location}/waiting")

    def exists(self) -> bool:
        return bool(self._table.current())

    def read(self, *extra_columns: str) -> DataFrame:
        """Read the master as of the last completed build or refresh."""
        if not self.exists():
            raise InputError(
                f"Table {MASTER} is missing: nothing complete has been stored at {self.location}."
            )
        return self._table.read().selectExpr(*MASTER_COLUMNS, *extra_columns)

    def build(self, tables: Tables) -> None:
        """Run a full build from the exported orders, reading each raw table once.

        The median used for imputation is known only after all orders are joined, but nearly always equals the median
        of all reviews. Rows are written with that estimate and rewritten before publishing if it proves wrong.
        """
        self._centroids.write(mean_centroids(tables["geolocation"]))
        exported = with_null_version(tables["market_orders"]).withColumn(
            "is_exported", lit(True)
        )
        ratings = tables["order_reviews"].select(
            "review_id", "order_id", "review_score"
        )
        with temporary_table(
            ratings
        ) as reviews, self._table.publishing() as version_dir:
            (estimate,) = compute_median_score(
                reviews.withColumn("score_imputed", isnull("review_score"))
            ).first()
            facts = self._facts(
                tables.replacing(market_orders=exported, order_reviews=reviews)
            )
            written = store(impute_scores(facts, lit(estimate)), version_dir)
            (median,) = compute_median_score(written).first()
            if median != estimate:
                with temporary_table(impute_scores(written, lit(median))) as reimputed:
                    store(reimputed, version_dir)

    def start_from(self, source: "StoredMaster") -> None:
        """Initialize this master as a copy of ``source``. Later refreshes do not modify the source."""
        self._centroids.write(source._centroids.read())
        if source._waiting.current():
            self._waiting.write(source._waiting.read())
        self._table.replace(source._table.read())

    def refresh(self, tables: Tables, updates: DataFrame) -> None:
        """Rebuild the rows for orders inserted or changed by ``updates`` and publish them atomically.

        An order with no line items stays pending until the first refresh after they arrive.
        """
        newer = self._table.newer_than_stored(self._waiting.together_with(updates))
        newer = newer.selectExpr(
            "* EXCEPT (stored)", "stored.is_exported <=> true AS is_exported"
        )
        with temporary_table(newer) as changed, temporary_table(
            self._facts(filter_tables_to_orders(tables, changed))
        ) as rebuilt:
            if rebuilt.isEmpty():
                log.info("The master is already up to date.")
            else:
                self._merge(rebuilt)
            self._waiting.keep(
                changed.drop("is_exported").join(rebuilt, "order_id", "left_anti")
            )

    def _merge(self, rebuilt: DataFrame) -> None:
        """Upsert ``rebuilt``, rewriting unchanged rows only if the median used for imputation has changed."""
        unchanged = self._table.read().join(rebuilt, "order_id", "left_anti")
        refreshed = unchanged.unionByName(rebuilt)
        median, imputed_sample = run_concurrently(
            self._spark,
            lambda: compute_median_score(refreshed).first()[0],
            lambda: unchanged.where("score_imputed").select("review_score").take(1),
        )
        if all(row.review_score == median for row in imputed_sample):
            self._table.merge(impute_scores(rebuilt, lit(median)))
        else:
            log.info(
                "The median review score has moved to %s; refilling all missing scores.",
                median,
            )
            self._table.replace(impute_scores(refreshed, lit(median)))

    def _facts(self, tables: Tables) -> DataFrame:
        return join_order_facts(tables, centroids=self._centroids.read()).selectExpr(
            *self._COLUMNS
        )


def build_master(spark: SparkSession, tables_dir: str, master_dir: str) -> DataFrame:
    """Build or overwrite the master from the exported orders, report its class balance and return its rows."""
    stored_master = StoredMaster(spark, master_dir)
    stored_master.build(Tables(spark, tables_dir).checked(*EXPORTS))
    master = stored_master.read()
    summary = {"columns": len(master.columns), **label_balance(master).first().asDict()}
    StoredPath(spark, f"{master_dir}/{MASTER}_summary.json").write_json(summary)
    log.info("Stored the master in %s: %s", master_dir, summary)
    return master


def refresh_master(
    spark: SparkSession, tables_dir: str, updates: DataFrame, master_dir: str
) -> DataFrame:
    """Apply ``updates`` to the stored master, building it first if it does not exist, and return its rows."""
    stored_master = StoredMaster(spark, master_dir)
    if not stored_master.exists():
        build_master(spark, tables_dir, master_dir)
    stored_master.refresh(Tables(spark, tables_dir).checked(*EXPORTS), updates)
    return stored_master.read()


def read_master(spark: SparkSession, master_dir: str) -> DataFrame:
    return StoredMaster(spark, master_dir).read()
