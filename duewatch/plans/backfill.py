"""Backfill the master partitioned by purchase month, so individual months can be read, reprocessed or resumed."""

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duewatch.columns import PURCHASED_AT
from duewatch.errors import InputError
from duewatch.functions.dates import parse_timestamp
from duewatch.orders.geography import mean_centroids
from duewatch.orders.master import (
    MASTER_COLUMNS,
    join_order_facts,
    compute_master_median_score,
    filter_tables_to_orders,
)
from duewatch.orders.reviews import impute_scores
from duewatch.reports.measures import measure_columns
from duewatch.session import run_concurrently
from duewatch.sources.periods import (
    PERIOD,
    PeriodPartitions,
    validate_periods,
    period_column,
)
from duewatch.sources.schemas import EXPORTS, SCHEMAS
from duewatch.sources.scratch import materialize
from duewatch.sources.tables import Tables


class MonthlyMaster:
    """The order master, partitioned by purchase month.

    Centroids and the median review score are always computed over the full input, so the union of the partitions
    matches the output of ``build_master`` regardless of how the writes were batched.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, output_dir: str):
        self._tables = Tables(spark, tables_dir).checked(*EXPORTS)
        self._folders = PeriodPartitions(spark, f"{output_dir}/order_master_by_month")
        parsed_orders = self._tables["market_orders"].withColumn(
            PERIOD, parse_timestamp(PURCHASED_AT)
        )
        self._orders = parsed_orders.withColumn(PERIOD, period_column(PERIOD))

    @cached_property
    def periods(self) -> list[str]:
        """The distinct periods of the input orders, sorted."""
        return sorted(
            period for (period,) in self._orders.select(PERIOD).distinct().collect()
        )

    @cached_property
    def _centroids_and_median(self) -> tuple[DataFrame, float | None]:
        centroids, median = run_concurrently(
            self._tables.spark,
            lambda: materialize(
                mean_centroids(self._tables["geolocation"]), "centroids"
            ),
            lambda: compute_master_median_score(self._tables).first()[0],
        )
        return centroids, median

    def stored_periods(self) -> list[str]:
        return self._folders.periods()

    def write(
        self,
        periods: Collection[str] | None = None,
        only_missing: bool = False,
        per_job: int | None = None,
    ) -> list[str]:
        """Write the given periods, all by default, and return them. Other partitions are left untouched.

        ``only_missing`` skips complete partitions, which resumes an interrupted backfill.
        ``per_job`` commits that many periods per batch: a failure loses less work, but each batch rereads the input.

        If a stored order has moved to another period, writing only one of the two would drop or duplicate it. Such
        periods are always committed together, and requesting only some of them raises ``InputError``.
        """
        requested = validate_periods(
            [*self.periods, *self.stored_periods()] if periods is None else periods
        )
        if only_missing:
            requested = [
                period for period in requested if not self._folders.is_complete(period)
            ]
        batch: set[str] = set()
        for group in self._linked_periods(requested):
            if batch and len(batch | group) > (per_job or len(requested)):
                self._write_together(sorted(batch))
                batch = set()
            batch |= group
        if batch:
            self._write_together(sorted(batch))
        return requested

    def read(self) -> DataFrame:
        return self._folders.read(SCHEMAS["order_master"].toDDL())

    def _linked_periods(self, requested: Sequence[str]) -> list[set[str]]:
        """Group the requested periods so that each order's stored and current periods are in the same group."""
        groups = [{period} for period in requested]
        if self.stored_periods():
            stored = self.read().selectExpr("order_id", f"{PERIOD} AS stored_in")
            moves = (
                stored.join(self._orders, "order_id")
                .where(f"stored_in != {PERIOD}")
                .select("stored_in", PERIOD)
            )
            for period_pair in map(set, moves.distinct().collect()):
                overlapping = [group for group in groups if group & period_pair]
                groups = [group for group in groups if not group & period_pair] + [
                    period_pair.union(*overlapping)
                ]
        groups = sorted(
            (group for group in groups if group.intersection(requested)), key=min
        )
        if incomplete := [
            ", ".join(sorted(group))
            for group in groups
            if not group.issubset(requested)
        ]:
            raise InputError(
                f"Orders have moved, so these periods must be written together: {'; '.join(incomplete)}."
            )
        return groups

    def _write_together(self, periods: Sequence[str]) -> None:
        if set(periods).issuperset(self.periods):
            tables = self._tables.replacing(market_orders=self._orders)
        else:
            tables = filter_tables_to_orders(
                self._tables, self._orders.where(col(PERIOD).isin(*periods))
            )
        centroids, median = self._centroids_and_median
        master = impute_scores(
            join_order_facts(tables, centroids=centroids), lit(median)
        )
        self._folders.replace(master.selectExpr(*MASTER_COLUMNS, PERIOD), periods)


def summarize_periods(monthly_master: DataFrame) -> DataFrame:
    """Compute control totals for each stored period."""
    return monthly_master.groupBy(PERIOD).agg(
        *measure_columns(
            "orders",
            "late_orders",
            total_price="double(sum(cast(total_price AS decimal(22, 2))))",
            avg_review_score="avg(review_score)",
            avg_distance="avg(distancia_aprox)",
        )
    )
