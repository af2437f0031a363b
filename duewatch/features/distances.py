"""Median distance per route, used to impute missing distances in requests and quotes."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from duewatch.columns import DISTANCE, PURCHASED_AT, ROUTE
from duewatch.functions.expressions import alias_columns
from duewatch.operators.quantiles import compute_medians
from duewatch.sources.periods import (
    PERIOD,
    PeriodPartitions,
    validate_periods,
    period_column,
)

# At this size (k), a KLL sketch retains about 2,400 values and has a rank error below 0.5%.
_SKETCH_SIZE = 800


def _filter_known_distances(master: DataFrame) -> DataFrame:
    return master.dropna(subset=[*ROUTE, DISTANCE])


def compute_median_distances(master: DataFrame) -> DataFrame:
    """Compute the exact median distance per directed route. Routes with only null distances are omitted."""
    return compute_medians(_filter_known_distances(master), ROUTE, DISTANCE, DISTANCE)


def build_distance_sketches(master: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size KLL sketch per route and purchase month. New months only append rows."""
    return (
        _filter_known_distances(master)
        .groupBy(*ROUTE, period_column(PURCHASED_AT))
        .agg(
            *alias_columns(
                orders="count(*)",
                sketch=f"kll_sketch_agg_double({DISTANCE}, {_SKETCH_SIZE})",
            )
        )
    )


def write_distance_sketches(
    master: DataFrame, output_dir: str, months: Collection[str] | None = None
) -> DataFrame:
    """Overwrite the ``distance_sketches`` partitions for ``months`` (default: all) and return the full table."""
    partitions = PeriodPartitions(
        master.sparkSession, f"{output_dir}/distance_sketches"
    )
    target_periods = (
        partitions.periods() if months is None else validate_periods(months)
    )
    sketches = build_distance_sketches(
        master
        if months is None
        else master.where(period_column(PURCHASED_AT).isin(target_periods))
    )
    partitions.replace(sketches, target_periods)
    return partitions.read(sketches.drop(PERIOD).schema.toDDL())


def estimate_median_distances(sketches: DataFrame) -> DataFrame:
    """Merge sketches from ``build_distance_sketches`` into an order count and approximate median per route."""
    median_expr = f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch, {_SKETCH_SIZE}), 0.5D)"
    return sketches.groupBy(*ROUTE).agg(
        *alias_columns(orders="sum(orders)", distancia_aprox=median_expr)
    )
