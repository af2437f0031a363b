"""Lookups derived from historical orders and used alongside the model at scoring time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from duewatch.columns import DISTANCE, ROUTE
from duewatch.features.baselines import Baselines, compute_baselines
from duewatch.features.distances import compute_median_distances
from duewatch.session import run_concurrently
from duewatch.sources.scratch import materialize


@dataclass(frozen=True)
class Lookups:
    """Feature baselines and the materialized route distance table."""

    baselines: Baselines
    routes: DataFrame


def build_lookups(master: DataFrame) -> Lookups:
    """Compute feature baselines and route distances from a materialized master table."""
    return Lookups(
        *run_concurrently(
            master.sparkSession,
            lambda: compute_baselines(master),
            lambda: materialize(compute_median_distances(master), "routes"),
        )
    )


def with_route_distance(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``route_distance``, null for unmatched routes. Spark broadcasts ``routes`` if its files are small."""
    return df.join(
        routes.withColumnRenamed(DISTANCE, "route_distance"), list(ROUTE), "left"
    )
