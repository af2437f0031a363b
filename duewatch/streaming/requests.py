"""Streaming jobs over the request log: exactly-once request scoring and service health metrics."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duewatch.columns import DISTANCE
from duewatch.features.lookups import with_route_distance
from duewatch.functions.dates import hour_start
from duewatch.functions.expressions import alias_columns
from duewatch.models.bundle import load_bundle
from duewatch.scoring.answers import PREDICTION_COLUMNS, predict_requests
from duewatch.scoring.requests import IS_VALID, parse_requests, get_invalid_requests
from duewatch.session import run_concurrently
from duewatch.sources.files import StoredPath
from duewatch.sources.scratch import store, temporary_table
from duewatch.sources.versions import SnapshotTable
from duewatch.streaming.arrivals import Pace

_HEALTH_COUNTS = (
    "requests",
    "repeated_rows",
    "invalid_requests",
    "unknown_route_requests",
)


class _RequestDedupStore:
    """Persistent store of all request IDs seen so far, partitioned by request date.

    A duplicate can arrive arbitrarily late, so Spark's built-in deduplication could never evict an ID and its
    state would be unbounded. Duplicates keep the original's timestamp, so each batch only needs to read the
    partitions for the dates it contains.
    """

    def __init__(self, spark: SparkSession, progress_dir: str):
        self._root = StoredPath(spark, f"{progress_dir}/seen_requests")

    @contextmanager
    def marked(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the parsed requests with an ``is_new`` flag that is false for IDs seen in an earlier batch."""
        with temporary_table(parse_requests(batch_df)) as parsed:
            duplicates = self._earlier_ids(parsed, batch_id).selectExpr(
                "request_id", "true AS is_repeat"
            )
            yield parsed.join(duplicates, "request_id", "left").selectExpr(
                *parsed.columns, "is_repeat IS NULL AS is_new"
            )

    def _earlier_ids(self, parsed: DataFrame, batch_id: int) -> DataFrame:
        """Return this batch's IDs that occurred in earlier batches, pruning the scan by date and ID range."""
        bounds_exprs = (
            "collect_set(string(date(requested_at)))",
            "min(request_id)",
            "max(request_id)",
        )
        days, min_id, max_id = parsed.selectExpr(*bounds_exprs).first()
        partition_paths = [
            partition.location
            for day in days
            if (partition := self._root / f"day={day}").exists()
        ]
        if not partition_paths:
            return parsed.limit(0)
        seen_ids = parsed.sparkSession.read.schema(
            "request_id bigint, first_batch bigint"
        ).parquet(*partition_paths)
        # A replayed batch must ignore the IDs it recorded itself. Replays may also have written an ID twice.
        earlier_ids = seen_ids.where(
            f"first_batch < {batch_id} AND request_id BETWEEN {min_id} AND {max_id}"
        )
        return (
            earlier_ids.join(parsed.select("request_id"), "request_id", "left_semi")
            .select("request_id")
            .distinct()
        )

    def record(self, flagged_requests: DataFrame, batch_id: int) -> None:
        new_requests = flagged_requests.where("is_new")
        ids = new_requests.selectExpr(
            "request_id", f"{batch_id}L AS first_batch", "date(requested_at) AS day"
        )
        ids.write.parquet(self._root.location, mode="append", partitionBy="day")


def start_request_scoring(
    spark: SparkSession,
    bundle_dir: str,
    input_dir: str,
    output_dir: str,
    progress_dir: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Add each arriving request once to either ``request_scores`` or ``quarantined_requests``.

    The model is loaded at the start. Every batch has its own subfolder, which a replay writes anew.
    """
    bundle = load_bundle(spark, bundle_dir)
    dedup_store = _RequestDedupStore(spark, progress_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with dedup_store.marked(batch_df, batch_id) as flagged_requests:
            new_requests = flagged_requests.where("is_new")
            scores = predict_requests(new_requests, bundle).select(
                "request_id", "requested_at", DISTANCE, *PREDICTION_COLUMNS
            )
            run_concurrently(
                spark,
                lambda: store(scores, f"{output_dir}/request_scores/batch={batch_id}"),
                lambda: store(
                    get_invalid_requests(new_requests),
                    f"{output_dir}/quarantined_requests/batch={batch_id}",
                ),
                lambda: dedup_store.record(flagged_requests, batch_id),
            )

    return pace.for_each_batch(
        pace.read(spark, "risk_requests", input_dir), process_batch, progress_dir
    )


def read_request_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all scores written by ``start_request_scoring`` so far."""
    return spark.read.parquet(f"{output_dir}/request_scores").drop("batch")


def _aggregate_health_counts(
    flagged_requests: DataFrame, routes: DataFrame
) -> DataFrame:
    is_unknown_route = f"{IS_VALID} AND {DISTANCE} IS NULL AND route_distance IS NULL"
    return (
        with_route_distance(flagged_requests, routes)
        .groupBy(hour_start("requested_at").alias("hour_start"))
        .agg(
            *alias_columns(
                requests="count_if(is_new)",
                repeated_rows="sum(copies) - count_if(is_new)",
                invalid_requests=f"count_if(is_new AND NOT {IS_VALID})",
                unknown_route_requests=f"count_if(is_new AND {is_unknown_route})",
            )
        )
    )


def hourly_health_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the output table maintained by ``start_request_health``."""
    return SnapshotTable(spark, f"{output_dir}/request_health")


def start_request_health(
    spark: SparkSession,
    routes: DataFrame,
    input_dir: str,
    output_dir: str,
    progress_dir: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Count requests, duplicates, invalid requests and requests with no known distance per clock hour.

    ``routes`` is the persisted route distance lookup table. Late-arriving rows update their event-time hour.
    """
    dedup_store = _RequestDedupStore(spark, progress_dir)
    report = hourly_health_table(spark, output_dir)

    def update_report(flagged_requests: DataFrame, batch_id: int) -> None:
        if report.has_reached(batch_id):
            return
        counts = _aggregate_health_counts(flagged_requests, routes)
        if report.current():
            sum_exprs = alias_columns(
                **{name: f"sum({name})" for name in _HEALTH_COUNTS}
            )
            counts = (
                counts.unionByName(report.read()).groupBy("hour_start").agg(*sum_exprs)
            )
        report.write(counts, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with dedup_store.marked(batch_df, batch_id) as flagged_requests:
            run_concurrently(
                spark,
                lambda: update_report(flagged_requests, batch_id),
                lambda: dedup_store.record(flagged_requests, batch_id),
            )

    return pace.for_each_batch(
        pace.read(spark, "risk_requests", input_dir), process_batch, progress_dir
    )
