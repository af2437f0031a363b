"""Run the end-to-end pipeline from CSV exports to scored requests, resuming where an earlier run stopped."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from duewatch.errors import InputError
from duewatch.plans.ingest import Exports, ingest_exports
from duewatch.plans.master import StoredMaster, build_master
from duewatch.plans.scoring import REQUEST_OUTPUTS, score_request_table
from duewatch.plans.training import BUNDLE, TRAINING_OUTPUTS, train_model
from duewatch.sources.files import StoredPath, fingerprint
from duewatch.sources.schemas import EXPORTS
from duewatch.sources.tables import Tables

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    name: str
    inputs: Sequence[str]
    outputs: Sequence[str]
    run: Callable[[], object]


def _run_unless_finished(spark: SparkSession, stage: Stage, receipts_dir: str) -> None:
    """Run a stage unless its input and output fingerprints match its completion marker.

    The marker is written last, so a stage reruns if it was interrupted, an output is missing or its input changed.
    Its new output then invalidates the downstream stages too.
    """
    marker = StoredPath(spark, f"{receipts_dir}/{stage.name}.txt")
    input_fingerprint = fingerprint(spark, *stage.inputs)

    def build_marker_text() -> str:
        return f"inputs {input_fingerprint}\noutputs {fingerprint(spark, *stage.outputs)}\n"

    if marker.exists() and marker.read_text() == build_marker_text():
        log.info("Skipping the finished stage %s.", stage.name)
        return
    log.info("Running the stage %s.", stage.name)
    stage.run()
    marker.write_text(build_marker_text())


def run_flow(
    spark: SparkSession,
    exports: Exports,
    processed_dir: str,
    results_dir: str,
    requests_dir: str | None = None,
) -> DataFrame:
    """Run the ingest, master, train and score stages, each reading the stored output of the previous stage.

    Tables and the master are written to ``processed_dir``; the bundle, reports, scores and quarantined rows to
    ``results_dir``. Requests are read from ``requests_dir``, which defaults to ``risk_requests.parquet`` in the raw
    directory. Returns the stored scores.
    """
    if not (requests_dir or exports.raw_dir):
        raise InputError("Without a raw folder, the requests need a path of their own.")
    processed = Tables(spark, processed_dir)
    export_paths = [exports.location(name) for name in EXPORTS]
    table_paths = [processed.location(name) for name in EXPORTS]
    master_paths = [StoredMaster(spark, processed_dir).location]
    bundle = f"{results_dir}/{BUNDLE}"
    requests = requests_dir or Tables(spark, exports.raw_dir).location("risk_requests")
    training_paths = [f"{results_dir}/{name}" for name in TRAINING_OUTPUTS]
    scoring_paths = [f"{results_dir}/{name}" for name in REQUEST_OUTPUTS]

    for stage in (
        Stage(
            "ingest",
            export_paths,
            table_paths,
            lambda: ingest_exports(spark, exports, processed_dir),
        ),
        Stage(
            "master",
            table_paths,
            master_paths,
            lambda: build_master(spark, processed_dir, processed_dir),
        ),
        Stage(
            "train",
            master_paths,
            training_paths,
            lambda: train_model(spark, processed_dir, results_dir),
        ),
        Stage(
            "score",
            [bundle, requests],
            scoring_paths,
            lambda: score_request_table(spark, bundle, requests, results_dir),
        ),
    ):
        _run_unless_finished(spark, stage, f"{processed_dir}/receipts")
    return spark.read.parquet(scoring_paths[0])
