"""Test the CLI using the shared test SparkSession."""

import csv

import pytest

from duewatch import cli
from duewatch.sources.csv_files import write_csv
from duewatch.sources.schemas import EXPORTS
from duewatch.sources.tables import Tables
from duewatch.streaming.requests import hourly_health_table
from tests.support import (
    assert_same_rows,
    column,
    run_reference_query,
    write_stream_input,
    read_input,
)


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def _run_cli(*args, **options):
    flags = [
        part
        for name, value in options.items()
        for part in ("--" + name.replace("_", "-"), str(value))
    ]
    return cli.main([*args, *flags])


@pytest.mark.parametrize(
    "name",
    sorted(cli.REPORTS.keys() - {"approx_feature_quantiles", "backtest_by_quarter"}),
)
def test_report_from_stored_master_matches_reference_sql(
    spark, workspace, sample_dir, tmp_path, name
):
    assert (
        _run_cli(
            "--show",
            "0",
            "report",
            name,
            master_dir=workspace.folder,
            output_dir=tmp_path,
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/{name}.parquet"),
        run_reference_query(sample_dir, name),
    )


def test_query_prints_result(awkward_dir, capsys):
    assert _run_cli("query", "target_balance", tables_dir=awkward_dir) == 0
    assert "on_time_rate" in capsys.readouterr().out


def test_job_accepts_directory_options(awkward_dir, tmp_path):
    assert _run_cli("build-master", tables_dir=awkward_dir, master_dir=tmp_path) == 0
    assert list((tmp_path / "order_master").rglob("*.parquet"))


def test_stream_terminates_after_processing_available_files(
    spark, workspace, sample_dir, tmp_path
):
    input_dir = write_stream_input(
        tmp_path / "inbox", read_input(sample_dir, "risk_requests")
    )
    dir_options = {
        "input_dir": input_dir,
        "output_dir": tmp_path,
        "progress_dir": tmp_path / "progress",
    }
    assert (
        _run_cli(
            "stream-request-health", bundle_dir=workspace.bundle_dir, **dir_options
        )
        == 0
    )
    assert_same_rows(
        hourly_health_table(spark, str(tmp_path)).read(),
        run_reference_query(sample_dir, "request_health"),
    )


def test_missing_input_prints_error_instead_of_traceback(tmp_path, capsys):
    assert _run_cli("train", master_dir=tmp_path, results_dir=tmp_path) == 2
    assert "Table order_master is missing" in capsys.readouterr().err


@pytest.fixture(scope="module")
def named_exports(spark, sample_dir, tmp_path_factory):
    """Write the sample CSV exports to paths not named after their tables and return the ``--export`` options."""
    export_dir = tmp_path_factory.mktemp("inbox")
    for index, name in enumerate(EXPORTS):
        write_csv(Tables(spark, sample_dir)[name], f"{export_dir}/extract {index}")
    return [
        f"--export={name}={export_dir}/extract {index}"
        for index, name in enumerate(EXPORTS)
    ]


def _read_report(report_dir):
    files = sorted(report_dir.glob("*.csv"))
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
    ]


def test_delivers_reports_from_named_exports(named_exports, sample_dir, tmp_path):
    report_args = [
        "--report",
        "top_risk_categories",
        "limit=25",
        "min_orders=5",
        "--report",
        "lowest_rated_categories",
    ]
    assert (
        _run_cli(
            "deliver-reports",
            *named_exports,
            *report_args,
            processed_dir=tmp_path,
            output_dir=tmp_path,
        )
        == 0
    )
    top_categories = _read_report(tmp_path / "top_risk_categories.csv")
    assert [int(row["rank"]) for row in top_categories] == list(range(1, 26))
    assert 5 <= min(int(row["orders"]) for row in top_categories) < 30
    expected = run_reference_query(sample_dir, "lowest_rated_categories")
    actual = _read_report(tmp_path / "lowest_rated_categories.csv")
    assert {int(row["rank"]): int(row["orders"]) for row in actual} == column(
        expected, "rank", "orders"
    )


def test_malformed_export_error_includes_filename(named_exports, tmp_path, capsys):
    # Intentionally malformed: the row has fewer fields than the header.
    (tmp_path / "ragged.csv").write_text(
        "seller_id,seller_zip_code_prefix,seller_city,seller_state\na,1,x\n"
    )
    assert (
        _run_cli(
            "ingest",
            *named_exports,
            f"--export=sellers={tmp_path}/ragged.csv",
            tables_dir=tmp_path,
        )
        == 2
    )
    assert "ragged.csv: a,1,x" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (["--report", "state_delay", "--export", "shops=x"], "no table shops"),
        (["--report", "best_sellers"], "no report best_sellers"),
        (["--report", "state_delay", "limit=3"], "no parameter limit"),
        (["--report", "top_risk_categories", "limit=-1"], "at least 0"),
        (["--report", "top_risk_categories", "limit=2.5"], "whole number"),
        (["--report", "delivery_promise_by_route", "percent=0"], "from 1 to 100"),
        (["--report", "delivery_promise_by_route", "percent=101"], "from 1 to 100"),
    ],
)
def test_rejects_invalid_arguments_before_reading_input(
    tmp_path, capsys, words, complaint
):
    assert (
        _run_cli(
            "deliver-reports",
            *words,
            raw_dir=tmp_path,
            processed_dir=tmp_path,
            output_dir=tmp_path,
        )
        == 2
    )
    assert complaint in capsys.readouterr().err


def test_reports_and_queries_accept_parameter_and_cost_overrides(
    spark, workspace, sample_dir, tmp_path
):
    assert (
        _run_cli(
            "report",
            "top_risk_categories",
            set="limit=3",
            master_dir=workspace.folder,
            output_dir=tmp_path,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/top_risk_categories.parquet").count() == 3
    assert (
        _run_cli(
            "query",
            "choose_risk_bands_by_cost",
            set="delay=0",
            tables_dir=sample_dir,
            output_dir=tmp_path,
        )
        == 0
    )
    costs = column(
        spark.read.parquet(f"{tmp_path}/choose_risk_bands_by_cost.parquet"),
        "policy",
        "total_cost",
    )
    assert costs["cheapest"] == costs["no_follow_up"] == 0 < costs["current"]


def test_adding_month_preserves_existing_sketch_partitions(spark, workspace, tmp_path):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    assert (
        _run_cli(
            "sketch-distances",
            months="2023-01",
            master_dir=workspace.folder,
            output_dir=tmp_path,
        )
        == 0
    )
    january_mtimes = get_file_mtimes()
    assert (
        _run_cli(
            "sketch-distances",
            months="2023-02",
            master_dir=workspace.folder,
            output_dir=tmp_path,
        )
        == 0
    )
    assert january_mtimes.items() < get_file_mtimes().items()
    assert {path.parent.name[-7:] for path in get_file_mtimes()} == {
        "2023-01",
        "2023-02",
    }
