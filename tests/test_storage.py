"""Tests for scratch storage, versioned snapshots and keyed tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from duewatch.errors import InputError
from duewatch.sources.files import ManagedFolder, fingerprint
from duewatch.sources.keyed_table import KeyedTable
from duewatch.sources.local import create_local_dataframe
from duewatch.sources.scratch import materialize, get_run_folder, temporary_table
from duewatch.sources.source_index import SourceIndex
from duewatch.sources.tables import Tables
from duewatch.sources.versions import CHANGES, FOLDED, FULL, SnapshotTable
from tests.support import SimulatedCrash, column


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_with_local_warehouse_requires_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, applicationId="a", getCheckpointDir=lambda: None
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_run_folder(
            SimpleNamespace(
                sparkContext=context,
                conf={"spark.sql.warehouse.dir": "file:/warehouse"},
            )
        )


def test_temporary_table_is_deleted_on_exit(spark):
    paths_before = set(Path(get_run_folder(spark)).iterdir())
    with temporary_table(spark.range(3)) as numbers_df:
        assert numbers_df.count() == 3
    assert set(Path(get_run_folder(spark)).iterdir()) == paths_before


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a").write_text("one")
    initial_fingerprint = fingerprint(spark, str(tmp_path), str(tmp_path / "absent"))
    assert fingerprint(spark, str(tmp_path)) == initial_fingerprint
    (tmp_path / "a").write_text("three")
    assert fingerprint(spark, str(tmp_path)) != initial_fingerprint


def test_read_ignores_uncommitted_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(InputError, match="Nothing complete"):
        table.read()
    table.write(spark.range(1))
    with pytest.raises(SimulatedCrash), table.publishing() as folder:
        spark.range(2).write.parquet(folder, mode="append")
        raise SimulatedCrash
    assert table.read().count() == 1
    table.write(spark.range(3))
    assert table.read().count() == 3


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).write(spark.range(1))
    second_writer = SnapshotTable(spark, str(tmp_path))
    for _ in range(4):
        second_writer.write(spark.range(1))
    assert sorted(int(path.name.split("-")[0]) for path in tmp_path.iterdir()) == [
        0,
        3,
        4,
    ]


@pytest.mark.parametrize(
    ("other_rows", "kinds"), [(0, [FULL, CHANGES]), (50_000, [FULL, FOLDED, CHANGES])]
)
def test_merge_compaction_rewrites_base_only_when_small(
    spark, tmp_path, other_rows, kinds
):
    def make_df(*rows):
        return create_local_dataframe(spark, rows, "id string, version int").coalesce(1)

    table = KeyedTable(spark, str(tmp_path), "id", ["version"])
    table.replace(
        make_df(
            ("untouched", None),
            ("changed", None),
            *((f"#{n}", n) for n in range(other_rows)),
        )
    )
    base_files = table.read().inputFiles()
    table.merge(make_df(("changed", 50), ("new", 1)))
    for version in range(16):
        table.merge(make_df(("changed", version), ("new", version % 9)))

    assert [version.kind for version in table.current()] == kinds
    assert (set(base_files) < set(table.read().inputFiles())) == (FOLDED in kinds)
    assert table.read().count() == other_rows + 3
    named_rows_df = table.read().where("id NOT LIKE '#%'")
    assert column(named_rows_df, "id", "version") == {
        "untouched": None,
        "changed": 50,
        "new": 8,
    }
    updates_df = make_df(("untouched", 0), ("changed", 50), ("new", 9), ("other", 0))
    assert column(table.newer_than_stored(updates_df), "id", "stored") == {
        "untouched": {"id": "untouched", "version": None},
        "new": {"id": "new", "version": 8},
        "other": None,
    }


def test_index_lookup_scans_bounded_rows_and_tracks_source_changes(spark, tmp_path):
    tables = Tables(spark, str(tmp_path / "source tables"))
    index = SourceIndex(
        tables,
        "sellers",
        "seller_id",
        ["seller_id", "seller_city"],
        str(tmp_path),
        40_000,
    )
    keys_df = create_local_dataframe(spark, [("7",), ("20000",)], "seller_id string")

    def write_and_look_up(start, end, mode):
        sellers_df = spark.range(start, end, numPartitions=2).selectExpr(
            "string(id)", "md5(string(id))"
        )
        sellers_df.toDF("seller_id", "seller_city").write.parquet(
            tables.location("sellers"), mode
        )
        matched_df = index.look_up(keys_df)
        return (
            set(column(matched_df, "seller_id", "seller_city")),
            spark.read.parquet(*matched_df.inputFiles()).count(),
        )

    matched_ids, rows_read_small = write_and_look_up(0, 4_000, "overwrite")
    assert matched_ids == {"7"} and rows_read_small < 2_000
    matched_ids, rows_read_large = write_and_look_up(0, 40_000, "overwrite")
    assert matched_ids == {"7", "20000"} and rows_read_large < 2_500
    base_version = index.latest()
    assert write_and_look_up(40_000, 40_010, "append")[0] == matched_ids
    assert (
        index.current()[0] == base_version
        and spark.read.parquet(index.latest().location).count() == 10
    )
