"""Test the ingest job and parsing of CSV files written by other tools."""

import csv
import gzip
import math
import random

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from duewatch.errors import InputError
from duewatch.plans.ingest import Exports, ingest_exports, profile_columns
from duewatch.reports.queries import category_risk
from duewatch.session import settings
from duewatch.sources.csv_files import NULL_MARKERS, read_csv_export, write_csv
from duewatch.sources.schemas import EXPORTS
from duewatch.sources.tables import Tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    index_by_key,
    make_dataframe,
    read_input,
    records,
)

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"


def _normalize_nulls(value):
    return (
        None
        if value in NULL_MARKERS or isinstance(value, float) and math.isnan(value)
        else value
    )


@pytest.fixture
def small_splits(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        yield


@pytest.fixture
def sellers_from(spark, tmp_path):
    """Return a function that writes each string to a CSV file and loads the files as the sellers export."""

    def load(*contents):
        for index, content in enumerate(contents):
            (tmp_path / f"part [{index}].csv").write_bytes(content.encode())
        return sorted(
            map(tuple, read_csv_export(spark, "sellers", str(tmp_path)).collect())
        )

    return load


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_handles_bom_extra_and_reordered_columns_and_quoted_newlines(
    sellers_from, newline
):
    lines = [
        '\ufeff"seller_state",extra,seller_id,seller_zip_code_prefix,seller_city',
        'AA,"x\ny",a,01040,"one, ""two""\r\nthree\n"',
        "",
        "NA,,b,1040.0, back\\slash\\ ",
        'na ,,c,None,""',
    ]
    assert sellers_from(newline.join(lines)) == [
        ("a", 1040, 'one, "two"\r\nthree\n', "AA"),
        ("b", 1040, " back\\slash\\ ", None),
        ("c", None, None, "na "),
    ]


@pytest.mark.parametrize("writer", ["spark", "\n", "\r\n"])
def test_random_text_round_trips(spark, tmp_path, small_splits, writer):
    # Generate synthetic text from characters that commonly break CSV parsers.
    rng, fragments = random.Random(7), [
        *'"",\n\r\\ \tab#\'\0\x1a\x85\u2028\ufeff\uffff\U0001f4e6',
        "\r\n",
        "NA",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.choice([0, 1, 1, 2, 3, 9])))

    rows = [(random_text(), n, random_text(), random_text()) for n in range(5_000)]
    rows.append(("long", -1, 'y"\r\n' * 100_000, "z"))
    path = str(tmp_path / "sellers.csv")
    if writer == "spark":
        write_csv(make_dataframe(spark, "sellers", rows), path)
    else:
        with open(path, "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator=writer).writerows(
                [SELLER_HEADER.split(","), *rows]
            )
    expected = make_arrow_table(
        "sellers", [tuple(map(_normalize_nulls, row)) for row in rows]
    )
    assert_same_rows(read_csv_export(spark, "sellers", path), expected)


def test_export_files_can_have_different_column_orders(sellers_from):
    reordered_csv = (
        "seller_state,seller_city,seller_zip_code_prefix,seller_id\nBB,y,2,b\n"
    )
    assert sellers_from(
        f"{SELLER_HEADER}\na,1,x,AA", reordered_csv, "", SELLER_HEADER
    ) == [
        ("a", 1, "x", "AA"),
        ("b", 2, "y", "BB"),
    ]


@pytest.mark.parametrize("last_city", ["one line", "two\nlines"])
def test_large_file_is_split_even_with_multiline_field(
    spark, tmp_path, like_a_cluster, last_city
):
    lines = [
        "\ufeff" + SELLER_HEADER,
        *['a,1040,"x, ""y""",NaN'] * 400_000,
        f'b,,"{last_city}",AA',
    ]
    (tmp_path / "sellers.csv").write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "512k"}):
        sellers = read_csv_export(spark, "sellers", str(tmp_path / "sellers.csv"))
        partition_counts = (
            sellers.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert partition_counts.selectExpr("max(count)").first()[0] < 300_000
        assert sorted(
            map(tuple, sellers.groupBy(sellers.columns).count().collect())
        ) == [
            ("a", 1040, 'x, "y"', None, 400_000),
            ("b", None, last_city, "AA", 1),
        ]


def test_single_line_export_is_read_once_and_validated(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f'{SELLER_HEADER}\na,1,"x, y",AA\n')
    spark.sparkContext.setJobGroup("single line", "")
    assert read_csv_export(
        spark, "sellers", str(tmp_path), single_line=True
    ).collect() == [("a", 1, "x, y", "AA")]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("single line")) == 1
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    (tmp_path / "b.csv").write_text(f'{SELLER_HEADER}\nb,1,x,"A\nb,2,y,B"\n')
    with pytest.raises(SparkRuntimeException, match=r"left open in .*b\.csv"):
        read_csv_export(spark, "sellers", str(tmp_path), single_line=True).collect()


# Intentionally malformed records.
@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        ('a,1,x,"AA', "never closed"),
        ('a,1,"x,AA\nb,2,"y,BB', "misplaced or left open"),
        ('a,1,"x"y,AA', "misplaced or left open"),
        ("a,1,Rio, Norte,AA", "4 fields of its header"),
        ("a,1,x", "4 fields of its header"),
        (" ", "4 fields of its header"),
    ],
)
def test_malformed_file_raises_error_with_filename(sellers_from, damaged, complaint):
    with pytest.raises(
        (InputError, SparkRuntimeException), match=rf"{complaint} in .*part.*1.*\.csv"
    ):
        sellers_from(
            f"{SELLER_HEADER}\nfine,1,x,AA",
            "\n".join([SELLER_HEADER, damaged, *["c,3,z,CC"] * 1_000]),
        )


def test_handles_long_header_repeated_header_and_gzip(sellers_from, tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f'{SELLER_HEADER}\nz,1,"x\ny",AA\n'.encode() * 2)
    )
    long_header = (
        "\n" * 70_000
        + f'"{"wide " * 30_000}\nname",{SELLER_HEADER}\r\n,a,2,say "hi",BB\r\n'
    )
    assert sellers_from(long_header) == [
        ("a", 2, 'say "hi"', "BB"),
        *[("z", 1, "x\ny", "AA")] * 2,
    ]


def test_missing_column_or_file_raises_descriptive_error(spark, sellers_from, tmp_path):
    with pytest.raises(InputError, match="lacks the column.*seller_city, seller_state"):
        sellers_from("seller_id,seller_zip_code_prefix\na,1\n")
    with pytest.raises(InputError, match="Table market_orders is missing"):
        ingest_exports(spark, Exports(str(tmp_path)), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def test_load_fails_on_type_mismatch(sellers_from):
    with pytest.raises(
        SparkRuntimeException,
        match="seller_zip_code_prefix of table sellers must be bigint.*10.5",
    ):
        sellers_from(f"{SELLER_HEADER}\na,10.5,x,AA\n")


def test_edge_case_tables_round_trip_through_ingest_and_are_profiled(
    spark, awkward_dir, tmp_path
):
    for name in EXPORTS:
        write_csv(
            Tables(spark, awkward_dir)[name], Exports(str(tmp_path)).location(name)
        )
    tables = ingest_exports(spark, Exports(str(tmp_path)), str(tmp_path / "tables"))
    profile = index_by_key(profile_columns(tables), "table_name", "column_name")

    for name in EXPORTS:
        source = read_input(awkward_dir, name)
        expected = [
            {key: _normalize_nulls(value) for key, value in row.items()}
            for row in records(source)
        ]
        assert sorted(records(tables[name]), key=repr) == sorted(expected, key=repr)
        for field in source.schema:
            values = [
                row[field.name] for row in expected if row[field.name] is not None
            ]
            char_count = sum(map(len, values)) if field.type == pa.string() else None
            expected_stats = [
                len(expected),
                len(expected) - len(values),
                len(set(values)),
                char_count,
            ]
            assert list(profile.pop((name, field.name)).values())[2:] == expected_stats
    assert not profile


def test_ranked_report_overwrites_output_with_single_sorted_file(
    spark, awkward_dir, sample_dir, tmp_path
):
    category_risk(spark, awkward_dir, str(tmp_path))
    ranking = sorted(
        category_risk(spark, sample_dir, str(tmp_path)).collect(),
        key=lambda row: row.rank,
    )
    with open(tmp_path / "category_risk.csv", encoding="utf-8", newline="") as report:
        header, *lines = csv.reader(report)
    assert header == ["product_category_name_english", "entrego_tarde"]
    assert [(name, float(rate)) for name, rate in lines] == [row[:2] for row in ranking]
    assert any('"' in name for name, _ in lines)
