"""Read and write standard CSV: UTF-8, a header row, doubled quotes, and no backslash escapes.

Spark's CSV reader cannot split files with multiline fields, consumes the rest of a file after an unclosed quote, and
always treats some character as an escape. Exports are therefore read as text lines and parsed with a regex.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, regexp_replace
from pyspark.sql.types import IntegralType, StructField

from duewatch.errors import InputError
from duewatch.sources.files import StoredPath, literal_path
from duewatch.sources.local import create_local_dataframe
from duewatch.sources.schemas import SCHEMAS
from duewatch.sources.scratch import materialize, new_scratch_path
from duewatch.sources.tables import require_columns

# Fields that exactly match one of these values are read as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,\n]*+),'
_HEADER_THREADS = 16
_SPLIT_COLUMNS = ("file", "split_start")


class _Header(NamedTuple):
    text: str
    crlf: bool

    @property
    def names(self) -> list[str]:
        fields = re.findall(_FIELD_PATTERN, self.text + ",")
        return [
            field[1:-1].replace('""', '"') if field.startswith('"') else field
            for field in fields
        ]


def write_csv(df: DataFrame, location: str) -> None:
    """Overwrite ``location`` with a folder of CSV files, preserving surrounding whitespace and microseconds."""
    writer = df.write.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", **_DIALECT
    )
    writer.csv(location, mode="overwrite")


def write_ranked_csv(
    report_df: DataFrame, columns: Sequence[str], location: str
) -> None:
    """Write ``columns`` of a small report to a single CSV file sorted by ``rank``, overwriting any existing file."""
    spark = report_df.sparkSession
    staging_dir = StoredPath(spark, new_scratch_path(spark, "csv"))
    write_csv(
        report_df.repartition(1).sortWithinPartitions("rank").select(*columns),
        staging_dir.location,
    )
    (part_file,) = staging_dir.names()
    (staging_dir / part_file).copy_to(StoredPath(spark, location))


def _read_header(spark: SparkSession, location: str) -> _Header | None:
    """Return the file's first record, which may span multiple lines, or None if the file is blank."""
    lines, quote_count = [], 0
    with closing(StoredPath(spark, location).lines()) as file:
        for line in file:
            if lines or line not in ("", "\r"):
                lines.append(line)
                quote_count += line.count('"')
                if quote_count % 2 == 0:
                    return _Header(
                        "\n".join(lines).removesuffix("\r"), line.endswith("\r")
                    )
    if lines:
        raise InputError(f"A quote is never closed in {location}.")
    return None


def _group_files_by_header(
    spark: SparkSession, location: str
) -> dict[_Header, list[str]]:
    export_path = StoredPath(spark, location)
    if not export_path.exists():
        return {}
    files = (
        [f"{location}/{name}" for name in export_path.names()]
        if export_path.is_folder()
        else [location]
    )
    groups = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_THREADS) as pool:
        for file, header in zip(files, pool.map(partial(_read_header, spark), files)):
            if header:
                groups[header].append(file)
    return groups


def _read_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read lines with their file path and split offset. ``toggles`` is 1 if a line has an odd number of quotes."""
    lines_df = spark.read.text([literal_path(file) for file in files], lineSep="\n")
    return lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "value AS record",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS toggles""",
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into complete records, grouping them by a running sum of ``toggles`` across each file's splits."""
    if lines_df.where("toggles = 1").isEmpty():
        return lines_df
    # Materialize the lines with their positions, since another scan might split the files differently.
    numbered_df = materialize(
        lines_df.withColumn("line", monotonically_increasing_id()), "lines"
    )
    toggles_by_file, offsets = Counter(), []
    for file, split_start, toggles in sorted(
        numbered_df.groupBy(*_SPLIT_COLUMNS).sum("toggles").collect()
    ):
        offsets.append((file, split_start, toggles_by_file[file]))
        toggles_by_file[file] += toggles
    if unbalanced_files := [
        file for file, toggles in toggles_by_file.items() if toggles % 2
    ]:
        raise InputError(f"A quote is never closed in {unbalanced_files[0]}.")
    offsets_df = create_local_dataframe(
        lines_df.sparkSession, offsets, "file string, split_start long, carried long"
    )
    cumulative_df = numbered_df.join(offsets_df, list(_SPLIT_COLUMNS)).selectExpr(
        "*",
        "carried + sum(toggles) OVER (PARTITION BY file, split_start ORDER BY line) - toggles AS before",
    )
    is_single_line = "toggles = 0 AND before % 2 = 0"
    record_expr = expr(
        r"array_join(array_sort(collect_list((split_start, line, record))).record, '\n') AS record"
    )
    merged_df = (
        cumulative_df.where(f"NOT ({is_single_line})")
        .groupBy("file", expr("before div 2"))
        .agg(record_expr)
    )
    columns = ("file", "record", "0 AS toggles")
    return (
        cumulative_df.where(is_single_line)
        .selectExpr(*columns)
        .union(merged_df.selectExpr(*columns))
    )


def _read_string_columns(
    spark: SparkSession, name: str, header: _Header, files: list[str], single_line: bool
) -> DataFrame:
    """Read the schema's columns as strings from files that share a header."""
    require_columns(name, header.names, files[0])
    records_df = _read_lines(spark, files)
    if not single_line:
        records_df = _merge_multiline_records(records_df)
    if header.crlf:
        records_df = records_df.withColumn(
            "record", regexp_replace("record", r"\r\z", "")
        )
    split_sql = rf"""if(contains(record, '"'), regexp_extract_all(record || ',', r'\G{_FIELD_PATTERN}'), split(record, ','))"""
    error_sql = "raise_error(concat('{} in ', file, ': ', left(record, 200)))".format
    validation_sql = f"""
        CASE WHEN toggles = 1 OR contains(record, '"') AND array_join(fields, ',') != record
                 THEN {error_sql("A quote is misplaced or left open")}
             WHEN size(fields) != {len(header.names)}
                 THEN {error_sql(f"A record does not have the {len(header.names)} fields of its header")}
             ELSE fields END AS fields
    """
    df = (
        records_df.where(~col("record").isin("", header.text))
        .selectExpr("*", f"{split_sql} AS fields")
        .selectExpr(validation_sql)
    )

    def unquote_sql(field: str) -> str:
        return f"""if(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""

    return df.selectExpr(
        *(
            f"{unquote_sql(f'fields[{header.names.index(c)}]')} AS {c}"
            for c in SCHEMAS[name].names
        )
    )


def _cast_field_sql(table: str, field: StructField) -> str:
    column = field.name
    data_type = field.dataType.simpleString()
    casts = [f"try_cast({column} AS {data_type})"]
    if isinstance(field.dataType, IntegralType):
        # DataFrame libraries write integer columns that contain nulls as floats, e.g. 1040.0.
        casts.append(
            rf"try_cast(regexp_replace({column}, r'\.0*$', '') AS {data_type})"
        )
    error_sql = f"raise_error(concat('Column {column} of table {table} must be {data_type}, but holds: ', {column}))"
    markers_sql = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return f"CASE WHEN {column} NOT IN ({markers_sql}) THEN coalesce({', '.join(casts)}, {error_sql}) END AS {column}"


def read_csv_export(
    spark: SparkSession, name: str, location: str, single_line: bool = False
) -> DataFrame:
    """Read a CSV file or folder as table ``name``. Files may be compressed; uncompressed files are splittable.

    Columns are matched by header name in each file, so their order may differ and extra columns are ignored. Strings
    are preserved exactly, except that ``NULL_MARKERS`` become null. Empty lines and repeated headers, as in
    concatenated files, are skipped. An unclosed quote or a record with the wrong field count fails the job with an
    error naming the file. A value that cannot be cast to its column's type also fails the job.

    Detecting multiline fields requires an extra scan. Set ``single_line`` to skip it when there are none; that
    assumption is then validated during parsing.
    """
    groups = _group_files_by_header(spark, location)
    if not groups:
        raise InputError(
            f"Table {name} is missing: there is no CSV file with a header at {location}."
        )
    raw_df = reduce(
        DataFrame.union,
        (
            _read_string_columns(spark, name, *group, single_line)
            for group in groups.items()
        ),
    )
    return raw_df.selectExpr(*(_cast_field_sql(name, field) for field in SCHEMAS[name]))
