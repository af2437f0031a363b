"""Point lookups on a large source table that is not partitioned by the lookup key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duewatch.operators.joins import filter_by_keys
from duewatch.sources.files import StoredPath, file_listing, literal_path
from duewatch.sources.keyed_table import LayeredTable
from duewatch.sources.schemas import SCHEMAS
from duewatch.sources.tables import Tables

_SOURCE_MANIFEST_FILE = "_source_files.json"


class SourceIndex(LayeredTable):
    """A copy of selected source table columns, bucketed by ``key`` and kept in sync with the source files.

    New files are appended as a new layer. The index is rebuilt only if a file was modified or deleted.
    Tables that fit in a single bucket are read directly.
    """

    def __init__(
        self,
        tables: Tables,
        name: str,
        key: str,
        columns: Sequence[str],
        folder: str,
        bucket_bytes: int,
    ):
        super().__init__(tables.spark, f"{folder}/{name}", key, bucket_bytes)
        self._tables = tables
        self._name = name
        self._columns = list(columns)
        self._files: dict[str, str] = {}

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the source table's current rows for the keys in ``keys_df``."""
        if (
            StoredPath(self.spark, self._tables.location(self._name)).size()
            <= self.bucket_bytes
        ):
            return filter_by_keys(
                self._tables[self._name].select(self._columns), keys_df, self.key
            )
        self._catch_up()
        return super().look_up(keys_df)

    def _catch_up(self) -> None:
        files_df = file_listing(self.spark, self._tables.location(self._name))
        self._files = dict(
            files_df.selectExpr(
                "path", "concat(length, '-', unix_millis(modificationTime))"
            ).collect()
        )
        layers = self.current()
        manifest = (
            StoredPath(
                self.spark, f"{layers[-1].location}/{_SOURCE_MANIFEST_FILE}"
            ).read_json()
            if layers
            else {}
        )
        if not manifest.items() <= self._files.items():
            self.replace(self._rows_of(list(self._files)))
        elif new_files := sorted(self._files.keys() - manifest.keys()):
            self.append(self._rows_of(new_files))

    def _rows_of(self, files: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(SCHEMAS[self._name])
            .parquet(*map(literal_path, files))
            .select(self._columns)
        )

    def _write_version(self, df: DataFrame, folder: str) -> None:
        super()._write_version(df, folder)
        StoredPath(self.spark, f"{folder}/{_SOURCE_MANIFEST_FILE}").write_json(
            self._files
        )
