"""Large Parquet tables that support appends and upserts without full rewrites, and key lookups without full scans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from duewatch.functions.expressions import over
from duewatch.operators.joins import filter_by_keys
from duewatch.sources.files import StoredPath
from duewatch.sources.versions import CHANGES, FOLDED, FULL, Version, VersionedFolder

# Compact the delta layers into one folder at this count, to limit how many folders readers must open.
_MAX_CHANGE_FOLDERS = 16
# Rewrite the base only once the deltas reach this fraction of its size, which keeps the rewrite cost
# proportional to the amount of data merged.
_COMPACTION_RATIO = 0.2
_BY_KEY = "_by_key"
_BUCKET_COUNT = "_buckets.json"


class LayeredTable(VersionedFolder):
    """A table stored as a base layer plus appended delta layers.

    If ``bucket_bytes`` is set, each larger layer also gets a copy hash-partitioned by ``key`` into buckets of
    about that size. A lookup then reads at most one bucket per key and layer, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str,
        bucket_bytes: int | None = None,
    ):
        super().__init__(spark, location)
        self.key = key
        self.bucket_bytes = bucket_bytes

    def replace(self, df: DataFrame) -> None:
        self._publish_rows(df, FULL)

    def append(self, df: DataFrame) -> None:
        self._publish_rows(df, CHANGES if self.current() else FULL)
        base_layer, *delta_layers = self.current()
        if len(delta_layers) < _MAX_CHANGE_FOLDERS:
            return
        if self._bytes(delta_layers) >= _COMPACTION_RATIO * self._bytes([base_layer]):
            self.replace(self.read())
        else:
            self._publish_rows(self._folded(self._scan(delta_layers)), FOLDED)

    def read(self) -> DataFrame:
        return self._scan(self.required())

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, which is read more than once and should be materialized."""
        layers = self.required()
        folders = [
            folder for layer in layers for folder in self._folders_with(keys_df, layer)
        ]
        candidates_df = (
            self.spark.read.parquet(*folders)
            if folders
            else self._scan(layers[-1:]).limit(0)
        )
        return self._folded(filter_by_keys(candidates_df, keys_df, self.key))

    def _folded(self, df: DataFrame) -> DataFrame:
        """Reconcile rows from multiple layers. The default implementation keeps every row."""
        return df

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.key), lit(num_buckets)).alias("key_bucket")

    def _folders_with(self, keys_df: DataFrame, layer: Version) -> list[str]:
        bucket_root = StoredPath(self.spark, f"{layer.location}/{_BY_KEY}")
        if not bucket_root.exists():
            return [layer.location]
        buckets = (
            keys_df.select(self._bucket((bucket_root / _BUCKET_COUNT).read_json()))
            .distinct()
            .collect()
        )
        folders = (bucket_root / f"key_bucket={bucket}" for (bucket,) in buckets)
        return [folder.location for folder in folders if folder.exists()]

    def _write_version(self, df: DataFrame, folder: str) -> None:
        super()._write_version(df, folder)
        if (
            self.bucket_bytes
            and (
                num_buckets := StoredPath(self.spark, folder).size()
                // self.bucket_bytes
                + 1
            )
            > 1
        ):
            bucketed_df = (
                self.spark.read.parquet(folder)
                .select("*", self._bucket(num_buckets))
                .hint("rebalance", "key_bucket")
            )
            bucketed_df.write.parquet(f"{folder}/{_BY_KEY}", partitionBy="key_bucket")
            StoredPath(self.spark, f"{folder}/{_BY_KEY}/{_BUCKET_COUNT}").write_json(
                num_buckets
            )

    def _scan(self, layers: Sequence[Version]) -> DataFrame:
        return self.spark.read.parquet(*(layer.location for layer in layers))

    def _bytes(self, layers: Sequence[Version]) -> int:
        return sum(StoredPath(self.spark, layer.location).size() for layer in layers)


class KeyedTable(LayeredTable):
    """A merge-on-read table that keeps the row with the highest ``version`` column values for each ``key``.

    A merge appends a delta layer and readers deduplicate by key. Its cost scales with the batch, not the table,
    and merges are idempotent and order-independent. Rows in a batch must be unique by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str,
        version: Sequence[str],
        bucket_bytes: int | None = None,
    ):
        super().__init__(spark, location, key, bucket_bytes)
        self.version = version

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``: insert new keys and update those whose stored version is older."""
        self.append(df)

    def read(self) -> DataFrame:
        """Return the latest row for each key. Base rows with no matching delta skip deduplication."""
        base_layer, *delta_layers = self.required()
        base_df = self._scan([base_layer])
        if not delta_layers:
            return base_df
        deltas_df = self._scan(delta_layers)
        changed_keys_df = deltas_df.select(self.key).distinct()
        candidates_df = base_df.join(
            changed_keys_df, self.key, "left_semi"
        ).unionByName(deltas_df)
        return base_df.join(changed_keys_df, self.key, "left_anti").unionByName(
            self._folded(candidates_df)
        )

    def newer_than_stored(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that a merge would upsert, with any existing row in the ``stored`` struct."""
        joined_df = df.join(
            self.look_up(df).selectExpr(self.key, "struct(*) AS stored"),
            self.key,
            "left",
        )
        new_version, stored_version = (
            ", ".join(prefix + name for name in self.version)
            for prefix in ("", "stored.")
        )
        return joined_df.where(
            f"stored IS NULL OR struct({new_version}) > struct({stored_version})"
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the latest version.

        A key has at most one row per layer, so a window is safe from skew, and it allows column pruning.
        """
        newest_first = over(
            [self.key], [f"{name} DESC NULLS LAST" for name in self.version]
        )
        return (
            df.selectExpr("*", f"row_number() {newest_first} AS recency")
            .where("recency = 1")
            .drop("recency")
        )
