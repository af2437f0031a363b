"""Small-file operations on any Spark-accessible storage, using Hadoop's ``FileSystem`` API."""

import json
import re
from codecs import iterdecode
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class StoredPath:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "StoredPath":
        return StoredPath(self.spark, f"{self.location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is unambiguous across machines and libraries."""
        return self._store.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_folder(self) -> bool:
        return self._store.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._store.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return sorted entry names, excluding Spark's hidden files, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._store.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def lines(self) -> Iterator[str]:
        """Lazily yield the lines of a plain or compressed text file, stripping LF and any byte-order mark."""
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._store.getConf()).getCodec(self._path)
        file = self._store.open(self._path)
        with closing(codec.createInputStream(file) if codec else file) as stream:
            chunks, partial_line = iter(lambda: bytes(stream.readNBytes(8192)), b""), ""
            for text in iterdecode(chunks, "utf-8-sig", "replace"):
                *complete_lines, partial_line = (partial_line + text).split("\n")
                yield from complete_lines
            yield partial_line

    def read_bytes(self) -> bytes:
        with closing(self._store.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self) -> str:
        return self.read_bytes().decode("utf-8")

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_json(self, document: Any) -> None:
        self.write_text(json.dumps(document, indent=2, ensure_ascii=False) + "\n")

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite the file, creating parent folders as needed."""
        with closing(self._store.create(self._path, True)) as stream:
            stream.write(content)

    def copy_to(self, target: "StoredPath") -> None:
        """Copy a single file, overwriting the target."""
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._store,
            self._path,
            target._store,
            target._path,
            False,
            True,
            self._store.getConf(),
        )


class ManagedFolder(StoredPath):
    """A folder created by the current run. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(location)
        self._store.mkdirs(self._path)

    def remove(self) -> None:
        self._store.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._store.deleteOnExit(self._path)


def literal_path(location: str) -> str:
    """Escape glob characters in ``location``, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def file_listing(spark: SparkSession, *locations: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of all non-hidden files under ``locations``."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(locations))
        .drop("content")
    )


def fingerprint(spark: SparkSession, *locations: str) -> str:
    """Hash the paths, sizes and modification times of all files under ``locations`` without opening them."""
    existing_locations = [
        location for location in locations if StoredPath(spark, location).exists()
    ]
    if not existing_locations:
        return "none"
    digest_sql = "concat_ws('-', count(*), hex(bit_xor(xxhash64(path, length, modificationTime))))"
    return file_listing(spark, *existing_locations).selectExpr(digest_sql).first()[0]
