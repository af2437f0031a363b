"""Versioned folders with atomic commits.

Each write goes to a new numbered subfolder and is committed by creating a marker file. An interrupted job
therefore leaves the last committed state readable. No rename is involved, so commits are also atomic on
object stores. A folder must have only one writer at a time.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from duewatch.errors import InputError
from duewatch.sources.files import ManagedFolder, StoredPath

FULL = "full"
CHANGES = "changes"
FOLDED = "folded"
COMPLETE_MARKER = "_COMPLETE"

_VERSION_PATTERN = re.compile(rf"(\d+)-({FULL}|{CHANGES}|{FOLDED})-\w+")


class Version(NamedTuple):
    number: int
    kind: str
    location: str


class VersionedFolder:
    """A folder of versions: ``FULL`` replaces all data, ``CHANGES`` adds a delta, ``FOLDED`` compacts prior deltas."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._published: dict[Version, ManagedFolder] = {}

    def current(self) -> list[Version]:
        """Return the latest committed full version and its active deltas, or an empty list before the first commit."""
        root = StoredPath(self.spark, self.location)
        versions: list[Version] = []
        for match in filter(
            None, map(_VERSION_PATTERN.fullmatch, reversed(root.names()))
        ):
            name, number, kind = match.group(0, 1, 2)
            superseded = kind != FULL and versions and versions[0].kind == FOLDED
            if not superseded and (root / f"{name}/{COMPLETE_MARKER}").exists():
                versions.insert(
                    0, Version(int(number), kind, f"{self.location}/{name}")
                )
                if kind == FULL:
                    break
        return versions

    def history(self) -> list[Version]:
        """Return all committed versions still in storage, oldest first."""
        root = StoredPath(self.spark, self.location)
        parsed_names = (
            match.group(0, 1, 2)
            for match in filter(None, map(_VERSION_PATTERN.fullmatch, root.names()))
        )
        versions = (
            Version(int(number), kind, f"{self.location}/{name}")
            for name, number, kind in parsed_names
        )
        return [
            v
            for v in versions
            if StoredPath(self.spark, f"{v.location}/{COMPLETE_MARKER}").exists()
        ]

    def required(self) -> list[Version]:
        """Return the ``current`` versions, raising ``InputError`` if there are none."""
        versions = self.current()
        if not versions:
            raise InputError(f"Nothing complete has been stored at {self.location}.")
        return versions

    def latest(self) -> Version:
        return self.required()[-1]

    @contextmanager
    def publishing(
        self, kind: str = FULL, version_number: int | None = None
    ) -> Iterator[str]:
        """Yield an empty folder and commit it as the latest version if the block exits without an error."""
        previous_versions = self.current()
        if version_number is None:
            version_number = (
                previous_versions[-1].number + 1 if previous_versions else 0
            )
        folder = ManagedFolder(
            self.spark,
            f"{self.location}/{version_number:010d}-{kind}-{uuid.uuid4().hex[:8]}",
        )
        yield folder.location
        (folder / COMPLETE_MARKER).write_text()
        self._retire_all_but(previous_versions)
        self._published[Version(version_number, kind, folder.location)] = folder

    def _publish_rows(
        self, df: DataFrame, kind: str, version_number: int | None = None
    ) -> None:
        with self.publishing(kind, version_number) as folder:
            self._write_version(df, folder)

    def _write_version(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder, mode="append")

    def _retire_all_but(self, retained_versions: list[Version]) -> None:
        """Delete obsolete versions written by this instance, retaining the previous state for active readers."""
        for version in set(self._published) - set(retained_versions):
            self._published.pop(version).remove()


class SnapshotTable(VersionedFolder):
    """A small table that is fully rewritten on each update, such as a report maintained by a stream."""

    def write(self, df: DataFrame, version_number: int | None = None) -> None:
        self._publish_rows(df, FULL, version_number)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.latest().location)

    def has_reached(self, version_number: int) -> bool:
        """Return whether ``version_number`` or a later version is committed. Used to detect replayed batches."""
        return any(version.number >= version_number for version in self.current())
