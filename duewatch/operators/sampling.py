"""Stratified samples of exact size, without sorting or shuffling the rows.

Within each class, rows are logically ordered by a seeded hash of their unique key. Only the rows at the split
boundaries are looked up. Each row is then assigned to a split by comparing it with those boundaries, so the
result is deterministic regardless of input order or partitioning.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct

_BITS_PER_PASS = 10
_HASH_BITS = 60


class SplitBoundary(NamedTuple):
    """The first row of a new split within a class."""

    label: int
    hash: int
    key: str


class _BoundarySearch(NamedTuple):
    """Search state for a boundary: the row at ``offset`` among a class's ``size`` rows with hash prefix ``prefix``."""

    label: int
    prefix: int
    offset: int
    size: int


def _hash_sql(key: str, seed: int) -> str:
    return f"shiftrightunsigned(xxhash64({seed}L, {key}), {64 - _HASH_BITS})"


@dataclass(frozen=True)
class StratifiedSplit:
    """An assignment of rows to splits, defined by per-class boundaries."""

    key: str
    label: str
    seed: int
    cuts: Sequence[SplitBoundary]

    def part(self) -> Column:
        """Return each row's 0-based split index."""
        sort_key = expr(
            f"struct({_hash_sql(self.key, self.seed)} AS col1, {self.key} AS col2)"
        )
        boundary_flags = (
            (
                expr(f"{self.label} = {label}")
                & (sort_key >= struct(expr(f"{hash_}L"), lit(key)))
            ).cast("int")
            for label, hash_, key in self.cuts
        )
        return sum(boundary_flags, lit(0))


def _hash_prefix_sql(bits: int) -> str:
    return f"shiftright(hash, {_HASH_BITS - bits})"


def _filter_to_search_buckets(
    hashed_df: DataFrame, searches: Sequence[_BoundarySearch], bits: int
) -> DataFrame:
    return hashed_df.where(
        " OR ".join(
            f"label = {s.label} AND {_hash_prefix_sql(bits)} = {s.prefix}"
            for s in searches
        )
    )


def _count_bucket_rows(hashed_df: DataFrame, bits: int) -> list[tuple[int, int, int]]:
    return sorted(
        map(
            tuple,
            hashed_df.groupBy("label", expr(_hash_prefix_sql(bits))).count().collect(),
        )
    )


def _narrow_search(
    search: _BoundarySearch, buckets: Sequence[tuple[int, int, int]]
) -> _BoundarySearch:
    offset = search.offset
    for label, prefix, size in buckets:
        if (label, prefix >> _BITS_PER_PASS) == (search.label, search.prefix):
            if offset < size:
                return _BoundarySearch(label, prefix, offset, size)
            offset -= size
    raise RuntimeError("The rows changed while they were being divided.")


def compute_stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    get_positions: Callable[[Counter[int]], Mapping[int, Sequence[int]]],
    seed: int,
    max_fetched: int = 10_000,
) -> StratifiedSplit:
    """Split each class of ``df`` at the positions that ``get_positions`` derives from the class counts.

    Each pass counts rows per hash prefix and narrows each search to the one bucket in 1,024 containing its position,
    until at most ``max_fetched`` keys per boundary remain to collect. Ten billion rows take three passes.
    """
    hashed_df = df.selectExpr(
        f"{label} AS label", f"{_hash_sql(key, seed)} AS hash", f"{key} AS key"
    )
    bits = _BITS_PER_PASS
    buckets = _count_bucket_rows(hashed_df, bits)
    class_counts: Counter[int] = Counter()
    for class_label, _, size in buckets:
        class_counts[class_label] += size
    searches = [
        _narrow_search(
            _BoundarySearch(class_label, 0, position, class_counts[class_label]),
            buckets,
        )
        for class_label, positions in get_positions(class_counts).items()
        for position in positions
        if position < class_counts[class_label]
    ]
    while bits < _HASH_BITS and any(search.size > max_fetched for search in searches):
        buckets = _count_bucket_rows(
            _filter_to_search_buckets(hashed_df, searches, bits), bits + _BITS_PER_PASS
        )
        searches = [_narrow_search(search, buckets) for search in searches]
        bits += _BITS_PER_PASS

    candidates = defaultdict(list)
    for row in sorted(
        _filter_to_search_buckets(hashed_df, searches, bits).collect()
        if searches
        else []
    ):
        candidates[row.label, row.hash >> (_HASH_BITS - bits)].append(
            SplitBoundary(*row)
        )
    return StratifiedSplit(
        key, label, seed, [candidates[s.label, s.prefix][s.offset] for s in searches]
    )
