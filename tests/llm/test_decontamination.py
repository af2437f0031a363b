"""Test benchmark decontamination against a brute-force reference, using synthetic benchmark items."""

import pytest

from duewatch.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    make_documents,
    generate_text,
    collect_multiset,
)
from tests.support import column

ITEMS = [
    (10, generate_text(2, 60).upper().replace("É", "é")),
    (9, ", ".join(generate_text(1, 300).split()[100:113])),
    (9, "LA-la"),
    (100, "la la"),
    (None, "345"),
    (3, None),
    (4, "?!"),
    (5, "x x"),
    (6, "it s 12"),
    (7, f"{generate_text(3, 12)} other"),
]


def _make_benchmark(spark, items):
    return make_documents(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    ("items", "part_bytes"), [(ITEMS, 10_000), (ITEMS, 150), ([], 10_000)]
)
def test_contamination_matches_brute_force_regardless_of_benchmark_partitioning(
    spark, items, part_bytes
):
    result = find_contamination(
        make_documents(spark, EDGE_CASE_ROWS),
        _make_benchmark(spark, items),
        part_bytes=part_bytes,
    )
    assert collect_multiset(result.drop("spans", "clean_text")) == as_multiset(
        brute_force.contamination(EDGE_CASE_ROWS, items, 13)
    )


def test_overlapping_and_adjacent_matches_are_removed_as_one_span(spark):
    benchmark = _make_benchmark(spark, [(1, "b c"), (2, "c d"), (3, "e"), (4, "g")])
    (result,) = find_contamination(
        make_documents(spark, [(1, "ä B, c d; e f g.")]), benchmark
    ).collect()
    assert list(map(tuple, result.spans)) == [(1, 4, 3, 12), (6, 1, 15, 16)]
    assert result.clean_text == "ä  f ."


def test_contamination_threshold_is_five_percent_of_words(spark):
    rows = [(20, "hit" + " w" * 19), (21, "hit" + " w" * 20), (0, None)]
    benchmark = _make_benchmark(spark, [(1, "hit")])
    contaminated_by_id = column(
        find_contamination(make_documents(spark, rows), benchmark),
        "doc_id",
        "contaminated",
    )
    assert contaminated_by_id == {20: True, 21: False, 0: False}
    assert collect_multiset(
        drop_contaminated(make_documents(spark, rows), benchmark)
    ) == collect_multiset(make_documents(spark, rows[1:]))


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_preserves_row_count_for_empty_or_null_input(spark, rows):
    assert len(
        find_contamination(
            make_documents(spark, rows), _make_benchmark(spark, ITEMS)
        ).collect()
    ) == len(rows)
