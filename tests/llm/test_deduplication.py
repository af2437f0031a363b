"""Test the four deduplication operators against brute-force reference implementations."""

import hashlib
import random

import pyarrow as pa
import pytest

from duewatch.llm import bucket_links
from duewatch.llm.components import find_connected_components
from duewatch.llm.exact_copies import (
    History,
    drop_exact_copies,
    find_exact_copies,
    write_dedup_history,
)
from duewatch.llm.near_copies import drop_near_copies, find_near_copies
from duewatch.llm.repeated_bytes import remove_repeated_bytes
from duewatch.llm.repeated_windows import remove_repeated_windows
from duewatch.sources.local import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    make_documents,
    apply_random_edits,
    generate_text,
    collect_multiset,
)
from tests.support import column


def _generate_overlapping_texts(n_docs):
    """Yield documents with variable-length excerpts from a few source texts. A third also share one passage."""
    rng = random.Random(n_docs)
    sources = [generate_text(seed, 200) for seed in range(100, 104)]
    for doc_id in range(100, 100 + n_docs):
        start = rng.randrange(900)
        excerpt = rng.choice(sources)[
            start : start + rng.choice([48, 49, 50, 51, 250, 400])
        ]
        yield doc_id, f"{generate_text(-doc_id, 15)} {excerpt}{sources[0][:300] * (doc_id % 3 == 0)} {generate_text(doc_id * 7, 9)}"


def _exact_duplicate_groups(rows):
    digests = [
        hashlib.sha256(brute_force.utf8(text).lower()).digest() for _, text in rows
    ]
    for row_index, ((doc_id, _), digest) in enumerate(zip(rows, digests)):
        group = [
            (other_id is not None, other_id, i)
            for i, (other_id, _) in enumerate(rows)
            if digests[i] == digest
        ]
        yield doc_id, max(group)[1], len(group), max(group)[2] == row_index, digest


def test_exact_duplicates_match_brute_force(spark, like_a_cluster):
    assert collect_multiset(
        find_exact_copies(make_documents(spark, EDGE_CASE_ROWS))
    ) == as_multiset(_exact_duplicate_groups(EDGE_CASE_ROWS))


def test_deduplicates_new_rows_against_extended_and_reloaded_history(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, f"Text {rng.randrange(900)}")
        for doc_id in rng.sample(range(1_500), 1_500)
    ]
    initial_history = write_dedup_history(
        make_documents(spark, rows[:500]), f"{tmp_path}/1", digests_per_shard=50
    )
    write_dedup_history(
        make_documents(spark, rows[500:1_000]),
        f"{tmp_path}/2",
        initial_history,
        digests_per_shard=70,
    )
    result = find_exact_copies(
        make_documents(spark, rows[1_000:]), History.read(spark, f"{tmp_path}/2")
    )
    assert collect_multiset(result) == as_multiset(
        list(_exact_duplicate_groups(rows))[1_000:]
    )


def test_drops_redelivered_rows(spark, tmp_path):
    docs = make_documents(spark, [(1, "a"), (None, "b")])
    assert drop_exact_copies(docs, write_dedup_history(docs, str(tmp_path))).isEmpty()


@pytest.mark.parametrize(
    "sketch",
    [{}, {"sketch_depth": 3, "counters_per_byte": 0.01}, {"counters_per_byte": 100}],
)
def test_repeated_windows_match_brute_force_regardless_of_sketch_settings(
    spark, sketch
):
    rows = [*EDGE_CASE_ROWS, *_generate_overlapping_texts(150)]
    cleaned = remove_repeated_windows(
        make_documents(spark, rows), block_bytes=20_000, **sketch
    )
    assert collect_multiset(cleaned) == as_multiset(
        brute_force.without_repeated_windows(rows, 35)
    )


def test_default_window_size_is_35_words(spark):
    rows = [
        (doc_id, f"{doc_id} {generate_text(n_words, n_words)}")
        for doc_id, n_words in enumerate([34, 34, 35, 35])
    ]
    assert column(
        remove_repeated_windows(make_documents(spark, rows)), "doc_id", "n_removed"
    ) == {0: 0, 1: 0, 2: 35, 3: 35}


@pytest.mark.parametrize(("size", "crowd"), [(50, 64), (50, 2), (7, 64)])
def test_repeated_bytes_match_brute_force_regardless_of_partitioning(
    spark, like_a_cluster, size, crowd
):
    rows = [*EDGE_CASE_ROWS, *_generate_overlapping_texts(300)]
    cleaned = remove_repeated_bytes(
        make_documents(spark, rows),
        size,
        block_bytes=20_000,
        group_bytes=30_000,
        crowd=crowd,
    )
    result = (
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in cleaned.collect()
    )
    assert as_multiset(result) == as_multiset(
        brute_force.without_repeated_bytes(rows, size)
    )


def test_near_duplicate_clusters_match_all_pairs_connected_components(
    spark, like_a_cluster
):
    edit_chain = [generate_text(50, 150)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    borderline_texts = [
        apply_random_edits(generate_text(51, 200), seed, 1 + seed % 4)
        for seed in range(90)
    ]
    pairs = [
        apply_random_edits(generate_text(seed, 150), seed, n_edits)
        for seed in range(60, 80)
        for n_edits in (0, seed % 6)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(edit_chain + borderline_texts + pairs, 100)]
    result = find_near_copies(make_documents(spark, rows), block_bytes=20_000)
    assert collect_multiset(result, "doc_id", "class_id", "class_size") == as_multiset(
        brute_force.near_duplicate_clusters(rows)
    )
    representatives = result.where("kept").collect()
    assert all(row.doc_id == row.class_id for row in representatives) and sum(
        row.class_size for row in representatives
    ) == len(rows)


@pytest.mark.parametrize(("replacements", "share_compared"), [(1, 1), (20, 0.25)])
def test_hot_bucket_clustering_is_exact_and_prunes_pairs_with_rare_edits(
    spark, monkeypatch, replacements, share_compared
):
    def make_variant(edit_positions):
        words = enumerate(generate_text(53, 200).split())
        return " ".join(
            str(rng.randrange(replacements)) if position in edit_positions else word
            for position, word in words
        )

    rng = random.Random(3)
    comparison_count = spark.sparkContext.accumulator(0)
    rows = [
        (doc_id, make_variant(rng.sample(range(5, 200, 5), 6))) for doc_id in range(500)
    ]
    common_weight = bucket_links.common_weight

    def common_weights_spy(left, right):
        comparison_count.add(len(left))
        return pa.array(
            map(common_weight, *map(bucket_links._unpack_terms, (left, right)))
        )

    monkeypatch.setattr(bucket_links, "_common_weights", common_weights_spy)
    result = find_near_copies(make_documents(spark, rows))
    assert collect_multiset(result, "doc_id", "class_id", "class_size") == as_multiset(
        brute_force.near_duplicate_clusters(rows)
    )
    assert comparison_count.value < share_compared * 500 * 499 / 2


def test_detects_large_near_duplicate_cluster_despite_high_document_frequency(spark):
    near_duplicates = [
        (doc_id, apply_random_edits(generate_text(52, 200), doc_id, 1))
        for doc_id in range(2_000)
    ]
    result = find_near_copies(
        make_documents(
            spark,
            near_duplicates
            + [(doc_id, generate_text(doc_id, 30)) for doc_id in range(2_000, 6_000)],
        )
    )
    assert result.where("kept AND class_size > 1").select(
        "class_id", "class_size"
    ).collect() == [(0, 2_000)]


@pytest.mark.parametrize(
    ("drop", "kept_id"), [(drop_exact_copies, 2), (drop_near_copies, 1)]
)
def test_keeps_one_row_per_duplicate_group_with_all_columns(spark, drop, kept_id):
    docs = make_documents(
        spark, [(1, "a b"), (2, "a b"), (None, "a b"), (None, None)] * 2
    )
    assert collect_multiset(drop(docs)) == collect_multiset(
        make_documents(spark, [(kept_id, "a b"), (None, None)])
    )


def test_connected_components_of_path_shuffled_path_and_star_graphs(spark):
    shuffled_nodes = random.Random(2).sample(range(100, 130), 30)
    edges = [
        *zip(range(30), range(1, 31)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((299, leaf) for leaf in range(200, 300)),
    ]
    roots = find_connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    assert column(roots, "node", "root") == {
        node: node // 100 * 100 for edge in edges for node in edge if node % 100
    }


@pytest.mark.parametrize("rows", [[], [(None, None)]])
@pytest.mark.parametrize(
    "find",
    [
        find_exact_copies,
        find_near_copies,
        remove_repeated_windows,
        remove_repeated_bytes,
    ],
)
def test_preserves_row_count_for_empty_or_null_input(spark, find, rows):
    assert len(find(make_documents(spark, rows)).collect()) == len(rows)
