"""Test that packed sequences and training shards preserve the tokenizer's IDs exactly."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from duewatch.errors import InputError
from duewatch.llm.packing import assemble_sequences, pack_chunks, tokenize_into_chunks
from duewatch.llm.token_shards import TokenShards, write_token_shards
from duewatch.llm.tokens import DocumentTokenizer, resolve_vocabulary_path
from duewatch.sources.files import StoredPath
from duewatch.sources.local import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, as_multiset, make_documents
from tests.support import SimulatedCrash, stop

END_ID = 50256
PIECE_SCHEMA = "doc_id long, piece int, length long, offset string"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return DocumentTokenizer.load(
        spark, resolve_vocabulary_path("byte_bpe_50k.json"), END_ID
    )


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition.value)
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def _unpack_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def _read_token_matrix(shards, *slot_range):
    return np.concatenate([ids for _, ids in shards.read(*slot_range)])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [(None, None)], []])
def test_chunks_are_packed_contiguously_into_sequences(
    spark, like_a_cluster, tokenizer, ids_of, rows
):
    packed = pack_chunks(
        tokenize_into_chunks(make_documents(spark, rows), tokenizer, 1_000), 1_000
    )
    chunks = sorted(packed.collect(), key=lambda row: row.offset)
    tokenized = [(doc_id, ids_of(text)) for doc_id, text in rows]
    expected = [
        (doc_id, pos // 1_000, pos, ids[pos : pos + 1_000])
        for doc_id, ids in tokenized
        for pos in range(0, len(ids), 1_000)
    ]
    assert as_multiset(
        (*row[:3], _unpack_ids(row.ids)) for row in chunks
    ) == as_multiset(expected)

    sequences = assemble_sequences(packed).collect()
    for sequence in sequences:
        seq_chunks, ids = [
            row for row in chunks if row.sequence_id == sequence.sequence_id
        ], _unpack_ids(sequence.ids)
        assert [*sequence.offsets, len(ids)] == np.cumsum(
            [0, *(row.length for row in seq_chunks)]
        ).tolist()
        assert len(ids) <= 1_000 and all(
            ids[row.offset :][: row.length] == _unpack_ids(row.ids)
            for row in seq_chunks
        )
    assert len(sequences) <= sum(row.length for row in chunks) // 1_000 + 2


def test_pack_chunks_assigns_dominant_pair_and_overwrites_conflicting_column(spark):
    chunks = create_local_dataframe(
        spark,
        [(doc_id, 0, size, "old") for doc_id, size in enumerate([7, 3, 6, 2, 2])],
        PIECE_SCHEMA,
    )
    packed = pack_chunks(chunks, 10).select("length", "sequence_id", "offset").collect()
    assert sorted(packed) == [(2, 1, 6), (2, 1, 8), (3, 0, 7), (6, 1, 0), (7, 0, 0)]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_chunks_rejects_invalid_length(spark, length):
    with pytest.raises(InputError, match="length from 1 to 10"):
        pack_chunks(
            create_local_dataframe(spark, [(1, 0, length, "")], PIECE_SCHEMA), 10
        )


def test_shards_store_permuted_corpus_and_support_resumed_reads(
    spark, tokenizer, ids_of, tmp_path
):
    rows = list(dict(EDGE_CASE_ROWS).items())
    shard_dir = tmp_path / "some shards"
    write_token_shards(
        make_documents(spark, rows),
        tokenizer,
        str(shard_dir),
        "key",
        sequence_tokens=500,
        shard_sequences=40,
    )
    shards = TokenShards.open(str(shard_dir))
    token_ids = sum(
        (
            ids_of(text)
            for _, text in sorted(rows, key=lambda row: (row[0] is not None, row[0]))
        ),
        [],
    )
    stored = _read_token_matrix(shards)
    slots = shards.order.forward(np.arange(shards.n_sequences))
    assert stored[slots].ravel().tolist() == token_ids + [END_ID] * (
        -len(token_ids) % 500
    )
    assert (
        b"".join(file.read_bytes() for file in sorted(shard_dir.glob("*.bin")))
        == stored.astype("<u2").tobytes()
    )
    assert (_read_token_matrix(shards, 79, 123) == stored[79:123]).all()

    sequences = sorted(shards.to_frame(spark).collect(), key=lambda row: row.sequence)
    assert [row.slot for row in sequences] == slots.tolist() and sum(
        row.n_tokens for row in sequences
    ) == len(token_ids)
    assert (
        (shard_dir / f"shard-{sequences[0].shard:08d}.bin")
        .read_bytes()[sequences[0].byte_offset :]
        .startswith(sequences[0].ids)
    )


def test_shard_write_is_deterministic_and_retryable_after_crash(
    spark, like_a_cluster, tokenizer, tmp_path, monkeypatch
):
    def write(rows, name, **options):
        return write_token_shards(
            make_documents(spark, rows),
            tokenizer,
            f"{tmp_path}/{name}",
            "key",
            9_000,
            4,
            **options,
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredPath, "write_json", stop)
        write(EDGE_CASE_ROWS, "a", waves=1)
    with pytest.raises(FileNotFoundError):
        TokenShards.open(f"{tmp_path}/a")
    assert (
        _read_token_matrix(write(EDGE_CASE_ROWS, "a", waves=1))
        == _read_token_matrix(write(EDGE_CASE_ROWS[::-1], "b"))
    ).all()
    with pytest.raises(InputError, match="already holds"):
        write(EDGE_CASE_ROWS, "a")


def test_empty_input_produces_no_shards(spark, tokenizer, tmp_path):
    shards = write_token_shards(
        make_documents(spark, []), tokenizer, str(tmp_path), "key"
    )
    assert not list(shards.read()) and not shards.to_frame(spark).collect()
