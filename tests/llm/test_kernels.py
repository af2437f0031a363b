"""The algorithms that run inside tasks, against their definitions."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from duewatch.llm.arrays import (
    sizes_to_offsets,
    splitmix64,
    stable_argsort,
    rolling_hashes,
)
from duewatch.llm.bwt import ShardTransforms, transform
from duewatch.llm.fm_index import FmIndex
from duewatch.llm.lattice import Lattice, PieceTrie
from duewatch.llm.packing_plan import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from duewatch.llm.perfect_hash import PerfectHash
from duewatch.llm.permutation import FeistelPermutation
from duewatch.llm.suffixes import build_suffix_array, add_terminators
from duewatch.llm.texts import NON_WHITESPACE_TABLE, Texts
from duewatch.llm.tokens import Encoder, resolve_vocabulary_path
from duewatch.llm.weighted_minhash import compute_signatures
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS


def _make_texts(strings):
    return Texts.of(pa.array(strings, pa.binary()))


def _random_strings(rng, alphabet=b"ab", most=6, longest=60):
    return [
        bytes(rng.choices(alphabet, k=rng.randrange(longest)))
        for _ in range(rng.randint(1, most))
    ]


def _bin_loads(patterns):
    return sorted(
        sum(size * each for size, each in contents)
        for contents, bins in patterns
        for _ in range(bins)
    )


@pytest.mark.parametrize("bits", [1, 20, 64])
def test_the_packed_sort_is_stable(bits):
    keys = splitmix64(np.arange(5_000, dtype=np.uint64) % 700) >> (64 - bits)
    assert (stable_argsort(keys) == np.argsort(keys, kind="stable")).all()


def test_words_and_windows_hash_alike_exactly_when_they_are_equal():
    strings = _random_strings(
        random.Random(1), b"aaaaaaaaab\x00 ", most=300, longest=400
    )
    words = _make_texts(strings).words(NON_WHITESPACE_TABLE)
    expected = b" ".join(strings).split()
    numbers, distinct = words.numbered()
    assert distinct.take(numbers).to_pylist() == expected
    for size in (1, 2, 3, 5):
        found = rolling_hashes(words.hashes(), size).tolist()
        windows = brute_force.sliding_windows(expected, size)
        assert (
            len(set(found))
            == len(set(windows))
            == len(set(zip(found, windows, strict=True)))
        )


def test_suffixes_are_sorted():
    rng = random.Random(2)
    for _ in range(300):
        strings = _make_texts(
            _random_strings(rng, rng.choice([b"a", b"ab", b"\x00\xf4"]))
            * rng.randint(1, 2)
        )
        text = add_terminators(strings.data, strings.bounds)[0]
        expected = sorted(
            range(len(text)), key=lambda at: text[at:].tobytes().partition(b"\0")[0]
        )
        assert build_suffix_array(text).tolist() == expected


def test_merged_transforms_give_the_intervals_of_equal_prefixes():
    rng = random.Random(3)
    for _ in range(300):
        shards, prefix = [
            _random_strings(rng) for _ in range(rng.randint(1, 4))
        ], rng.randint(1, 12)
        strings = _make_texts(sum(shards, []))
        expected = defaultdict(set)
        for first, end in zip(strings.bounds, strings.bounds[1:]):
            for at in range(first, end - prefix + 1):
                expected[strings.data[at : at + prefix].tobytes()].add(at)
        merged = ShardTransforms([transform(_make_texts(shard)) for shard in shards])
        rows, opens = merged.repeated_intervals(prefix)
        found = np.split(merged.positions(strings.bounds)[rows], np.flatnonzero(opens))[
            1:
        ]
        assert list(map(set, found)) == [
            places for _, places in sorted(expected.items()) if len(places) > 1
        ]


def test_the_fm_index_locates_every_occurrence():
    rng = random.Random(4)
    for _ in range(200):
        strings = _make_texts([*_random_strings(rng, range(5)), bytes(range(5))])
        index = FmIndex(
            strings.data.astype(np.int32), strings.bounds, rng.choice([1, 3, 16])
        )
        phrase = rng.choices([0, 0, 1, 2, 3, 4, -1], k=rng.randint(1, 3))
        (low,), (high,) = index.search(
            np.array(phrase), np.array([0]), np.array([len(phrase)])
        )
        places = (
            range(first, end - len(phrase) + 1)
            for first, end in zip(strings.bounds, strings.bounds[1:])
        )
        expected = [
            at
            for each in places
            for at in each
            if strings.data[at : at + len(phrase)].tolist() == phrase
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_the_hash_is_minimal_and_perfect(size):
    digests = np.zeros((size, 4), np.uint64)
    digests[:, 3] = np.arange(size)
    table = PerfectHash.build(digests)
    assert sorted(table.slots(digests)) == list(range(size))
    assert sum(table.level_sizes) <= 3.5 * size + 200


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000, 65_537])
def test_the_permutation_is_one_to_one(size):
    order = FeistelPermutation(size, "key")
    numbers = np.arange(size)
    assert (np.sort(order.forward(numbers)) == numbers).all()
    assert (order.backward(order.forward(numbers)) == numbers).all()


def test_permutations_are_unrelated_to_the_input_and_to_each_other():
    numbers = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(numbers), key).forward(numbers) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([numbers, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


@pytest.mark.parametrize("n_terms", [3, 200, 20_000])
def test_samples_agree_as_often_as_the_weighted_similarity_says(n_terms):
    rng = np.random.default_rng(n_terms)
    terms = np.tile(splitmix64(np.arange(1, n_terms + 1, dtype=np.uint64)), 2)
    weights = rng.uniform(1, 15, (2, n_terms))
    left, right = compute_signatures(
        terms, weights.ravel(), sizes_to_offsets([n_terms] * 2), 800, seed=1
    )
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.05
    )


def test_the_lattice_sums_over_all_segmentations():
    rng = random.Random(5)
    chance = {
        piece: rng.random()
        for piece in (b"a", b"b", b"ab", b"ba", b"aa", b"abab", b"bbb")
    }
    words = [word + b"a" for word in _random_strings(rng, most=40, longest=11)]
    lattice = Lattice(
        _make_texts(words), PieceTrie(list(chance)), np.log(list(chance.values()))
    )
    totals, uses = [], Counter()
    for copies, word in enumerate(words):
        paths = [
            (math.prod(map(chance.get, path)), path)
            for path in brute_force.segmentations(word, chance)
        ]
        totals.append(sum(weight for weight, _ in paths))
        for weight, path in paths:
            for piece in path:
                uses[piece] += copies * weight / totals[-1]
    assert lattice.log_likelihoods() == pytest.approx(np.log(totals))
    assert lattice.expected_uses(np.arange(len(words))) == pytest.approx(
        [uses[piece] for piece in chance]
    )


def test_the_reduction_never_costs_a_bin():
    rng, sizes_fixed = random.Random(6), Counter()
    for _ in range(1_500):
        lengths = [
            rng.randint(rng.choice([1, 6, 8]), rng.choice([15, 20, 30]))
            for _ in range(rng.randint(1, 9))
        ]
        fixed, left = reduce_by_dominance(np.bincount(lengths, minlength=31))
        rest = np.repeat(np.arange(31), left).tolist()
        assert max(_bin_loads(fixed), default=0) <= 30 and sum(_bin_loads(fixed)) + sum(
            rest
        ) == sum(lengths)
        assert len(_bin_loads(fixed)) + brute_force.min_bin_count(
            rest, 30
        ) == brute_force.min_bin_count(lengths, 30)
        sizes_fixed.update(
            sum(each for _, each in pattern.contents) for pattern in fixed
        )
    assert sizes_fixed.keys() == {1, 2, 3}


def test_packing_a_histogram_equals_packing_item_by_item():
    rng = random.Random(7)
    for _ in range(300):
        lengths = rng.choices(
            rng.sample(range(1, 41), rng.randint(1, 9)), k=rng.randrange(120)
        )
        patterns = best_fit_decreasing(
            np.bincount(np.array(lengths, int), minlength=41)
        )
        assert _bin_loads(patterns) == brute_force.best_fit_loads(lengths, 40)


def test_the_plan_does_not_grow_with_the_number_of_items():
    counts = np.random.default_rng(8).integers(0, 10**10, 513)
    counts[0] = 0
    assert len(plan_bins(counts)) <= 4 * 512


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_word_by_word_gives_the_ids_of_whole_texts(name):
    tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path(name).removeprefix("file://")
    )
    rng = random.Random(9)
    pieces = [*" \n\t\r\x0b\x0c\x1c\x00\x85\xa0\u1680\u2003\u2028\u205f\u3000"]
    pieces += [*"\u0301aÉΣ1'|.©—", "'s", " ", "<|endoftext|>"]
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        "".join(rng.choices(pieces, k=12)) for _ in range(5_000)
    ]
    encoder = Encoder(tokenizer.to_str())
    assert encoder.by_word
    for some in (texts[::2], texts):
        ids, bounds = encoder.encode(pa.array(some))
        expected = [
            each.ids for each in tokenizer.encode_batch(some, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_a_tokenizer_that_joins_words_is_given_whole_texts():
    joining = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    assert Encoder(joining.to_str()).encode(pa.array(["e e"]))[0].tolist() == [2, 0]
