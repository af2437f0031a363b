"""Brute-force reference implementations of the operators. Documents are ``(doc_id, text)`` pairs."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations


def utf8(text):
    return (text or "").encode()


def sliding_windows(items, size):
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def without_repeated_windows(docs, window_size):
    tokenized = [(doc_id, utf8(text).split()) for doc_id, text in docs]
    counts = Counter(
        window
        for _, words in tokenized
        for window in sliding_windows(words, window_size)
    )
    for doc_id, words in tokenized:
        starts = [
            i
            for i, window in enumerate(sliding_windows(words, window_size))
            if counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_positions), b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        ).decode()


def without_repeated_bytes(docs, window_size):
    first_doc_by_window = {}
    for doc_id, data in sorted(
        (doc_id, utf8(text)) for doc_id, text in docs if doc_id is not None
    ):
        for i in range(len(data) - window_size + 1):
            first_doc_by_window.setdefault(data[i : i + window_size], doc_id)
    for doc_id, text in docs:
        data = utf8(text)
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[i : i + window_size]] < doc_id
            ):
                removal_mask[i : i + window_size] = b"x" * window_size
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def contamination(docs, benchmark_items, ngram_size):
    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", utf8(text).lower())

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in sliding_windows(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for i, ngram in enumerate(sliding_windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(i, i + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        item_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(matched_positions), item_ids, bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


def tf_idf(texts, shingle_size):
    tokenized = {text: utf8(text).lower().split() for text in texts}
    counts = {
        text: Counter(sliding_windows(words, shingle_size) or [tuple(words)])
        for text, words in tokenized.items()
    }
    doc_frequency = Counter(
        shingle for shingles in counts.values() for shingle in shingles
    )

    def compute_weight(shingle, count):
        return (1 + math.log(count)) * math.log(
            (len(counts) + 1) ** 2 / doc_frequency[shingle]
        )

    return {
        text: {
            shingle: compute_weight(shingle, count)
            for shingle, count in shingles.items()
        }
        for text, shingles in counts.items()
    }


def weighted_jaccard(left, right):
    intersection = sum(
        min(left[term], right[term]) for term in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def near_duplicate_clusters(docs, shingle_size=5, threshold=0.8):
    """Yield each row's document ID, cluster ID and cluster size, using all-pairs comparison."""
    vectors = tf_idf({text or "" for _, text in docs}, shingle_size)
    clusters = {text: {text} for text in vectors}
    for left, right in combinations(vectors, 2):
        if (
            right not in clusters[left]
            and weighted_jaccard(vectors[left], vectors[right]) >= threshold
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    for doc_id, text in docs:
        member_ids = [
            other_id
            for other_id, other_text in docs
            if (other_text or "") in clusters[text or ""]
        ]
        yield doc_id, min(set(member_ids) - {None}, default=None), len(member_ids)


def segmentations(word, vocabulary):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in vocabulary:
            yield from (
                [word[:size], *rest] for rest in segmentations(word[size:], vocabulary)
            )


def base_scores(docs, is_training_doc):
    tokenized = [
        (doc_id, [*utf8(text).lower().split(), "end"]) for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def min_bin_count(lengths, capacity):
    @cache
    def search(remaining, free_capacities):
        if not remaining:
            return len(free_capacities)
        placements = [
            (*free_capacities[:i], free - remaining[0], *free_capacities[i + 1 :])
            for i, free in enumerate((*free_capacities, capacity))
        ]
        return min(
            search(remaining[1:], tuple(sorted(placement)))
            for placement in placements
            if min(placement) >= 0
        )

    return search(tuple(sorted(lengths, reverse=True)), ())


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)
