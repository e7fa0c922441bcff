"""Brute-force reference implementations of the exact operators, for small inputs."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

from tests.llm.corpus import Row, sort_rows

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def sliding_windows(symbols: Sequence, width: int) -> list:
    return [symbols[start : start + width] for start in range(len(symbols) - width + 1)]


def coverage_mask(length: int, starts: Sequence[int], width: int) -> bytearray:
    mask = bytearray(length)
    for start in starts:
        mask[start : start + width] = b"\1" * width
    return mask


def repeated_passages(rows: Sequence[Row], width: int = 50) -> list[tuple]:
    """Return (id, word count, removed word count, remaining words) for each row."""
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, doc_id, words(text))
        for doc_id, text in rows
    ]
    min_rank_by_hash, result = {}, []
    for rank, _, tokens in ranked_docs:
        for window_hash in map(hash, sliding_windows(tokens, width)):
            min_rank_by_hash[window_hash] = min(
                min_rank_by_hash.get(window_hash, rank), rank
            )
    for rank, doc_id, tokens in ranked_docs:
        starts = [
            start
            for start, window in enumerate(sliding_windows(tokens, width))
            if min_rank_by_hash[hash(window)] < rank
        ]
        mask = coverage_mask(len(tokens), starts, width)
        result.append(
            (
                doc_id,
                len(tokens),
                sum(mask),
                tuple(word for word, removed in zip(tokens, mask) if not removed),
            )
        )
    return sort_rows(result)


def repeated_bytes(rows: Sequence[Row], width: int = 400) -> list[tuple]:
    """Return (id, byte count, removed byte count, removed span count, remaining bytes) for each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    result = []
    counts = Counter(
        hash(window)
        for _, data in encoded_docs
        for window in sliding_windows(data, width)
    )
    for doc_id, data in encoded_docs:
        starts = [
            start
            for start, window in enumerate(sliding_windows(data, width))
            if counts[hash(window)] > 1
        ]
        mask = coverage_mask(len(data), starts, width)
        kept_bytes = bytes(byte for byte, removed in zip(data, mask) if not removed)
        result.append(
            (
                doc_id,
                len(data),
                sum(mask),
                sum(removed for removed, _ in groupby(mask)),
                kept_bytes,
            )
        )
    return sort_rows(result)


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = words((text or "").translate(_LOWER))
    return frozenset(sliding_windows(tokens, min(width, len(tokens))) if tokens else [])


def links(
    rows: Sequence[Row], width: int = 5, threshold_percent: int = 80
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by (larger id, smaller id)."""
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    similarities = {}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if (
            left_id != right_id
            and overlap
            and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
        ):
            similarities[max(left_id, right_id), min(left_id, right_id)] = (
                overlap / len(left | right)
            )
    return similarities


def smallest_reachable(edges: Sequence[tuple[int, int]]) -> dict[int, int]:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def similarity_clusters(
    rows: Sequence[Row], width: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    """Return (id, distinct shingle count, component id) for each row."""
    component_ids = smallest_reachable(list(links(rows, width, threshold_percent)))
    return sort_rows(
        (doc_id, len(shingles(text, width)), component_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    )


def contamination(
    rows: Sequence[Row], benchmark_items: Sequence[Row], width: int = 13
) -> list[tuple]:
    """Return (id, word count, matched word count, matched item ids, contamination flag) for each row."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
            )
        )

    item_ids_by_ngram, result = defaultdict(set), []
    for item_id, text in benchmark_items:
        if tokens := tokenize(text):
            for ngram in sliding_windows(tokens, min(width, len(tokens))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(sliding_windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        item_ids = sorted(map(str, matched_ids - {None}))
        result.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                item_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
            )
        )
    return sort_rows(result)


def text_statistics(text: str | None) -> tuple:
    """Count words, word code points, symbols, duplicate lines and words in repeated trigrams; flag base rule failure."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 3))
    n_repeat = sum(
        coverage_mask(
            len(tokens),
            [
                start
                for start, trigram in enumerate(sliding_windows(tokens, 3))
                if counts[trigram] > 1
            ],
            3,
        )
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        tokens
    ) < 50 or 2 * n_repeat > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        base_failed,
    )


def edit_distances(term: str, word: str) -> list[int]:
    """Return the Levenshtein distance from ``term`` to each prefix of ``word``."""
    row = list(range(len(word) + 1))
    for term_char in term:
        prev_row, row = row, [row[0] + 1]
        for position, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[position] + (term_char != word_char),
                    prev_row[position + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row
