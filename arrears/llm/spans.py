"""Utilities for merging half-open spans and removing them from text."""

from collections.abc import Iterable, Sequence

import numpy as np

from arrears.llm.text import Texts, Words

SPANS_TYPE = "array<struct<start: long, end: long>>"

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def split_around_spans(text: bytes, spans: Iterable[Span]) -> list[bytes]:
    """Return the segments of ``text`` before, between and after the given sorted byte spans."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def remove_word_spans(
    texts: Texts, words: Words, spans_per_text: Sequence[Sequence[Span]]
) -> list[bytes]:
    """Remove the given sorted word spans from each text, preserving the surrounding bytes."""
    kept_texts = texts.each()
    for row, spans in enumerate(spans_per_text):
        if spans:
            starts, ends = np.array(spans).T + words.offsets[row]
            offset = texts.offsets[row]
            kept_texts[row] = b"".join(
                split_around_spans(
                    kept_texts[row],
                    zip(words.starts[starts] - offset, words.ends[ends - 1] - offset),
                )
            )
    return kept_texts
