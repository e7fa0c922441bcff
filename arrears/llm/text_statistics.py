"""Per-document word, symbol and repetition counts, and the derived ratios used by quality rules."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.arrays import (
    count_by_list,
    distinct,
    lengths_to_offsets,
    offsets_to_parent_indices,
    rolling_hashes,
)
from arrears.llm.batches import append_columns
from arrears.llm.text import Texts, Words

REPEAT_WINDOW = 3

_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": b".,;:!?",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)

# Maps each ratio name to its (numerator, denominator) columns.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Append ``COUNT_COLUMNS`` for each full text, without a shuffle. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_repeat_words`` counts
    words covered by a trigram that repeats within the text, including its first occurrence. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. The remaining
    columns count ASCII characters: the symbols ``#*$%&|<>``, uppercase letters, digits and ``.,;:!?``.
    """
    return append_columns(
        docs, _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )


def ratio_columns() -> dict[str, Column]:
    """Return length-normalized ratio expressions over ``COUNT_COLUMNS``. A zero denominator gives 0."""
    return {
        name: F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
        for name, (numerator, denominator) in _RATIOS.items()
    }


def _compute_text_counts(batch: pa.RecordBatch) -> tuple:
    texts = Texts.of(batch["text"])
    words = Words.of(texts)
    hashes = words.hashes()
    offsets = words.offsets.tolist()
    word_bytes = np.diff(lengths_to_offsets(words.ends - words.starts)[words.offsets])
    continuation_bytes = count_by_list(
        texts.among(bytes(range(0x80, 0xC0))), texts.offsets
    )
    lines = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts.each()
    ]
    return (
        np.diff(words.offsets),
        word_bytes - continuation_bytes,
        [len(distinct(hashes[start:end])) for start, end in zip(offsets, offsets[1:])],
        count_by_list(_in_repeated_window(hashes, words.offsets), words.offsets),
        [len(doc_lines) for doc_lines in lines],
        [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines],
        *(
            count_by_list(texts.among(chars), texts.offsets)
            for chars in _CHARACTER_CLASSES.values()
        ),
    )


def _in_repeated_window(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    text_idx = offsets_to_parent_indices(offsets)
    window_hashes = rolling_hashes(hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_idx[: len(window_hashes)] == text_idx[REPEAT_WINDOW - 1 :]
    )
    keys = window_hashes[starts] + text_idx[starts].view(np.uint64)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    is_covered = np.zeros(len(hashes), bool)
    for step in range(REPEAT_WINDOW):
        is_covered[repeat_starts + step] = True
    return is_covered
