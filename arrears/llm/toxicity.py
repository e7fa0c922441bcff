"""Toxicity scoring based on fuzzy lexicon matching and context weighting.

Each distinct word in a batch is looked up once (see ``fuzzy_trie``). A hit's evidence is the weight for its
term and edit distance, multiplied by a context factor: lower inside a quotation or near a reported-speech
cue, and higher near a direct-address cue. A logistic function maps the total, density and sliding-window
peak of that evidence to a score.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.batches import append_columns, broadcast
from arrears.llm.fuzzy_trie import MAX_EDITS, LexiconTrie
from arrears.llm.text import Texts, Words

THRESHOLD = 0.3
EDIT_DISCOUNT = 0.8
SIGNALS = ("total_evidence", "evidence_density", "peak_evidence")

# Context factors and their window sizes, in words on either side of a hit.
QUOTED, QUOTE_WINDOW = 0.1, 40
REPORTED, ADDRESSED, CUE_WINDOW = 0.3, 1.5, 4
PEAK_WINDOW = 100

# Cues for reported speech (a term is mentioned, not used) and direct address, in English, German, French and Spanish.
REPORTING_CUES = """
    word words term slur insult quote quoted said called wrote
    wort begriff zitat sagte nannte mot terme citation insulte palabra término cita dijo llamó
""".split()
ADDRESSING_CUES = (
    "you your yourself dich dein deine bist toi vous espèce eres usted".split()
)

# Characters that replace letters in an obfuscated word.
_MASKS = "*@$"
_SEPARATORS = bytes(
    value
    for value in range(128)
    if not chr(value).isalnum() and chr(value) not in _MASKS
)
_TYPOGRAPHY = {'"': "“”„«»", " ": "‘’‚–—…¡¿ "}
_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights for edit distances 0 to ``MAX_EDITS``, and the logistic coefficients for ``SIGNALS``.

    ``innocent`` is an allowlist of words that are never treated as misspellings of a term.
    """

    lexicon: Mapping[str, Sequence[float]]
    innocent: frozenset[str] = frozenset()
    intercept: float = -4.0
    coefficients: Sequence[float] = (1.0, 4.0, 1.5)

    @classmethod
    def of_terms(
        cls, terms: Sequence[str], innocent: Sequence[str] = ()
    ) -> "ToxicityModel":
        """Build a model from a curated list of lower-case terms, each at full weight. Stems end in ``*``."""
        weights = [EDIT_DISCOUNT**edits for edits in range(MAX_EDITS + 1)]
        return cls(dict.fromkeys(terms, weights), frozenset(innocent))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Append ``score`` (0 to 1), ``predicted`` (1 if the score is at least ``threshold``) and evidence columns.

    The evidence columns are ``n_hits``, ``n_misspelled`` (inexact hits), ``n_quoted`` (quoted or reported hits) and
    ``SIGNALS``. Texts without hits, including null or empty ones, get the model's minimum score. Requires no shuffle.
    """
    matcher = broadcast(docs.sparkSession, _Matcher(model))
    schema = "n_hits long, n_misspelled long, n_quoted long, " + ", ".join(
        f"{name} double" for name in SIGNALS
    )
    evidence = append_columns(
        docs, partial(_compute_evidence, matcher), schema, max_bytes=_BATCH_BYTES
    )
    logit = sum(
        (weight * F.log1p(name) for name, weight in zip(SIGNALS, model.coefficients)),
        F.lit(model.intercept),
    )
    scored = evidence.withColumn("score", 1 / (1 + F.exp(-logit)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


class Tokens(NamedTuple):
    """Tokenized texts, with each word encoded as an index into a lower-case vocabulary."""

    texts: Texts
    words: Words
    entries: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, column: pa.Array) -> "Tokens":
        """Tokenize a text column into alphanumeric words, which may contain masking characters."""
        data, offsets = Texts.of(column)
        for replacement, characters in _TYPOGRAPHY.items():
            for character in map(str.encode, characters):
                data = data.replace(
                    character, replacement.encode().ljust(len(character))
                )
        texts = Texts(data, offsets)
        words = Words.of(texts, _SEPARATORS)
        spellings = words.strings().dictionary_encode()
        normalized = [
            word.decode(errors="replace").lower().strip(_MASKS)
            for word in Texts.of(spellings.dictionary).each()
        ]
        vocabulary = pa.array(normalized, pa.string()).dictionary_encode()
        return cls(
            texts,
            words,
            vocabulary.indices.to_numpy()[spellings.indices.to_numpy()],
            vocabulary.dictionary,
        )


class _Matcher:
    def __init__(self, model: ToxicityModel) -> None:
        self._trie = LexiconTrie(list(model.lexicon))
        self._weights = np.array(list(model.lexicon.values()), float).reshape(
            -1, MAX_EDITS + 1
        )
        self._innocent = pa.array(sorted(model.innocent), pa.string())

    def weigh(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's maximum weight across matching terms, and whether it has an exact match."""
        word_idx, term_idx, edits = self._trie.matches(
            vocabulary.to_numpy(zero_copy_only=False)
        )
        is_benign = pc.is_in(vocabulary, self._innocent).to_numpy(zero_copy_only=False)
        weights = np.zeros(len(vocabulary))
        is_exact = np.zeros(len(vocabulary), bool)
        np.maximum.at(
            weights,
            word_idx,
            np.where(
                is_benign[word_idx] & (edits > 0), 0.0, self._weights[term_idx, edits]
            ),
        )
        is_exact[word_idx[edits == 0]] = True
        return weights, is_exact


def _compute_evidence(matcher: Broadcast, batch: pa.RecordBatch) -> tuple:
    tokens = Tokens.of(batch["text"])
    weights, is_exact = matcher.value.weigh(tokens.vocabulary)
    hits = np.flatnonzero((weights > 0)[tokens.entries])
    text_idx = np.searchsorted(tokens.words.offsets, hits, "right") - 1

    def get_window_bounds(radius: int) -> tuple[np.ndarray, np.ndarray]:
        start = tokens.words.offsets[text_idx]
        end = tokens.words.offsets[text_idx + 1]
        return np.maximum(hits - radius, start), np.minimum(hits + radius + 1, end)

    def has_nearby_cue(cues: Sequence[str]) -> np.ndarray:
        is_cue = pc.is_in(tokens.vocabulary, pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        cue_start, cue_end = np.searchsorted(
            np.flatnonzero(is_cue[tokens.entries]), get_window_bounds(CUE_WINDOW)
        )
        return cue_end > cue_start

    contexts = [
        _is_quoted(tokens, hits, *get_window_bounds(QUOTE_WINDOW)),
        has_nearby_cue(ADDRESSING_CUES),
        has_nearby_cue(REPORTING_CUES),
    ]
    factors = np.select(contexts, [QUOTED, ADDRESSED, REPORTED], 1.0)
    evidence = weights[tokens.entries[hits]] * factors

    total = np.bincount(text_idx, evidence, len(batch))
    peak = np.zeros(len(batch))
    peak_bounds = np.searchsorted(hits, get_window_bounds(PEAK_WINDOW // 2)).T.ravel()
    np.maximum.at(
        peak, text_idx, np.add.reduceat(np.append(evidence, 0.0), peak_bounds)[::2]
    )
    density = (
        total * PEAK_WINDOW / np.maximum(np.diff(tokens.words.offsets), PEAK_WINDOW)
    )
    hit_groups = (
        text_idx,
        text_idx[~is_exact[tokens.entries[hits]]],
        text_idx[factors < 1],
    )
    return (
        *(np.bincount(group, minlength=len(batch)) for group in hit_groups),
        total,
        density,
        peak,
    )


def _is_quoted(
    tokens: Tokens, hits: np.ndarray, window_start: np.ndarray, window_end: np.ndarray
) -> np.ndarray:
    """Return whether each hit is on a line starting with ``>``, or enclosed in quotes within its line and window."""
    texts, words = tokens.texts, tokens.words
    hit_offsets = words.starts[hits]
    line_starts = np.union1d(np.flatnonzero(texts.among(b"\n")) + 1, texts.offsets)
    line_idx = np.searchsorted(line_starts, hit_offsets, "right") - 1

    quote_offsets = np.append(np.flatnonzero(texts.among(b'"')), len(texts.data))
    next_quote = np.searchsorted(quote_offsets, hit_offsets)
    is_open = (
        next_quote - np.searchsorted(quote_offsets, line_starts[line_idx])
    ) % 2 == 1
    opening_word, closing_word = np.searchsorted(
        words.starts, [quote_offsets[next_quote - 1], quote_offsets[next_quote]]
    )
    is_enclosed = (
        (quote_offsets[next_quote] < line_starts[line_idx + 1])
        & (window_start <= opening_word)
        & (closing_word <= window_end)
    )
    return is_open & is_enclosed | (
        np.frombuffer(texts.data, np.uint8)[line_starts[line_idx]] == ord(">")
    )
