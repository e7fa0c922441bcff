"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

Text is normalised to lowercase, letter-only words padded with a space on each side. Its profile
lists the most frequent n-grams of one to three characters, with ties broken by code point order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.arrays import (
    distinct,
    lookup,
    lengths_to_offsets,
    concat_ranges,
    value_counts,
)
from arrears.llm.batches import append_columns, broadcast, map_batches
from arrears.llm.text import Texts

UNDETERMINED = "und"
LANGUAGE_NGRAMS = 3000
DOCUMENT_NGRAMS = 300
MAX_LANGUAGES = 500
MIN_SCORE = 0.2

# An n-gram is packed into one integer as three 21-bit code points; shorter n-grams are zero-padded.
_POINT_BITS = 21
_ABSENT, _BLANK = 0, 1


@dataclass(frozen=True)
class LanguageProfiles:
    """N-grams per language in descending frequency order. A missing n-gram incurs a rank penalty of ``size``."""

    ngrams: Mapping[str, Sequence[str]]
    size: int


def learn_profiles(docs: DataFrame, size: int = LANGUAGE_NGRAMS) -> LanguageProfiles:
    """Rank the n-grams of each ``lang`` over all of its documents; rows with a null ``lang`` are ignored.

    Counts are pre-aggregated before the shuffle, and only the top ``size`` n-grams per language are collected.
    To bound the broadcast size, raises ``ValueError`` if the result exceeds ``MAX_LANGUAGES`` full profiles.
    """
    labelled_docs = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna(subset="lang")
    counts = map_batches(
        labelled_docs, _count_by_language, "lang string, ngram long, n long"
    )
    totals = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    top_ngrams = (
        totals.withColumn("place", rank)
        .filter(F.col("place") <= size)
        .orderBy("lang", "place")
    )
    top_ngrams = (
        top_ngrams.limit(MAX_LANGUAGES * size + 1).select("lang", "ngram").toArrow()
    )
    if len(top_ngrams) > MAX_LANGUAGES * size:
        raise ValueError(f"the column lang names more than {MAX_LANGUAGES} languages")
    ngrams: dict[str, list[str]] = {}
    for language, ngram in zip(
        top_ngrams["lang"].to_pylist(), top_ngrams["ngram"].to_pylist()
    ):
        ngrams.setdefault(language, []).append(_decode_ngram(ngram))
    return LanguageProfiles(ngrams, size)


def with_languages(
    docs: DataFrame, profiles: LanguageProfiles, document_ngrams: int = DOCUMENT_NGRAMS
) -> DataFrame:
    """Append ``lang_pred``, the language with the minimum out-of-place distance, and ``score``, without a shuffle.

    The distance is the sum of rank differences between the text's top ``document_ngrams`` n-grams and the
    language profile. ``score`` is 1 minus the ratio of that distance to the maximum possible distance. Ties are
    broken by language name, ascending. Text that is null or has no letters is ``UNDETERMINED`` with a score
    of 0, as is every text if there are no profiles.
    """
    ranks = broadcast(docs.sparkSession, _NgramRanks(profiles))
    return append_columns(
        docs,
        partial(_identify_languages, ranks, document_ngrams),
        "lang_pred string, score double",
    )


def filter_identified_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return documents with an identified language and a score of at least ``min_score``, preserving the schema."""
    predictions = with_languages(
        docs.select(F.struct("*").alias("row"), "text"), profiles
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


class _NgramRanks:
    """Per-language lookup tables of sorted, packed n-grams and their ranks."""

    def __init__(self, profiles: LanguageProfiles) -> None:
        self.size = profiles.size
        self.languages = sorted(profiles.ngrams)
        self.tables = []
        for language in self.languages:
            packed = np.array(
                [_encode_ngram(ngram) for ngram in profiles.ngrams[language]], np.int64
            )
            self.tables.append((np.sort(packed), np.argsort(packed)))


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(character) << (_POINT_BITS * (2 - position))
        for position, character in enumerate(ngram)
    )


def _decode_ngram(ngram: int) -> str:
    return "".join(
        chr((ngram >> (_POINT_BITS * slot)) % 2**_POINT_BITS) for slot in (2, 1, 0)
    ).rstrip("\0")


def _normalise_character(character: str) -> int:
    return ord(character.lower()[0]) if category(character)[0] in "LM" else ord(" ")


def _count_ngrams(
    column: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group and return (group ids, n-grams, counts), sorted by group id and n-gram.

    Characters are dictionary-encoded per slice in at most 18 bits, so each pair fits in one integer sort key.
    """
    texts = [text.decode(errors="replace") for text in Texts.of(column).each()]
    texts = [text if any(map(str.isalpha, text)) else "" for text in texts]
    code_points = np.frombuffer(f" {' '.join(texts)}  ".encode("utf-32-le"), np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    normalised = np.array(
        [_normalise_character(chr(code_point)) for code_point in unique_code_points]
    )
    alphabet = distinct(np.append(normalised, _ABSENT))
    symbol_lookup = np.zeros(unique_code_points[-1] + 1, np.uint64)
    symbol_lookup[unique_code_points] = np.searchsorted(alphabet, normalised)
    symbols = symbol_lookup[code_points]
    bits = len(alphabet).bit_length()

    group_prefix = np.repeat(
        group_ids.astype(np.uint64) << (3 * bits), [len(text) + 1 for text in texts]
    )
    is_letter = symbols > _BLANK
    unigrams = group_prefix | (symbols[:-2] << (2 * bits))
    bigrams = unigrams | (symbols[1:-1] << bits)
    trigrams = bigrams | symbols[2:]
    first_is_letter = is_letter[:-2]
    second_is_letter = is_letter[1:-1]
    keys, counts = value_counts(
        np.concatenate(
            [
                unigrams[first_is_letter],
                bigrams[first_is_letter | second_is_letter],
                trigrams[second_is_letter],
            ]
        )
    )

    ngrams = np.zeros(len(keys), np.int64)
    for slot in range(3):
        ngrams |= alphabet[(keys & (2**bits - 1)).view(np.int64)] << (
            slot * _POINT_BITS
        )
        keys >>= bits
    return keys.view(np.int64), ngrams, counts


def _count_by_language(batch: pa.RecordBatch) -> tuple:
    languages = batch["lang"].dictionary_encode()
    language_ids, ngrams, counts = _count_ngrams(
        batch["text"], languages.indices.to_numpy()
    )
    return languages.dictionary.take(language_ids), ngrams, counts


def _identify_languages(
    ranks: Broadcast, document_ngrams: int, batch: pa.RecordBatch
) -> tuple:
    model: _NgramRanks = ranks.value
    doc_idx, ngrams, counts = _count_ngrams(batch["text"], np.arange(len(batch)))
    n_distinct = np.bincount(doc_idx, minlength=len(batch))
    count_bound = counts.max(initial=0) + 1
    sort_keys = np.sort(
        ((doc_idx + 1) * count_bound - counts) * len(doc_idx) + np.arange(len(doc_idx))
    )
    n_ranked = np.minimum(n_distinct, document_ngrams)
    top_idx = sort_keys[
        concat_ranges(lengths_to_offsets(n_distinct)[:-1], n_ranked)
    ] % max(len(doc_idx), 1)
    doc_idx = doc_idx[top_idx]
    doc_rank = concat_ranges(0, n_ranked)
    vocabulary, vocab_idx = np.unique(ngrams[top_idx], return_inverse=True)

    max_distance = n_ranked * model.size
    predictions = np.full(len(batch), UNDETERMINED, object)
    min_distance = np.where(n_ranked > 0, np.inf, 0.0)
    for language, (profile_ngrams, profile_ranks) in zip(model.languages, model.tables):
        profile_idx = lookup(profile_ngrams, vocabulary)
        language_rank = np.where(
            profile_idx >= 0, profile_ranks[profile_idx], -model.size
        )[vocab_idx]
        distance = np.bincount(
            doc_idx,
            np.minimum(np.abs(doc_rank - language_rank), model.size),
            len(batch),
        )
        predictions[distance < min_distance], min_distance = language, np.minimum(
            distance, min_distance
        )
    return predictions, (
        max_distance - np.minimum(min_distance, max_distance)
    ) / np.maximum(max_distance, 1)
