"""Train a toxicity model on labelled documents: select the lexicon, weight misspellings and calibrate scores."""

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.arrays import distinct, offsets_to_parent_indices
from arrears.llm.batches import map_batches, materialize, text_slices
from arrears.llm.fuzzy_trie import ANY_ENDING, MAX_EDITS, MAX_TERM_LENGTH, LexiconTrie
from arrears.llm.labels import MAX_LABELLED, sample_labelled_docs
from arrears.llm.shingles import Similarity
from arrears.llm.toxicity import (
    EDIT_DISCOUNT,
    SIGNALS,
    Tokens,
    ToxicityModel,
    with_toxicity,
)
from arrears.operators.joins import join_lookup

MAX_TERMS = 2000
MAX_BENIGN_WORDS = 100_000

_MIN_TERM_LENGTH = 3
_STEM_LENGTHS = range(4, 9)
_MIN_VOCABULARY = 10_000
_WORDS_PER_FALSE_POSITIVE = 50
# A term's confidence rises from 0 to 1 as the lower bound on its toxic rate moves between these fractions
# of the distance from the base rate to 1.
_SOME_TRUST, _FULL_TRUST = 0.2, 0.4
_SKETCH_SIZE = 8
_BATCH_BYTES = 2**22
_RIDGE = 0.05
_NEWTON_STEPS = 50


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model to at most ``max_labelled`` of the ``labels`` (``doc_id``, ``toxic`` 0 or 1); nulls are ignored.

    The lexicon holds up to ``max_terms`` words and stems that are, with high confidence, much more frequent in toxic
    documents. Documents are deduplicated first, since duplicates would make all their rare words look toxic.
    Without toxic labels the lexicon is empty, and every text gets the same low score.
    """
    examples = _deduplicate_examples(
        sample_labelled_docs(docs, labels, "toxic", max_labelled)
    )
    rebatch = partial(text_slices, max_bytes=_BATCH_BYTES)
    word_counts = map_batches(
        examples.select("text", "label"),
        _count_document_frequencies,
        "word string, toxic long, clean long",
        rebatch,
    )
    word_counts = materialize(_sum_label_counts(word_counts, "word"), "word-uses")
    totals = _sum_label_counts(word_counts).first()
    base_rate = (totals["toxic"] or 0) / (
        (totals["toxic"] or 0) + (totals["clean"] or 1)
    )

    model = _fit_spelling_weights(
        word_counts, _select_terms(word_counts, base_rate, max_terms), base_rate
    )
    evidence = (
        with_toxicity(examples, model)
        .groupBy("doc_id")
        .agg(F.max(F.struct("label", *SIGNALS)).alias("row"))
    )
    table = evidence.select("doc_id", "row.*").toArrow().sort_by("doc_id")
    signals = np.log1p([table[name].to_numpy() for name in SIGNALS]).T
    intercept, *coefficients = _fit_logistic(
        signals, table["label"].to_numpy(), [model.intercept, *model.coefficients]
    )
    return replace(model, intercept=intercept, coefficients=tuple(coefficients))


def _sum_label_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that share at least half of their bottom-k shingle sketch with earlier ones of the same label."""
    sketches = materialize(
        map_batches(examples, _compute_sketches, "doc_id long, shingle long"),
        "label-sketches",
    )
    first_ids = sketches.groupBy("shingle").agg(F.min("doc_id").alias("first_id"))
    overlap = F.avg((F.col("first_id") < F.col("doc_id")).cast("int")).alias("shared")
    duplicates = (
        join_lookup(sketches, first_ids, "shingle")
        .groupBy("doc_id")
        .agg(overlap)
        .filter(F.col("shared") >= 0.5)
    )
    return examples.join(
        F.broadcast(materialize(duplicates.select("doc_id"), "label-copies")),
        "doc_id",
        "left_anti",
    )


def _compute_sketches(batch: pa.RecordBatch) -> tuple:
    sketches = [
        shingles[:_SKETCH_SIZE] for shingles in Similarity().sets(batch["text"])
    ]
    row_idx = np.repeat(np.arange(len(batch)), [len(shingles) for shingles in sketches])
    labels = batch["label"].to_numpy(zero_copy_only=False)
    return (
        batch["doc_id"].take(row_idx),
        np.concatenate(sketches).view(np.int64) ^ labels[row_idx],
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> tuple:
    """Count the toxic and clean documents that contain each word."""
    tokens = Tokens.of(batch["text"])
    vocab_size = len(tokens.vocabulary)
    text_idx, word_idx = np.divmod(
        distinct(
            offsets_to_parent_indices(tokens.words.offsets) * vocab_size
            + tokens.entries
        ),
        max(vocab_size, 1),
    )
    is_toxic = batch["label"].to_numpy(zero_copy_only=False)[text_idx]
    return tokens.vocabulary, *(
        np.bincount(word_idx[mask], minlength=vocab_size)
        for mask in (is_toxic, ~is_toxic)
    )


def _wilson_lower_bound(vocab_size: int) -> Column:
    """Return the lower bound of the Wilson score interval for a term's toxic rate.

    The interval widens with vocabulary size to correct for multiple comparisons, as more words look toxic by chance.
    """
    toxic = F.col("toxic").cast("double")
    clean = F.col("clean")
    z_squared = math.log(max(vocab_size, _MIN_VOCABULARY) / _WORDS_PER_FALSE_POSITIVE)
    margin = F.sqrt(z_squared * (toxic * clean / (toxic + clean) + z_squared / 4))
    return (toxic + z_squared / 2 - margin) / (toxic + clean + z_squared)


def _select_terms(
    word_counts: DataFrame, base_rate: float, max_terms: int
) -> dict[str, float]:
    """Return the top words and stems, each with a confidence (at most 1) based on its document frequencies."""
    word = F.col("word")
    full_word = F.when(F.length(word).between(_MIN_TERM_LENGTH, MAX_TERM_LENGTH), word)
    stems = [
        F.when(F.length(word) >= n, F.concat(F.left(word, F.lit(n)), F.lit(ANY_ENDING)))
        for n in _STEM_LENGTHS
    ]
    candidates = word_counts.select(
        F.explode(F.array_compact(F.array(full_word, *stems))).alias("term"),
        "toxic",
        "clean",
    )

    # A stem must qualify without its most toxic word, which is already a separate candidate.
    top_word_count = F.when(
        F.col("term").endswith(ANY_ENDING), F.max("toxic")
    ).otherwise(0)
    terms = candidates.groupBy("term").agg(
        (F.sum("toxic") - top_word_count).alias("toxic"), F.sum("clean").alias("clean")
    )
    excess_rate = F.when(
        F.col("toxic") > 0,
        (_wilson_lower_bound(word_counts.count()) - base_rate) / (1 - base_rate),
    )
    terms = terms.select(
        "term",
        ((excess_rate - _SOME_TRUST) / (_FULL_TRUST - _SOME_TRUST)).alias("trust"),
    )
    top_terms = (
        terms.filter(F.col("trust") > 0)
        .orderBy(F.desc("trust"), "term")
        .limit(max_terms)
    )
    return {term: min(confidence, 1.0) for term, confidence in top_terms.collect()}


def _fit_spelling_weights(
    word_counts: DataFrame, terms: dict[str, float], base_rate: float
) -> ToxicityModel:
    """Fit a weight for each term and edit distance from the toxic rate of the matching words."""
    schema = "word string, toxic long, clean long, term long, edits long"
    spellings = materialize(
        map_batches(
            word_counts,
            partial(_match_spellings, LexiconTrie(list(terms))),
            schema,
            iter,
        ),
        "spellings",
    )
    is_benign = (F.col("edits") > 0) & (F.col("clean") > F.greatest("toxic", F.lit(1)))
    benign_words = spellings.filter(
        is_benign & (F.length("word") <= 2 * MAX_TERM_LENGTH)
    )
    benign_words = (
        benign_words.select("word", "clean")
        .distinct()
        .orderBy(F.desc("clean"), "word")
        .limit(MAX_BENIGN_WORDS)
    )

    toxic_rates = np.ones((len(terms), MAX_EDITS + 1))
    for row in _sum_label_counts(
        spellings.filter(~is_benign), "term", "edits"
    ).collect():
        toxic_rates[row["term"], row["edits"]] = (row["toxic"] + 1) / (
            row["toxic"] + row["clean"] + 1
        )
    min_rate = base_rate + (1 - base_rate) / 4
    weights = (
        np.maximum(toxic_rates - min_rate, 0)
        / (1 - min_rate)
        * EDIT_DISCOUNT ** np.arange(MAX_EDITS + 1)
    )
    weights *= np.array(list(terms.values()))[:, None]
    return ToxicityModel(
        dict(zip(terms, weights.tolist())),
        frozenset(benign_words.toArrow()["word"].to_pylist()),
    )


def _match_spellings(trie: LexiconTrie, batch: pa.RecordBatch) -> tuple:
    word_idx, term_idx, edits = trie.matches(batch["word"].to_pylist())
    return *batch.take(word_idx).columns, term_idx, edits


def _fit_logistic(
    signals: np.ndarray, labels: np.ndarray, prior: list[float]
) -> list[float]:
    """Fit a logistic regression with damped Newton steps and L2 regularization towards ``prior``.

    Slopes are constrained to be non-negative, so more evidence never lowers a score.
    """
    design = np.column_stack([np.ones(len(labels)), signals])
    weights = np.array(prior)
    is_slope = np.arange(len(prior)) > 0
    for _ in range(_NEWTON_STEPS):
        scores = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (labels - scores) - _RIDGE * (weights - prior)
        is_free = ~is_slope | (weights > 0) | (gradient > 0)
        hessian = (design[:, is_free].T * scores * (1 - scores)) @ design[
            :, is_free
        ] + _RIDGE * np.eye(is_free.sum())
        step = np.linalg.solve(hessian, gradient[is_free])
        weights[is_free] += step / max(1.0, np.abs(step).max())
        weights[is_slope] = np.maximum(weights[is_slope], 0)
    return weights.tolist()
