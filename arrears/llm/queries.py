"""Jobs that run the corpus operators on a directory of Parquet tables and return compact, auditable results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.batches import materialize
from arrears.llm.decontamination import mark_contamination
from arrears.llm.jaccard_join import cluster_near_duplicates
from arrears.llm.labels import is_held_out
from arrears.llm.language_id import learn_profiles, with_languages
from arrears.llm.packing import pack_documents
from arrears.llm.quality_rules import learn_quality_rules, with_quality_verdicts
from arrears.llm.substring_dedup import remove_repeated_passages
from arrears.llm.suffix_dedup import remove_repeated_bytes
from arrears.llm.toxicity import with_toxicity
from arrears.llm.toxicity_training import learn_toxicity
from arrears.llm.warc import read_archive, resolve_revisits, write_archive
from arrears.sources.tables import read_table, ensure_parallelism
from arrears.sources.workspace import new_temp_path

__all__ = [
    "archived_pages",
    "benchmark_overlap",
    "near_duplicate_classes",
    "packed_pieces",
    "predicted_languages",
    "quality_verdicts",
    "repeated_bytes",
    "repeated_passages",
    "toxicity_scores",
]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of each remaining text."""
    normalised_text = F.trim(
        F.regexp_replace("kept_text", r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    deduplicated = remove_repeated_passages(_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings repeated anywhere in the corpus; return counts and a digest of each remaining text."""
    return remove_repeated_bytes(_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and those learned from ``labels``."""
    docs = _documents(spark, data_dir)
    verdicts = with_quality_verdicts(
        docs, learn_quality_rules(docs, _read_training_labels(spark, data_dir))
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *stat_cols, "base_failed", "kept", "rule")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and item overlap with ``benchmark``, and its contamination flag."""
    return mark_contamination(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from the training split."""
    docs = _documents(spark, data_dir)
    predictions = with_languages(docs, learn_profiles(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its connected component, at a Jaccard threshold of 0.8 on 5-word shingles."""
    return cluster_near_duplicates(_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from the training split's labels."""
    docs = _documents(spark, data_dir)
    scored = with_toxicity(
        docs, learn_toxicity(docs, _read_training_labels(spark, data_dir))
    )
    hit_cols = ["n_hits", "n_misspelled", "n_quoted"]
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", *hit_cols
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tokenized document piece a position in a sequence of at most 2,048 tokens."""
    return pack_documents(_documents(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to a WARC archive, read it back, and return each page's payload size and digest."""
    archive_dir = output_dir or new_temp_path(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = materialize(
        read_archive(spark, archive_dir)
        .withColumns(payload_cols)
        .drop("payload", "url", "date"),
        "records",
    )
    return resolve_revisits(records, *payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
