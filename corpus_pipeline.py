"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns, including extra ones, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.batches import materialize
from arrears.llm.decontamination import drop_contaminated
from arrears.llm.jaccard_join import drop_near_duplicates
from arrears.llm.language_id import filter_identified_languages, learn_profiles
from arrears.llm.packing import pack_documents
from arrears.llm.suffix_dedup import remove_repeated_bytes
from arrears.sources.tables import read_table, ensure_parallelism


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language profile learned from ``lang``."""
    docs = ensure_parallelism(docs)
    return filter_identified_languages(docs, learn_profiles(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 400-byte substring, and every 50-word passage that appears in an earlier document.

    Recomputes ``n_chars`` and drops documents left blank by the removal.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_repeated_bytes(
        docs.select(metadata, "doc_id", "text"), whole_characters=True, min_words=50
    )
    text = F.when(F.col("text").isNotNull(), F.col("kept_bytes").cast("string"))
    updated_row = (
        F.col("row")
        .withField("text", text)
        .withField("n_chars", F.length(text).cast("long"))
    )
    return (
        deduped_df.filter((F.col("n_removed") == 0) | text.rlike(r"\S"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", keep_one_of_each_class),
    ("suffix_dedup", cut_repeated_strings),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result on shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
