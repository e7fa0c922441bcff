"""An interpretable quality filter: two fixed base rules and a decision list learned from labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.decision_list import DecisionList, learn_decision_list
from arrears.llm.labels import MAX_LABELLED, sample_labelled_docs
from arrears.llm.text_statistics import ratio_columns, with_text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> DecisionList:
    """Fit a decision list to ``labels`` (``doc_id``, ``quality`` 0 or 1) for documents that pass the base rules.

    Statistics are computed on the executors, and the training set has one row of ratio features per id, for at
    most ``max_labelled`` ids. Null labels are ignored; with no usable labels, the list accepts every document.
    """
    features = ratio_columns()
    examples = with_text_statistics(
        sample_labelled_docs(docs, labels, "quality", max_labelled)
    ).filter(~_fails_base_rules())
    example_struct = F.struct(
        "label", *[ratio.alias(name) for name, ratio in features.items()]
    )
    deduplicated = examples.groupBy("doc_id").agg(
        F.max(example_struct).alias("example")
    )
    train_table = (
        deduplicated.select(F.xxhash64("doc_id").alias("draw"), "example.*")
        .toArrow()
        .sort_by("draw")
    )
    return learn_decision_list(
        {name: train_table[name].to_numpy() for name in features},
        train_table["label"].to_numpy(),
    )


def with_quality_verdicts(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Append the text statistics, ``base_failed``, ``kept`` and ``rule``, without a shuffle.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words (including null and empty texts) or
    with over ``MAX_REPEAT_PERCENT`` of their words in repeated runs. For all other texts, the decision
    list sets ``kept``, and ``rule`` describes the matching rule, or is null if the default applied.
    """
    passes_base_rules = ~F.col("base_failed")
    features = ratio_columns()
    docs_with_stats = with_text_statistics(docs).withColumn(
        "base_failed", _fails_base_rules()
    )
    verdict_cols = {
        "kept": passes_base_rules & rules.verdict(features),
        "rule": F.when(passes_base_rules, rules.reason(features)),
    }
    return docs_with_stats.withColumns(verdict_cols)


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
