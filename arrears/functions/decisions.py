"""Decision thresholds and binary classification metrics."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrears.functions.arithmetic import ratio_or_zero

PROBABILITY = "default_probability"
DECISION_COLUMNS = (PROBABILITY, "prediction_f1", "prediction_high_recall")
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

# The minimum recall on loan defaults that the high-recall threshold must achieve.
HIGH_RECALL_TARGET = 0.60


@dataclass(frozen=True)
class Thresholds:
    """The two operating points: the best F1, and the best precision that meets the recall target."""

    threshold_f1: float
    threshold_high_recall: float
    high_recall_target: float = HIGH_RECALL_TARGET

    def by_name(self) -> dict[str, float]:
        """Return the thresholds, keyed by operating point name."""
        return {"f1": self.threshold_f1, "high_recall": self.threshold_high_recall}

    def flags(self, probability: Column) -> dict[str, Column]:
        """Return both 0/1 prediction columns. A probability equal to the threshold is positive; null stays null."""
        return {
            "prediction_f1": (probability >= self.threshold_f1).cast("int"),
            "prediction_high_recall": (probability >= self.threshold_high_recall).cast(
                "int"
            ),
        }


# The operating points of the scoring service.
SERVICE_THRESHOLDS = Thresholds(threshold_f1=0.16, threshold_high_recall=0.10)


def confusion_counts(predicted_positive: Column) -> Column:
    """Aggregate ``n_positive`` and ``n_negative`` into a struct of the ``CONFUSION_COLUMNS``."""
    cells = {
        "tp": (predicted_positive, "n_positive"),
        "fp": (predicted_positive, "n_negative"),
        "fn": (~predicted_positive, "n_positive"),
        "tn": (~predicted_positive, "n_negative"),
    }
    return F.struct(
        *[
            F.coalesce(F.sum(F.when(condition, F.col(count_column))), F.lit(0)).alias(
                name
            )
            for name, (condition, count_column) in cells.items()
        ]
    )


def precision(counts: Column) -> Column:
    """Compute precision from a ``confusion_counts`` struct; 0 if there are no predicted positives."""
    return ratio_or_zero(counts.tp, counts.tp + counts.fp)


def recall(counts: Column) -> Column:
    """Compute recall from a ``confusion_counts`` struct; 0 if there are no actual positives."""
    return ratio_or_zero(counts.tp, counts.tp + counts.fn)


def f1(counts: Column) -> Column:
    """Compute F1 with a single division of counts, so that equal ratios compare exactly equal."""
    return ratio_or_zero(2 * counts.tp, 2 * counts.tp + counts.fp + counts.fn)


def classification_metrics(counts: Column) -> list[Column]:
    """Return the four counts of a ``confusion_counts`` struct, followed by precision, recall and F1."""
    metrics = [
        precision(counts).alias("precision"),
        recall(counts).alias("recall"),
        f1(counts).alias("f1"),
    ]
    return [counts[name].alias(name) for name in CONFUSION_COLUMNS] + metrics
