"""Confusion matrix counts and derived classification metrics. Attacks are the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTS = ("tn", "fp", "fn", "tp")

_FRACTIONS = {
    "accuracy": ("tp + tn", "tp + tn + fp + fn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
    "false_positive_rate": ("fp", "fp + tn"),
    "false_negative_rate": ("fn", "fn + tp"),
    "specificity": ("tn", "tn + fp"),
}

RATES = (
    "accuracy",
    "precision",
    "recall",
    "f1",
    "false_positive_rate",
    "false_negative_rate",
)
VERSION_METRICS = (*COUNTS, *RATES, "roc_auc", "pr_auc", "latency_p95_ms")
LOWER_IS_BETTER = (
    "fp",
    "fn",
    "false_positive_rate",
    "false_negative_rate",
    "latency_p95_ms",
)


def confusion_counts(predicted: Column) -> list[Column]:
    """Build the ``COUNTS`` aggregates from the ``is_attack`` ground truth and a boolean prediction."""
    actual = F.col("is_attack") == 1
    conditions = (
        ~actual & ~predicted,
        ~actual & predicted,
        actual & ~predicted,
        actual & predicted,
    )
    return [
        F.count_if(condition).alias(name) for name, condition in zip(COUNTS, conditions)
    ]


def rate(name: str) -> Column:
    """Compute the named metric from the ``COUNTS`` columns. Division by zero yields 0."""
    if name == "youden_j":
        return rate("recall") + rate("specificity") - 1
    numerator, denominator = _FRACTIONS[name]
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def rates(*names: str) -> dict[str, Column]:
    """Map each metric name to its expression, for use with ``withColumns``."""
    return {name: rate(name) for name in names}
