"""Binary classification scores as one aggregate.

Confusion counts come from a single ``groupBy(...).agg`` of ``count_if`` calls, and
accuracy, precision, recall and F1 are derived from them with a zero
denominator giving 0.0.  The positive class is label 1.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_COLUMNS = ("accuracy", "precision", "recall", "f1")


def confusion_aggs(label: Column, prediction: Column, n_name: str = "n_test") -> list[Column]:
    positive_label = label == F.lit(1.0)
    positive_pred = prediction == F.lit(1.0)
    return [
        F.count(F.lit(1)).alias(n_name),
        F.count_if(positive_label & positive_pred).alias("tp"),
        F.count_if(~positive_label & positive_pred).alias("fp"),
        F.count_if(positive_label & ~positive_pred).alias("fn"),
        F.count_if(~positive_label & ~positive_pred).alias("tn"),
    ]


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def score_columns(n_name: str = "n_test") -> list[Column]:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return [
        _ratio(tp + tn, F.col(n_name)).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def score(
    df: DataFrame,
    keys: list[str] | tuple[str, ...] = (),
    label: str = "label",
    prediction: str = "prediction",
    n_name: str = "n_test",
) -> DataFrame:
    """One row per key group: n, tp, fp, fn, tn, accuracy, precision, recall, f1."""
    counts = df.groupBy(*keys).agg(*confusion_aggs(F.col(label), F.col(prediction), n_name))
    return counts.select(*keys, n_name, "tp", "fp", "fn", "tn", *score_columns(n_name))
