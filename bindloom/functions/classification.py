"""Binary predictions, confusion matrix counts and the metrics derived from them.

The metrics read the columns ``tn``, ``fp``, ``fn`` and ``tp``, and are 0 where undefined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

from bindloom.functions.scalars import ColumnOrName, as_column, safe_divide

DEFAULT_THRESHOLD = 0.5


def is_predicted_binder(
    score: ColumnOrName, threshold: float = DEFAULT_THRESHOLD
) -> Column:
    """Return whether the score is strictly above the threshold."""
    return as_column(score) > threshold


def confusion_counts(
    n_positive: Column, n_negative: Column, predicted: Column
) -> list[Column]:
    """Return tn, fp, fn and tp aggregates over rows of binder and non-binder counts."""
    cells = {
        "tn": (~predicted, n_negative),
        "fp": (predicted, n_negative),
        "fn": (~predicted, n_positive),
        "tp": (predicted, n_positive),
    }
    return [
        F.sum(when(cond, n).otherwise(0)).alias(name)
        for name, (cond, n) in cells.items()
    ]


def precision() -> Column:
    """Return the fraction of predicted binders that are true binders."""
    return safe_divide("tp", col("tp") + col("fp"), 0.0)


def recall() -> Column:
    """Return the fraction of true binders that are predicted to bind."""
    return safe_divide("tp", col("tp") + col("fn"), 0.0)


def f1_score() -> Column:
    """Return the harmonic mean of precision and recall."""
    twice_tp = 2 * col("tp")
    return safe_divide(twice_tp, twice_tp + col("fp") + col("fn"), 0.0)


def matthews_correlation() -> Column:
    """Return the Matthews correlation coefficient of predictions and labels, from -1 to 1."""
    # Cast to double: the product of four counts overflows a bigint at about 100,000 rows.
    tn, fp, fn, tp = (col(name).cast("double") for name in ("tn", "fp", "fn", "tp"))
    return safe_divide(
        tp * tn - fp * fn, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0.0
    )
