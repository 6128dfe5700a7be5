"""Approximate ranking metrics and ROC curves with bounded error, in one pass without sorting rows.

Scores are bucketed into fixed-width log-odds bins. Row order within a bin is lost, but the
best-case and worst-case orderings bound the error. In the rare case that a group's scores fall
into so few bins that the bound exceeds the tolerance, that group falls back to exact ranking.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    sequence,
    when,
)

from bindloom.functions.scalars import clip, safe_divide
from bindloom.operators.joins import Lookup
from bindloom.operators.ranking import Ranking, class_counts
from bindloom.sources.scratch import materialize

# Log-odds are clipped to roughly [-28, 28], so a group has at most 14,200 bins.
_BINS_PER_LOG_ODDS = 256
_MIN_PROBABILITY = 1e-12


def _bin_scores(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ``Ranking.thresholds`` counts per bin and flag bins with differing scores."""
    prob = clip("prob", _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    bin_index = floor(ln(prob / (1 - prob)) * _BINS_PER_LOG_ODDS)
    cumulative_window = Window.partitionBy(*group_cols).orderBy(desc("cell"))
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        scored_df.groupBy(*group_cols, bin_index.alias("cell"))
        .agg(*class_counts(), (F.min("prob") < F.max("prob")).alias("is_mixed"))
        .withColumns(
            {
                "tp": F.sum("pos").over(cumulative_window),
                "fp": F.sum("neg").over(cumulative_window),
                "tp_total": F.sum("pos").over(group_window),
                "fp_total": F.sum("neg").over(group_window),
            }
        )
    )


def _apply_exact_fallback(
    estimates_df: DataFrame,
    tolerance: float,
    scored_df: DataFrame,
    group_cols: Sequence[str],
    compute_exact: Callable[[Ranking], DataFrame],
) -> DataFrame:
    estimates_df = materialize(estimates_df)
    within_tolerance_df = estimates_df.where(col("max_error") <= tolerance).drop(
        "max_error"
    )
    over_tolerance_df = estimates_df.where(col("max_error") > tolerance)
    if over_tolerance_df.isEmpty():
        return within_tolerance_df
    fallback_df = Lookup(over_tolerance_df.select(*group_cols).distinct()).attach(
        scored_df, group_cols, "inner"
    )
    return within_tolerance_df.unionByName(
        compute_exact(Ranking.of(fallback_df, group_cols)).select(
            within_tolerance_df.columns
        )
    )


def estimate_ranking_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Estimate ``auroc`` and ``auprc`` per group, with exact ``sample_size`` and ``n_positive``."""
    pos, neg, tp, fp = (col(name).cast("double") for name in ("pos", "neg", "tp", "fp"))
    is_mixed = col("is_mixed")
    # Bound the precision at a positive by its worst-case and best-case rank within the bin.
    tp_at_first_positive = tp - pos + 1
    min_precision = when(
        is_mixed, tp_at_first_positive / (tp_at_first_positive + fp)
    ).otherwise(tp / (tp + fp))
    max_precision = when(is_mixed, safe_divide(tp, tp + fp - neg, 0.0)).otherwise(
        tp / (tp + fp)
    )
    n_pairs = F.sum(pos) * F.sum(neg)
    estimates_df = (
        _bin_scores(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            (F.sum("pos") + F.sum("neg")).alias("sample_size"),
            F.sum("pos").alias("n_positive"),
            safe_divide(F.sum(neg * (tp - pos / 2)), n_pairs).alias("auroc"),
            safe_divide(
                F.sum(pos * (max_precision + min_precision) / 2), F.sum(pos), 0.0
            ).alias("auprc"),
            greatest(
                safe_divide(F.sum(when(is_mixed, pos * neg / 2)), n_pairs),
                safe_divide(
                    F.sum(pos * (max_precision - min_precision) / 2), F.sum(pos), 0.0
                ),
            ).alias("max_error"),
        )
    )
    return _apply_exact_fallback(
        estimates_df, tolerance, scored_df, group_cols, Ranking.metrics
    )


def estimate_roc_curves(
    scored_df: DataFrame, group_cols: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Estimate the ``tpr`` at each ``fpr_percent`` from 0 to 100 for groups with both classes.

    Along at least one axis, each point is within ``tolerance + 1 / n`` of the exact curve, where
    ``n`` is the size of the minority class.
    """
    one_row_fraction = safe_divide(lit(1), least("tp_total", "fp_total"))
    bin_error = (
        least(safe_divide("pos", "tp_total"), safe_divide("neg", "fp_total"))
        - one_row_fraction
    )
    max_error = F.max(when(col("is_mixed"), bin_error).otherwise(0.0))
    bins_df = _bin_scores(scored_df, group_cols).withColumn(
        "max_error", max_error.over(Window.partitionBy(*group_cols))
    )
    return _apply_exact_fallback(
        _roc_points_by_percent(bins_df, [*group_cols, "max_error"]),
        tolerance,
        scored_df,
        group_cols,
        lambda ranking: _roc_points_by_percent(ranking.thresholds(), group_cols),
    )


def _roc_points_by_percent(
    thresholds_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """For each FPR percentage, return the TPR just before the first threshold that exceeds it."""

    def ceil_fpr_percent(fp: Column) -> Column:
        return call_function("div", 100 * fp + col("fp_total") - 1, col("fp_total"))

    first_percent = ceil_fpr_percent(col("fp") - col("neg"))
    last_percent = when(col("fp") == col("fp_total"), 100).otherwise(
        ceil_fpr_percent(col("fp")) - 1
    )
    previous_tpr = safe_divide(col("tp") - col("pos"), "tp_total")
    has_points = when(
        (col("neg") > 0) & (col("tp_total") > 0), first_percent <= last_percent
    )
    return (
        thresholds_df.where(has_points)
        .withColumn(
            "fpr_percent",
            explode(sequence(first_percent.cast("int"), last_percent.cast("int"))),
        )
        .withColumn("tpr", when(col("fpr_percent") == 100, 1.0).otherwise(previous_tpr))
        .select(*keep_cols, "fpr_percent", "tpr")
    )
