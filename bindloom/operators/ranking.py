"""Exact AUROC, average precision and their curves, for groups of any size.

Rows are first counted per distinct score, which handles ties. Scores are then bucketed by quantile
into ranges with similar row counts, so each window partition holds only one range of one group.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, inline, lit, struct, when

from bindloom.functions import classification
from bindloom.functions.scalars import safe_divide
from bindloom.operators.ordering import Ordered
from bindloom.operators.parallel import get_shuffle_partitions
from bindloom.sources.scratch import materialize

_RANGES_PER_TASK = 4
# Above this many ranges, per-task quantile sketches get large, so boundaries come from a sample.
_MAX_RANGES_UNSAMPLED = 1024
_SAMPLED_ROWS_PER_RANGE = 50


def class_counts(label_col: str = "binds") -> list[Column]:
    """Return the aggregates ``pos`` and ``neg``, which count the rows labelled 1 and 0."""
    return [
        count_if(col(label_col) == 1).alias("pos"),
        count_if(col(label_col) == 0).alias("neg"),
    ]


def _build_score_bucketizer(scored_df: DataFrame, score_col: str) -> Bucketizer:
    n_ranges = _RANGES_PER_TASK * get_shuffle_partitions(scored_df.sparkSession)
    if n_ranges > _MAX_RANGES_UNSAMPLED:
        sample_fraction = _SAMPLED_ROWS_PER_RANGE * n_ranges / max(scored_df.count(), 1)
        scored_df = scored_df.sample(min(sample_fraction, 1.0), seed=0)
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = sorted(
        set(scored_df.approxQuantile(score_col, probabilities, 0.5 / n_ranges))
    ) or [0.0]
    splits = [float("-inf"), *boundaries, float("inf")]
    return Bucketizer(splits=splits, inputCol="score", outputCol="score_range")


@dataclass(frozen=True)
class Ranking:
    """Positive and negative counts per group and distinct score."""

    counts: DataFrame
    groups: Sequence[str]

    @classmethod
    def of(
        cls,
        scored_df: DataFrame,
        groups: Sequence[str] = (),
        label_col: str = "binds",
        score_col: str = "prob",
        ranges_from: DataFrame | None = None,
    ) -> "Ranking":
        """Build a ranking from scored rows. Labels must be 0 or 1 and scores must be finite.

        Computing quantiles takes one pass over ``scored_df``, or over ``ranges_from`` if given as a
        cheaper source of the same scores. The quantiles only balance the load and never affect results.
        """
        bucketizer = _build_score_bucketizer(
            scored_df if ranges_from is None else ranges_from, score_col
        )
        grouped = scored_df.groupBy(
            *groups, col(score_col).cast("double").alias("score")
        )
        bucketed = bucketizer.transform(grouped.agg(*class_counts(label_col)))
        return cls(
            bucketed.withColumn("score_range", col("score_range").cast("int")),
            list(groups),
        )

    def materialized(self) -> "Ranking":
        """Return this ranking with its counts materialized for reuse across several results."""
        return replace(self, counts=materialize(self.counts))

    def where(self, condition: Column) -> "Ranking":
        """Filter the ranking to the groups that match ``condition``."""
        return replace(self, counts=self.counts.where(condition))

    def _best_first(self) -> Ordered:
        return Ordered.of(self.counts, self.groups, -col("score_range"), -col("score"))

    def auroc(self, **extra_sums: Column) -> DataFrame:
        """Compute ``sample_size``, ``n_positive`` and ``auroc`` per group. AUROC requires both classes.

        Within-range and cross-range pair counts are additive, so unlike ``metrics`` this needs no
        join back to the scores. ``extra_sums`` are expressions over ``score``, ``pos`` and ``neg``
        to sum per group in the same pass.
        """
        pos = col("pos")
        neg = col("neg").cast("double")
        range_window = Window.partitionBy(*self.groups, "score_range").orderBy(
            desc("score")
        )
        group_window = Window.partitionBy(*self.groups).orderBy(desc("score_range"))
        return (
            self.counts.withColumn(
                "wins", neg * (F.sum(pos).over(range_window) - pos / 2)
            )
            .withColumns(extra_sums)
            .groupBy(*self.groups, "score_range")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("pos", "neg", "wins", *extra_sums)
                ]
            )
            .withColumn(
                "wins", col("wins") + neg * (F.sum(pos).over(group_window) - pos)
            )
            .groupBy(*self.groups)
            .agg(
                *_auroc_aggregates(col("wins")),
                *[F.sum(name).alias(name) for name in extra_sums],
            )
        )

    def thresholds(self) -> DataFrame:
        """Return each score with ``tp`` and ``fp``, the positive and negative counts at or above it.

        ``point_no`` numbers a group's scores from 1 in descending order; ``tp_total`` and
        ``fp_total`` are the group's class sizes.
        """
        ordered = self._best_first()
        return ordered.running_totals(
            tp=col("pos"), fp=col("neg"), point_no=lit(1)
        ).rows

    def metrics(self, threshold: float = classification.DEFAULT_THRESHOLD) -> DataFrame:
        """Compute per-group sizes, class ratios, AUROC, AUPRC and classification metrics at ``threshold``.

        AUPRC is non-interpolated average precision, and is 0 for a group with no positives.
        """
        pos = col("pos")
        neg = col("neg")
        tp = col("tp")
        is_predicted_positive = classification.is_predicted_binder("score", threshold)
        totals = (
            self.thresholds()
            .groupBy(*self.groups)
            .agg(
                *_auroc_aggregates(neg * (tp - pos / 2)),
                safe_divide(
                    F.sum(pos * classification.precision()), F.sum(pos), 0.0
                ).alias("auprc"),
                *classification.confusion_counts(pos, neg, is_predicted_positive),
            )
        )
        return totals.withColumns(
            {
                "positive_ratio": safe_divide("n_positive", "sample_size"),
                "negative_ratio": 1 - safe_divide("n_positive", "sample_size"),
                "f1": classification.f1_score(),
                "prec": classification.precision(),
                "recall": classification.recall(),
                "mcc": classification.matthews_correlation(),
            }
        )

    def precision_recall_curve(self) -> DataFrame:
        """Compute precision and recall with each distinct score as an inclusive threshold."""
        return self.thresholds().select(
            *self.groups,
            "point_no",
            col("score").alias("threshold"),
            "tp",
            "fp",
            classification.precision().alias("prec"),
            safe_divide("tp", "tp_total", 0.0).alias("recall"),
        )

    def roc_curve(self) -> DataFrame:
        """Compute the ROC curve, starting from (0, 0) at an infinite threshold.

        Intermediate points between two identical steps are redundant and are dropped.
        """
        step = struct("pos", "neg")
        is_first = col("is_first")
        is_retained = is_first | ~step.eqNullSafe(col("next_step"))
        retained_df = (
            self._best_first()
            .looking_ahead("next_step", step)
            .running_totals(
                tp=col("pos"), fp=col("neg"), point_no=is_retained.cast("int")
            )
            .rows.where(is_retained)
        )

        def make_point(
            point_no: Column, threshold: Column, fp: Column, tp: Column
        ) -> Column:
            return struct(
                point_no.cast("bigint").alias("point_no"),
                threshold.alias("threshold"),
                safe_divide(fp, "fp_total").alias("fpr"),
                safe_divide(tp, "tp_total").alias("tpr"),
            )

        point = make_point(col("point_no"), col("score"), col("fp"), col("tp"))
        origin = make_point(lit(0), lit(float("inf")), lit(0), lit(0))
        points = when(is_first, array(origin, point)).otherwise(array(point))
        return retained_df.select(*self.groups, inline(points))

    def best_f1(
        self, default_threshold: float = classification.DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Find the highest threshold that maximises F1 for each group with at least one positive.

        ``default_f1`` is the F1 when scores above ``default_threshold`` are predicted positive.
        """
        candidate = struct(
            classification.f1_score().alias("f1"),
            col("score").alias("threshold"),
            classification.precision().alias("prec"),
            classification.recall().alias("recall"),
        )
        is_predicted_positive = classification.is_predicted_binder(
            "score", default_threshold
        )
        return (
            self.thresholds()
            .where(col("tp_total") > 0)
            .withColumn("fn", col("tp_total") - col("tp"))
            .groupBy(*self.groups)
            .agg(
                F.max(candidate).alias("best"),
                *classification.confusion_counts(
                    col("pos"), col("neg"), is_predicted_positive
                ),
            )
            .select(
                *self.groups,
                *[f"best.{name}" for name in ("threshold", "f1", "prec", "recall")],
                classification.f1_score().alias("default_f1"),
            )
        )


def _auroc_aggregates(concordant_pairs: Column) -> list[Column]:
    n_positive = F.sum("pos")
    n_negative = F.sum("neg")
    return [
        (n_positive + n_negative).alias("sample_size"),
        n_positive.alias("n_positive"),
        safe_divide(
            F.sum(concordant_pairs), n_positive.cast("double") * n_negative
        ).alias("auroc"),
    ]
