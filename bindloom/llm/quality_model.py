"""Quality classifier using kernel ridge regression on text statistics and isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel, which makes the
fit linear. Each partition accumulates its rows into fixed-size normal equations, so a single pass
covers all labelled rows.
"""

import math
import operator
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, lit, pmod, stddev_pop

from bindloom.functions.scalars import row_hash
from bindloom.llm.batches import map_text, tree_sum_batches
from bindloom.models.arrays import to_matrix
from bindloom.operators.tasks import make_batch_udf
from bindloom.sources.scratch import materialize

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "#*$%&|<>{}[]\\^~=_",
    "stops": ".,;:",
    "exclamations": "!?",
}
_CHARACTER_CLASS_MATRIX = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ],
    float,
)
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_words",
    "distinct_word_pairs",
    "stuttered_words",
    "distinct_lines",
    "finished_lines",
    *_CHARACTER_CLASSES,
)

# Bin edges for raw scores, which lie near 0 and 1. Out-of-range scores go into the outermost bins.
_SCORE_GRID = np.linspace(-0.5, 1.5, 2001)


def _compute_text_statistics(text: str) -> list[float]:
    data = text.encode()
    words = data.split()
    lines = [line for line in map(bytes.strip, data.split(b"\n")) if line]
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return [
        math.log1p(len(words)),
        math.log1p(len(text) / n_words),
        math.log(n_words / n_lines),
        len(set(words)) / n_words,
        (len(set(zip(words, words[1:]))) + 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / n_lines,
        *np.sqrt(_CHARACTER_CLASS_MATRIX @ byte_counts / (len(text) or 1)),
    ]


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` array of the full text's ``STATISTICS``, treating null text as empty."""
    return docs.withColumn(
        "statistics",
        map_text(docs.sparkSession, _compute_text_statistics, "array<double>"),
    )


@dataclass(frozen=True)
class QualityTraining:
    """Training hyperparameters. ``bandwidth`` is in standard deviations of the statistics.

    Calibration uses out-of-fold scores from cross-validation over ``folds`` folds. The per-fold
    fits need no extra pass over the data because the normal equations are accumulated by fold.
    """

    n_features: int = 256
    bandwidth: float = 10.0
    ridge: float = 0.1
    folds: int = 5
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A fitted model, calibrated by linear interpolation of (raw score, probability) ``knots``."""

    frequencies: np.ndarray
    phases: np.ndarray
    base_rate: float
    weights: np.ndarray
    knots: tuple[tuple[float, float], ...] = ((0.0, 0.0), (1.0, 1.0))

    def features(self, statistics: pa.Array) -> np.ndarray:
        """Return random Fourier features, whose dot products approximate the Gaussian kernel."""
        angles = to_matrix(statistics) @ self.frequencies + self.phases
        return np.cos(angles) * math.sqrt(2 / len(self.phases))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed only from each row's ``statistics``.

        Identical texts get the same score. An existing ``score`` column is overwritten, and empty
        input returns an empty result.
        """

        def predict_proba(statistics: pa.Array) -> pa.Array:
            raw_scores = self.base_rate + self.features(statistics) @ self.weights
            return pa.array(np.interp(raw_scores, *zip(*self.knots)))

        predict_udf = make_batch_udf(df.sparkSession, predict_proba, "double")
        return df.withColumn("score", predict_udf("statistics"))


def _init_model(labelled: DataFrame, config: QualityTraining) -> QualityModel:
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    base_rate, means, stddevs = labelled.agg(
        coalesce(avg("label"), lit(0.5)),
        array(*[coalesce(avg(column), lit(0)) for column in columns]),
        array(*[coalesce(stddev_pop(column), lit(0)) for column in columns]),
    ).first()
    # Standardisation is built into the frequencies and phases. Constant statistics use a std of 1.
    scales = config.bandwidth * np.where(np.array(stddevs) > 1e-9, stddevs, 1)
    rng = np.random.default_rng(config.seed)
    frequencies = rng.normal(size=(len(columns), config.n_features)) / scales[:, None]
    phases = rng.uniform(0, 2 * math.pi, config.n_features) - means @ frequencies
    return QualityModel(frequencies, phases, base_rate, np.zeros(config.n_features))


def _build_normal_equations(
    model: QualityModel, df: DataFrame, n_folds: int
) -> np.ndarray:
    """Return each fold's Gram matrix (upper triangle), with the right-hand side as the last row."""

    def accumulate(equations: np.ndarray, batch: pa.RecordBatch) -> None:
        features = model.features(batch["statistics"])
        folds = batch["fold"].to_numpy()
        targets = batch["label"].to_numpy() - model.base_rate
        for fold in np.unique(folds):
            fold_features = features[folds == fold]
            equations[fold, :-1] += np.triu(fold_features.T @ fold_features)
            equations[fold, -1] += targets[folds == fold] @ fold_features

    return tree_sum_batches(
        df, accumulate, n_folds, len(model.weights) + 1, len(model.weights)
    )


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    gram = equations[:-1] + np.triu(equations[:-1], 1).T
    return np.linalg.solve(gram + ridge * np.eye(len(gram)), equations[-1])


def fit_isotonic_knots(bins: np.ndarray) -> tuple[tuple[float, float], ...]:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA).

    ``bins`` holds (count, score sum, label sum) rows in ascending score order.
    """
    merged = []
    for block in bins[bins[:, 0] > 0]:
        while merged and merged[-1][2] * block[0] >= block[2] * merged[-1][0]:
            block = block + merged.pop()
        merged.append(block)
    return tuple(
        (score_sum / count, label_sum / count) for count, score_sum, label_sum in merged
    )


def _calibrate_model(
    model: QualityModel, df: DataFrame, fold_weights: np.ndarray
) -> QualityModel:
    def accumulate(bins: np.ndarray, batch: pa.RecordBatch) -> None:
        fold_scores = model.features(batch["statistics"]) @ fold_weights.T
        scores = (
            model.base_rate
            + fold_scores[np.arange(len(batch)), batch["fold"].to_numpy()]
        )
        increments = np.column_stack(
            [np.ones_like(scores), scores, batch["label"].to_numpy()]
        )
        np.add.at(bins, np.searchsorted(_SCORE_GRID, scores), increments)

    knots = fit_isotonic_knots(
        tree_sum_batches(df, accumulate, len(_SCORE_GRID) + 1, 3)
    )
    return replace(model, knots=knots) if len(knots) > 1 else model


def fit_quality_model(
    df: DataFrame,
    label_col: str = "quality",
    config: QualityTraining = QualityTraining(),
) -> QualityModel:
    """Fit the model on the ``statistics`` of all rows whose ``label_col`` is 0 or 1.

    Duplicate rows are all counted and are assigned to the same fold. If the labels do not increase
    with the scores (e.g. there is only one class), calibration just clips the ridge scores to
    [0, 1]. With no labelled rows, every score is 0.5.
    """
    fold = pmod(row_hash(config.seed, "statistics"), lit(config.folds)).alias("fold")
    labelled = df.select(
        "statistics", col(label_col).cast("double").alias("label"), fold
    )
    labelled = materialize(labelled.where(col("label").isin(0, 1)))
    model = _init_model(labelled, config)
    fold_equations = _build_normal_equations(model, labelled, config.folds)
    total = fold_equations.sum(axis=0)
    fitted = replace(model, weights=_solve_ridge(total, config.ridge))
    fold_weights = np.array(
        [_solve_ridge(total - held_out, config.ridge) for held_out in fold_equations]
    )
    return _calibrate_model(fitted, labelled, fold_weights)
