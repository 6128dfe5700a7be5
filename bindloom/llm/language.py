"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are the TF-IDF values of hashed n-grams. Weights are trained with FTRL-Proximal (McMahan
et al., "Ad Click Prediction: a View from the Trenches", 2013), whose L1 penalty sets many of them
to exactly zero. Mini-batch assignment depends only on the texts and Spark sums the gradients, so
the model is independent of cluster size. Scores are calibrated by temperature scaling on a
held-out set.

Gradients and optimizer state are DataFrames with one row per updated (n-gram, language) pair. Only
nonzero weights are collected to the driver and sent to tasks.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    hypot,
    lit,
    pmod,
    row_number,
    signum,
    xxhash64,
)

from bindloom.functions.scalars import row_hash
from bindloom.llm.batches import map_text, tree_sum_batches, text_or_empty
from bindloom.llm.columns import with_struct_fields
from bindloom.operators.joins import Lookup
from bindloom.operators.parallel import cached
from bindloom.operators.tasks import map_batches
from bindloom.sources.scratch import materialize, short_lived_frames

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_TASK = 1500
_TEXTS_PER_GRADIENT = 256
_WEIGHT_KEY = ("row", "language")
_FTRL_STATE_COLUMNS = ("pull", "root_of_squares", "weight")
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class LanguageTraining:
    """Training hyperparameters for the language identification model.

    Document frequencies are computed over all labeled texts. The weights and the temperature are
    fitted on at most ``texts_per_language`` distinct texts per language, split into ``batches``
    mini-batches plus one held-out split for calibration.
    """

    texts_per_language: int = 2000
    longest_ngram: int = 3
    hash_bits: int = 18
    batches: int = 4
    epochs: int = 3
    learning_rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    seed: int = 42

    def ngram_counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct hash buckets of the full text's n-grams and their counts."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        hashes = [code_points * _HASH_MULTIPLIER]
        for offset in range(1, self.longest_ngram):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[offset:])
                * _HASH_MULTIPLIER
            )
        return np.unique(
            np.concatenate(hashes) >> (32 - self.hash_bits), return_counts=True
        )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


class SparseWeights(NamedTuple):
    """CSR weight matrix: row offsets ``bounds``, column indices ``languages`` and ``values``."""

    bounds: np.ndarray
    languages: np.ndarray = np.empty(0, np.int32)
    values: np.ndarray = np.empty(0)

    @classmethod
    def of(cls, weights_df: DataFrame, n_rows: int) -> "SparseWeights":
        """Collect the nonzero weights from a DataFrame of ``row``, ``language`` and ``weight``."""
        nonzero_weights = (
            weights_df.where(col("weight") != 0)
            .select(*_WEIGHT_KEY, "weight")
            .toArrow()
        )
        sorted_weights = nonzero_weights.sort_by(
            [(name, "ascending") for name in _WEIGHT_KEY]
        )
        rows, languages, values = (
            column.to_numpy() for column in sorted_weights.columns
        )
        return cls(np.searchsorted(rows, np.arange(n_rows + 1)), languages, values)

    def times(
        self, rows: np.ndarray, features: np.ndarray, n_languages: int
    ) -> np.ndarray:
        """Return the sum of the given matrix ``rows``, weighted by ``features``."""
        starts = self.bounds.take(rows)
        counts = self.bounds.take(rows + 1) - starts
        indices = np.repeat(starts + counts - np.cumsum(counts), counts) + np.arange(
            counts.sum()
        )
        products = self.values.take(indices) * np.repeat(features, counts)
        return np.bincount(self.languages.take(indices), products, n_languages)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``weights`` has one row per hash bucket in ``slots``, then a bias row."""

    training: LanguageTraining
    languages: list[str]
    slots: np.ndarray
    idf: np.ndarray
    weights: SparseWeights
    temperature: float = 1.0

    @functools.cached_property
    def _row_of_slot(self) -> np.ndarray:
        rows = np.full(2**self.training.hash_bits, -1, np.int32)
        rows[self.slots] = np.arange(len(self.slots))
        return rows

    def _features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return ``weights`` row indices and values: L2-normalized TF-IDF, plus 1 for the bias."""
        buckets, counts = self.training.ngram_counts(text)
        rows = self._row_of_slot.take(buckets)
        rows, counts = rows[rows >= 0], counts[rows >= 0]
        values = (1 + np.log(counts)) * self.idf.take(rows)
        values /= np.linalg.norm(values) or 1
        return np.append(rows, len(self.slots)), np.append(values, 1)

    def _logits(self, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return self.weights.times(rows, values, len(self.languages))

    def _gradient(self, examples: pa.RecordBatch) -> pa.RecordBatch:
        features = [self._features(text.as_py()) for text in examples["text"]]
        active_rows = np.unique(np.concatenate([rows for rows, _ in features])).astype(
            np.int32
        )
        gradient = np.zeros((len(active_rows), len(self.languages)))
        for (rows, values), language in zip(features, examples["lang"].to_pylist()):
            errors = np.exp(_log_softmax(self._logits(rows, values)))
            errors[self.languages.index(language)] -= 1
            gradient[np.searchsorted(active_rows, rows)] += np.outer(values, errors)
        row_idx, language_idx = np.indices(gradient.shape, np.int32).reshape(2, -1)
        return pa.record_batch(
            [active_rows[row_idx], language_idx, gradient.ravel()],
            [*_WEIGHT_KEY, "gradient"],
        )

    def gradients(self, examples: DataFrame) -> DataFrame:
        """Return partial sums of the log loss ``gradient`` for the examples' active features."""

        def compute_partial_gradients(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _TEXTS_PER_GRADIENT):
                    yield self._gradient(batch.slice(start, _TEXTS_PER_GRADIENT))

        return map_batches(
            examples,
            compute_partial_gradients,
            "row int, language int, gradient double",
        )

    def add_losses(self, losses: np.ndarray, examples: pa.RecordBatch) -> None:
        """Accumulate the example count, log loss and uniform-label loss for each temperature."""
        for text, language in zip(examples["text"], examples["lang"].to_pylist()):
            logits = self._logits(*self._features(text.as_py()))
            neg_log_probs = -_log_softmax(logits / _TEMPERATURES[:, None])
            losses[0] += 1
            losses[1] += neg_log_probs[:, self.languages.index(language)]
            losses[2] += neg_log_probs.mean(axis=1)

    def _prediction(self, text: str) -> tuple[str, float]:
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        probs = np.exp(
            _log_softmax(self._logits(*self._features(text)) / self.temperature)
        )
        return self.languages[probs.argmax()], probs.max()

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its calibrated probability ``score``, using only the full text.

        Texts that are null or contain no letters get 'und' with score 0, as do all texts if the
        model had no training data. Ties are broken alphabetically. Rows are scored independently,
        including duplicates.

        Existing columns with these names are overwritten. Empty input produces empty output.
        """
        schema = "lang_pred string, score double"
        return with_struct_fields(
            docs, map_text(docs.sparkSession, self._prediction, schema)
        )


def _init_model(
    labeled_df: DataFrame, lang_counts: DataFrame, config: LanguageTraining
) -> LanguageModel:
    def accumulate_doc_freqs(doc_freqs: np.ndarray, batch: pa.RecordBatch) -> None:
        for text in batch["text"]:
            doc_freqs[config.ngram_counts(text.as_py())[0]] += 1

    counts_by_lang = dict(lang_counts.select("lang", "n_texts").collect())
    doc_freqs = tree_sum_batches(
        labeled_df.select("text"), accumulate_doc_freqs, 2**config.hash_bits
    )
    buckets = np.flatnonzero(doc_freqs).astype(np.int32)
    idf = 1 + np.log((1 + sum(counts_by_lang.values())) / (1 + doc_freqs[buckets]))
    weights = SparseWeights(np.zeros(len(buckets) + 2, int))
    return LanguageModel(config, sorted(counts_by_lang), buckets, idf, weights)


def _sample_training_texts(
    labeled_df: DataFrame, lang_counts: Lookup, config: LanguageTraining
) -> DataFrame:
    """Return a capped sample per language. ``share`` is the mini-batch ID; the last is held out."""
    sample_key = pmod(row_hash(config.seed, "text"), lit(2**53)) / 2**53
    # Downsample by hash first so that no task ranks much more than the per-language cap.
    is_sampled = sample_key * col("n_distinct") < config.texts_per_language
    sampled_df = (
        lang_counts.attach(labeled_df, ["lang"])
        .where(is_sampled)
        .select("text", "lang")
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text")) - 1
    ranked_df = sampled_df.withColumn("rank", rank).where(
        col("rank") < config.texts_per_language
    )
    split_df = ranked_df.withColumn("share", col("rank") % (config.batches + 1))
    n_texts = sum(
        min(row.n_distinct, config.texts_per_language)
        for row in lang_counts.table.collect()
    )
    return split_df.repartition(
        math.ceil(n_texts / _TEXTS_PER_TASK), "lang", "rank"
    ).drop("rank")


def _apply_ftrl_update(updates_df: DataFrame, config: LanguageTraining) -> DataFrame:
    """Compute each weight's next FTRL state from its previous state and partial gradients."""
    z, sqrt_n, weight, gradient = (
        F.sum(name) for name in (*_FTRL_STATE_COLUMNS, "gradient")
    )
    new_sqrt_n = hypot(sqrt_n, gradient)
    z += gradient - (new_sqrt_n - sqrt_n) / config.learning_rate * weight
    denominator = (config.smoothing + new_sqrt_n) / config.learning_rate + config.l2
    thresholded_z = signum(z) * greatest(F.abs(z) - config.l1, lit(0.0))
    state = zip(_FTRL_STATE_COLUMNS, (z, new_sqrt_n, -thresholded_z / denominator))
    return updates_df.groupBy(*_WEIGHT_KEY).agg(
        *[value.alias(name) for name, value in state]
    )


def _train_ftrl(model: LanguageModel, sample_df: DataFrame) -> LanguageModel:
    config, state_df = model.training, None
    for step in range(config.epochs * config.batches):
        batch_df = sample_df.where(col("share") == step % config.batches)
        updates_df = model.gradients(batch_df).withColumns(
            dict.fromkeys(_FTRL_STATE_COLUMNS, lit(0.0))
        )
        if state_df is not None:
            updates_df = updates_df.unionByName(
                state_df.withColumn("gradient", lit(0.0))
            )
        state_df = materialize(_apply_ftrl_update(updates_df, config))
        model = replace(model, weights=SparseWeights.of(state_df, len(model.slots) + 1))
    return model


def _calibrate_temperature(model: LanguageModel, sample_df: DataFrame) -> LanguageModel:
    holdout_df = sample_df.where(col("share") == model.training.batches)
    n_texts, loss, uniform_loss = tree_sum_batches(
        holdout_df, model.add_losses, 3, len(_TEMPERATURES)
    )
    if not n_texts[0]:
        return model
    # Smooth with one uniform-label pseudo-example so perfect accuracy does not give scores of 1.
    return replace(
        model, temperature=_TEMPERATURES[np.argmin(loss + uniform_loss / n_texts)]
    )


def fit_language_model(
    docs: DataFrame, config: LanguageTraining = LanguageTraining()
) -> LanguageModel:
    """Train on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Duplicate texts all count toward document frequencies but are otherwise deduplicated. Other
    columns are ignored. Empty input produces a model with no languages.
    """
    labeled_df = docs.select(text_or_empty().alias("text"), col("lang").cast("string"))
    labeled_df = labeled_df.where(
        col("lang").isNotNull() & col("text").rlike(_LETTER.pattern)
    )
    n_distinct = count_distinct(xxhash64("text")).alias("n_distinct")
    lang_counts = Lookup(
        labeled_df.groupBy("lang").agg(count("*").alias("n_texts"), n_distinct)
    )
    model = _init_model(labeled_df, lang_counts.table, config)
    if not model.languages:
        return model
    sample_df = _sample_training_texts(labeled_df, lang_counts, config)
    with short_lived_frames(docs.sparkSession), cached(sample_df) as cached_df:
        return _calibrate_temperature(_train_ftrl(model, cached_df), cached_df)
