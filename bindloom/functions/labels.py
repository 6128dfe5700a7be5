"""Binding labels, label vectors and row validation rules."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when

from bindloom.functions.scalars import ColumnOrName, as_column, clip
from bindloom.schemas import TARGETS, UNKNOWN_LABEL


def is_binary(label: ColumnOrName) -> Column:
    """Return whether the label is 0 or 1, rather than null or a sentinel value."""
    return as_column(label).isin(0, 1)


def is_probability(score: ColumnOrName) -> Column:
    """Return whether the score is in [0, 1]. NaN is not, as Spark orders it above all numbers."""
    return as_column(score).between(0, 1)


def is_measurement(label: str = "binds") -> Column:
    """Return whether a row has a non-null molecule and protein and a binary label."""
    has_keys = col("molecule_smiles").isNotNull() & col("protein_name").isNotNull()
    return has_keys & is_binary(label)


def has_valid_label_and_score(
    label: ColumnOrName = "binds", score: ColumnOrName = "prob"
) -> Column:
    """Return whether a row has a binary label and a score in [0, 1]."""
    return is_binary(label) & is_probability(score)


def consensus_label(label: Column) -> Column:
    """Aggregate to the group's binary label, or null if there is none or the labels conflict."""
    binary_label = when(is_binary(label), label)
    return when(F.min(binary_label) == F.max(binary_label), F.min(binary_label)).cast(
        "tinyint"
    )


def label_vector(labels: Iterable[Column]) -> Column:
    """Build an array of one tinyint per protein, filling nulls with ``UNKNOWN_LABEL``."""
    return array(
        *[coalesce(label, lit(UNKNOWN_LABEL)).cast("tinyint") for label in labels]
    )


def unknown_labels() -> Column:
    """Return the label vector for an unmeasured molecule."""
    return label_vector(lit(None) for _ in TARGETS)


def labels_from_read_count(read_count: ColumnOrName, protein: str) -> Column:
    """Build the label vector for a single-protein screen, where any read indicates a binder."""
    return label_vector(
        clip(read_count, 0, 1) if t == protein else lit(None) for t in TARGETS
    )
