"""Per-protein linear models with fully reproducible training steps."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, concat, lit

from bindloom.functions.labels import is_measurement
from bindloom.functions.tokens import encode
from bindloom.models.arrays import to_list_array, to_matrix
from bindloom.models.examples import count_labels
from bindloom.models.linear_heads import HeadEpoch, Scaling, fit_heads
from bindloom.models.network import Network
from bindloom.models.shards import sharded
from bindloom.operators.tasks import make_batch_udf
from bindloom.schemas import TARGETS, VOCABULARY_SIZE
from bindloom.sources.datasets import read_table, create_literal_df
from bindloom.sources.scratch import resolve_output_folder
from bindloom.sources.vocabulary import Vocabulary


def _count_labels_by_molecule(df: DataFrame) -> DataFrame:
    measurements_df = df.where(is_measurement() & col("protein_name").isin(*TARGETS))
    head_index = array_position(lit(list(TARGETS)), col("protein_name")) - 1
    return count_labels(measurements_df, head_index, len(TARGETS))


def _history_to_df(spark: SparkSession, history: Sequence[HeadEpoch]) -> DataFrame:
    rows = [
        (protein, epoch_no, int(n_rows), weights, loss)
        for epoch_no, epoch in enumerate(history)
        for protein, n_rows, weights, loss in zip(TARGETS, *epoch)
        if n_rows
    ]
    schema = "protein_name string, epoch_no int, n_rows bigint, weights array<double>, loss double"
    return create_literal_df(spark, rows, schema)


def fit_token_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 10
) -> DataFrame:
    """Fit a baseline on standardised token counts and return its weights and focal loss per epoch.

    Rerunning with the same ``out_dir`` resumes from the last checkpointed epoch.
    """
    tokens = Vocabulary.from_table(spark, data_dir).tokens
    vocab_size = max(len(tokens), VOCABULARY_SIZE)

    def count_tokens(token_ids: pa.ListArray) -> pa.ListArray:
        ids = to_matrix(token_ids)
        bins = ids + vocab_size * np.arange(len(ids))[:, None]
        counts = np.bincount(bins.ravel(), minlength=vocab_size * len(ids)).reshape(
            -1, vocab_size
        )
        counts[:, 0] = 1  # Reuse the padding token's column for the intercept.
        return to_list_array(counts.astype(np.int16))

    count_tokens_udf = make_batch_udf(spark, count_tokens, "array<smallint>")
    features = count_tokens_udf(encode("molecule_smiles", tokens))
    molecules_df = _count_labels_by_molecule(
        read_table(spark, data_dir, "library_train")
    )
    checkpoint_dir = f"{resolve_output_folder(spark, out_dir)}/token_model"
    with sharded(
        molecules_df, lambda df: df.withColumn("features", features)
    ) as shards:
        zeros = np.zeros((len(TARGETS), vocab_size))
        scaling = Scaling.standardizing(shards)
        return _history_to_df(
            spark, fit_heads(shards, zeros, 0.1, epochs, checkpoint_dir, scaling)
        )


def finetune_binding_head(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 10
) -> DataFrame:
    """Fine-tune the pretrained network's head for each protein and return its state per epoch.

    The backbone is frozen, so features are computed once per molecule rather than every epoch.
    Rerunning with the same ``out_dir`` resumes from the last checkpointed epoch.
    """
    network = Network.stored(spark, data_dir)
    features = concat(array(lit(1.0)), network.features(spark, "molecule_smiles"))

    def featurize(df: DataFrame) -> DataFrame:
        return df.withColumn("features", features).where(col("features").isNotNull())

    heads = np.tile(network.binding_head, (len(TARGETS), 1))
    molecules_df = _count_labels_by_molecule(read_table(spark, data_dir, "pair_scores"))
    checkpoint_dir = f"{resolve_output_folder(spark, out_dir)}/binding_heads"
    with sharded(molecules_df, featurize) as shards:
        history_df = _history_to_df(
            spark, fit_heads(shards, heads, 0.001, epochs, checkpoint_dir)
        )
    return history_df.select(
        "protein_name",
        "epoch_no",
        "n_rows",
        F.slice("weights", 2, network.settings.width).alias("head_weight"),
        col("weights")[0].alias("head_bias"),
        "loss",
    )
