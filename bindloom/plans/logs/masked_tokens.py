"""Metrics and losses for the masked language model.

A masked position is included only if it has a valid target id and a complete ``probs`` array.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, get

from bindloom.functions.losses import clip_prob, focal_loss
from bindloom.functions.scalars import one_hot
from bindloom.operators import token_outputs
from bindloom.operators.parallel import ensure_scan_parallelism
from bindloom.schemas import VOCABULARY_SIZE
from bindloom.sources.datasets import read_table


def masked_token_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest AUROC per token id over masked positions, plus the macro average."""
    outputs_df = ensure_scan_parallelism(read_table(spark, data_dir, "token_scores"))
    per_token_df = token_outputs.token_auroc(outputs_df, VOCABULARY_SIZE)
    return per_token_df.withColumnRenamed("n_positive", "n_targets")


def token_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mini-batch's token frequencies and the resulting class weights for the loss."""
    outputs_df = read_table(spark, data_dir, "token_scores")
    return token_outputs.token_weights(outputs_df, VOCABULARY_SIZE)


def masked_token_focal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mini-batch's class-weighted focal loss over its masked tokens."""
    outputs_df = read_table(spark, data_dir, "token_scores")
    return token_outputs.token_focal_loss(outputs_df, VOCABULARY_SIZE)


def masked_token_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each masked token with its top prediction and focal loss term, for error analysis."""
    outputs_df = read_table(spark, data_dir, "token_scores")
    target_prob = clip_prob(get("probs", "target_id"))
    predicted_id = array_position("probs", array_max("probs")) - 1
    return token_outputs.explode_masked_positions(
        outputs_df, VOCABULARY_SIZE, ["sample_id"]
    ).select(
        "sample_id",
        "pos",
        "target_id",
        one_hot("target_id", VOCABULARY_SIZE).alias("one_hot"),
        predicted_id.cast("int").alias("predicted_id"),
        target_prob.alias("target_prob"),
        focal_loss(target_prob, alpha=1.0).alias("focal_term"),
    )
