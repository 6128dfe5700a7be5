"""AUROC, class weights and focal loss over logged masked-token predictions.

Each row has a ``batch_id`` and the per-position arrays ``token_ids``, ``targets`` and ``probs``.
Loss terms are summed per batch and token before weighting, which avoids joining token frequencies
back to the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    inline,
    inline_outer,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from bindloom.functions.losses import (
    EPSILON,
    FOCAL_GAMMA,
    clip_prob,
    focal_loss,
    inverse_sqrt_weight,
)
from bindloom.functions.scalars import safe_divide
from bindloom.functions.tokens import MASK_ID, PAD_ID
from bindloom.operators.grouping import for_every_class
from bindloom.operators.ranking import Ranking


def _is_valid_masked_position(
    target: Column, probs: Column, vocabulary_size: int
) -> Column:
    # array_contains returns null, not false, for an array that contains a null and no NaN.
    is_complete = (size(probs) == vocabulary_size) & ~array_contains(
        probs, lit(float("nan")).cast("float")
    )
    return target.between(0, vocabulary_size - 1) & is_complete


def explode_masked_positions(
    outputs_df: DataFrame, vocabulary_size: int, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row (pos, target_id, probs) per masked token with a complete prediction."""
    pairs = arrays_zip(col("targets").alias("target_id"), "probs")
    positions_df = outputs_df.select(
        *keep_cols, posexplode(pairs).alias("pos", "hidden")
    )
    return positions_df.select(*keep_cols, "pos", "hidden.*").where(
        _is_valid_masked_position(col("target_id"), col("probs"), vocabulary_size)
    )


def token_auroc(
    outputs_df: DataFrame, vocabulary_size: int, fill_value: float | None = None
) -> DataFrame:
    """Compute one-vs-rest AUROC per ``token_id`` over masked positions, plus the macro average.

    In the average, an undefined AUROC counts as ``fill_value``, or is skipped if that is None.
    """
    predictions_df = (
        explode_masked_positions(outputs_df, vocabulary_size)
        .select("target_id", posexplode("probs").alias("token_id", "prob"))
        .withColumn("label", (col("target_id") == col("token_id")).cast("int"))
    )
    per_token_df = Ranking.of(predictions_df, ["token_id"], "label").auroc()
    all_tokens_df = for_every_class(
        per_token_df, "token_id", range(vocabulary_size), fill_value
    )
    return all_tokens_df.drop("sample_size")


def _token_weight() -> Column:
    is_special = col("token_id").isin(PAD_ID, MASK_ID)
    return when(is_special, 0.0).otherwise(inverse_sqrt_weight("freq"))


def token_weights(outputs_df: DataFrame, vocabulary_size: int) -> DataFrame:
    """Compute the frequency and inverse square root weight of every token id in each batch."""
    in_vocabulary = col("token_id").between(0, vocabulary_size - 1)
    count_entries = collect_list(when(in_vocabulary, struct("token_id", "count")))
    return (
        outputs_df.select("batch_id", explode_outer("token_ids").alias("token_id"))
        .groupBy("batch_id", "token_id")
        .count()
        .groupBy("batch_id")
        .agg(map_from_entries(count_entries).alias("counts"))
        .withColumn("token_id", explode(sequence(lit(0), lit(vocabulary_size - 1))))
        .withColumn("freq", coalesce(col("counts")[col("token_id")], lit(0)))
        .select("batch_id", "token_id", "freq", _token_weight().alias("weight"))
    )


def token_focal_loss(
    outputs_df: DataFrame,
    vocabulary_size: int,
    epsilon: float = EPSILON,
    gamma: float = FOCAL_GAMMA,
) -> DataFrame:
    """Compute each batch's mean focal loss over masked tokens, weighted as in ``token_weights``."""
    target, probs = col("targets"), col("probs")
    loss_term = focal_loss(clip_prob(get(probs, target), epsilon), 1.0, gamma)
    count_entry = struct(
        col("token_ids").alias("token_id"), lit(None).cast("double").alias("term")
    )
    loss_entry = struct(target.alias("token_id"), loss_term.alias("term"))
    entries = when(
        _is_valid_masked_position(target, probs, vocabulary_size),
        array(count_entry, loss_entry),
    )
    weight = _token_weight()
    return (
        outputs_df.select(
            "batch_id", inline_outer(arrays_zip("token_ids", "targets", "probs"))
        )
        .select("batch_id", inline(entries.otherwise(array(count_entry))))
        .groupBy("batch_id", "token_id")
        .agg(
            count_if(col("term").isNull()).alias("freq"),
            count("term").alias("n_hidden"),
            F.sum("term").alias("terms"),
        )
        .groupBy("batch_id")
        .agg(
            F.sum("n_hidden").alias("n_hidden"),
            safe_divide(
                F.sum(weight * col("terms")), F.sum(weight * col("n_hidden"))
            ).alias("loss"),
        )
    )
