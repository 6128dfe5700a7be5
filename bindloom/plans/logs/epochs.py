"""Training run metrics, computed from the validation outputs logged after each epoch.

A cell is one (target, probability) pair from a row's ``targets`` and ``probs`` arrays. It is valid
if the target is 0 or 1 and the probability is in [0, 1]; invalid cells are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from bindloom.functions.losses import focal_loss, true_class_prob
from bindloom.models.trainer import PLATEAU_THRESHOLD
from bindloom.operators.label_outputs import label_cells
from bindloom.operators.means import deterministic_mean
from bindloom.operators.parallel import ensure_scan_parallelism
from bindloom.operators.ranking import Ranking
from bindloom.settings import TrainingSettings
from bindloom.sources.datasets import read_table

RUN_KEYS = ["run_id", "phase"]
EPOCH_KEYS = [*RUN_KEYS, "epoch_no"]

_LOGGED_RUN_SETTINGS = TrainingSettings(learning_rate=0.001)


def _cell_focal_loss() -> Column:
    return focal_loss(true_class_prob("label", "prob"))


def compute_validation_losses(outputs_df: DataFrame) -> DataFrame:
    """Average the per-batch mean focal losses for each epoch, as a training loop would log them."""
    batch_keys = [*EPOCH_KEYS, "batch_id"]
    cells_df = label_cells(outputs_df, "targets", batch_keys)
    batch_losses_df = deterministic_mean(cells_df, batch_keys, _cell_focal_loss())
    epoch_losses_df = deterministic_mean(
        batch_losses_df, EPOCH_KEYS, col("mean"), n_cells=col("count")
    )
    return epoch_losses_df.toDF(*EPOCH_KEYS, "n_batches", "n_cells", "val_loss")


def apply_early_stopping(losses_df: DataFrame, patience: int) -> DataFrame:
    """Return each run's best epoch, stopping after ``patience`` epochs without improvement."""
    cumulative_window = Window.partitionBy(*RUN_KEYS).orderBy("epoch_no")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_best_loss = F.min("val_loss").over(preceding_window)
    improvement_step = when(col("improves"), col("step"))
    return (
        losses_df.withColumn("step", row_number().over(cumulative_window))
        .withColumn(
            "improves", coalesce(col("val_loss") < previous_best_loss, lit(True))
        )
        .withColumn(
            "waited", col("step") - F.max(improvement_step).over(cumulative_window)
        )
        .withColumn(
            "longest_wait", coalesce(F.max("waited").over(preceding_window), lit(0))
        )
        .where(col("longest_wait") < patience)
        .groupBy(*RUN_KEYS)
        .agg(
            max_by("epoch_no", improvement_step).alias("best_epoch"),
            max_by("val_loss", improvement_step).alias("best_val_loss"),
            F.max("epoch_no").alias("last_epoch"),
            count("*").alias("n_epochs"),
            (F.max("waited") >= patience).alias("stopped_early"),
        )
    )


def apply_plateau_schedule(
    losses_df: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Add the cumulative ``n_plateaus`` and the resulting ``next_learning_rate`` to each epoch."""

    def update_state(state: Column, loss: Column) -> Column:
        waiting_state = state.withField("waited", state["waited"] + 1)
        reduced_lr_state = state.withField("waited", lit(0)).withField(
            "n", state["n"] + 1
        )
        improved_state = state.withField("waited", lit(0)).withField("best", loss)
        return (
            when(loss < state["best"] * (1 - PLATEAU_THRESHOLD), improved_state)
            .when(state["waited"] < settings.plateau_patience, waiting_state)
            .otherwise(reduced_lr_state)
        )

    zero = lit(0)
    initial_state = struct(
        lit(float("inf")).alias("best"), zero.alias("waited"), zero.alias("n")
    )
    loss_history = collect_list("val_loss").over(
        Window.partitionBy(*RUN_KEYS).orderBy("epoch_no")
    )
    plateaus_df = losses_df.withColumn(
        "n_plateaus", aggregate(loss_history, initial_state, update_state)["n"]
    )
    learning_rate = settings.learning_rate * F.pow(
        lit(settings.plateau_factor), "n_plateaus"
    )
    return plateaus_df.withColumn("next_learning_rate", learning_rate)


def epoch_validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation loss for every run, phase and epoch."""
    return compute_validation_losses(read_table(spark, data_dir, "epoch_outputs"))


def select_best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkpoint that early stopping selects for each run and phase."""
    return apply_early_stopping(
        epoch_validation_loss(spark, data_dir), _LOGGED_RUN_SETTINGS.patience
    )


def _replay_lr_schedule(outputs_df: DataFrame) -> DataFrame:
    losses_df = compute_validation_losses(outputs_df).select(*EPOCH_KEYS, "val_loss")
    return apply_plateau_schedule(losses_df, _LOGGED_RUN_SETTINGS)


def learning_rate_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the schedule that halves the learning rate on a plateau, for each run and phase."""
    return _replay_lr_schedule(read_table(spark, data_dir, "epoch_outputs"))


def long_run_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reduce-on-plateau schedule for the runs trained without early stopping."""
    return _replay_lr_schedule(read_table(spark, data_dir, "long_run_outputs"))


def epoch_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute micro-averaged AUROC over all cells for every run, phase and epoch."""
    cells_df = label_cells(
        ensure_scan_parallelism(read_table(spark, data_dir, "epoch_outputs")),
        "targets",
        EPOCH_KEYS,
    )
    return (
        Ranking.of(cells_df, EPOCH_KEYS, "label")
        .auroc()
        .withColumnRenamed("sample_size", "n_cells")
    )


def fingerprint_bit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUROC and focal loss per run and fingerprint bit, across all epochs."""
    outputs_df = read_table(spark, data_dir, "epoch_outputs").where(
        col("phase") == "fps"
    )
    cells_df = label_cells(ensure_scan_parallelism(outputs_df), "targets", ["run_id"])
    score = col("score")
    loss = col("pos") * focal_loss(score) + col("neg") * focal_loss(1 - score)
    return (
        Ranking.of(cells_df, ["run_id", "position"], "label")
        .auroc(loss=loss)
        .select(
            "run_id",
            col("position").alias("bit_no"),
            col("sample_size").alias("n_cells"),
            col("n_positive").alias("n_set"),
            "auroc",
            (col("loss") / col("sample_size")).alias("focal_loss"),
        )
    )
