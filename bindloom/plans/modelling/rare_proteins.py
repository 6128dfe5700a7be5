"""Transfer learning that extends a binding model to rare and new proteins without retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bindloom.functions.labels import is_measurement
from bindloom.models.borrowing import Loans
from bindloom.models.fingerprint_model import FingerprintModel
from bindloom.models.panel import count_pairs
from bindloom.plans.modelling.binding import train_binding_model
from bindloom.settings import Settings
from bindloom.sources.datasets import write_dataset
from bindloom.sources.scratch import (
    materialize,
    resolve_output_folder,
    short_lived_frames,
)


def extend_model(
    model: FingerprintModel,
    assays_df: DataFrame,
    out_dir: str,
    settings: Settings = Settings(),
) -> FingerprintModel:
    """Transfer weights from the model's best-measured proteins to those in ``assays_df``.

    Writes the extended ``model.parquet`` to ``out_dir``, along with ``loans.parquet``, which holds
    the transfer coefficients per protein and donor. Transfers are additive and not idempotent, so
    extend a model only once with the same measurements.
    """
    with short_lived_frames(assays_df.sparkSession):
        examples_df = materialize(count_pairs(assays_df.where(is_measurement())))
        transfer = Loans.fit(model, examples_df, settings)
        write_dataset(transfer.by_donor(), f"{out_dir}/loans.parquet")
        return transfer.added_to(model).save(f"{out_dir}/model.parquet")


def borrow_for_rare_proteins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train the binding model, then transfer weights from well-measured proteins to rare ones.

    Returns every measurement with its ``split_name`` and its predictions before (``own_prob``) and
    after (``prob``) the transfer. Validation rows are not used to fit the transfer coefficients.
    """
    folder = resolve_output_folder(spark, out_dir)
    scored_df = train_binding_model(spark, data_dir, f"{folder}/own", settings.training)
    base_scores_df = materialize(scored_df.withColumnRenamed("prob", "own_prob"))
    base_model = FingerprintModel.load(spark, f"{folder}/own/model.parquet")
    train_df = base_scores_df.where(col("split_name") == "train")
    return extend_model(base_model, train_df, folder, settings).score_pairs(
        base_scores_df
    )
