"""Batch inference with the pretrained network: test library scoring and checkpoint evaluation."""

from pyspark.sql import DataFrame, SparkSession

from bindloom.functions.labels import is_binary
from bindloom.models.network import Network
from bindloom.plans.evaluation.report import write_report
from bindloom.schemas import ASSAY_COLUMNS
from bindloom.sources.datasets import read_table, write_dataset
from bindloom.sources.scratch import materialize, resolve_output_folder


def score_test_library(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = 1024,
) -> DataFrame:
    """Write the binding probability for every test row, or null if the molecule has no tokens."""
    network = Network.stored(spark, data_dir, batch_size)
    scored_df = network.score_pairs(read_table(spark, data_dir, "library_test"))
    output_path = f"{resolve_output_folder(spark, out_dir)}/predictions.parquet"
    return write_dataset(
        scored_df.select("id", "protein_name", "prob"), output_path
    ).read()


def evaluate_checkpoint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rescore the labelled pairs, write the test report and return per-protein metrics."""
    pairs_df = read_table(spark, data_dir, "pair_scores").where(is_binary("binds"))
    scored_df = Network.stored(spark, data_dir).score_pairs(
        pairs_df.select(*ASSAY_COLUMNS)
    )
    return write_report(
        materialize(scored_df.drop("molecule_smiles")),
        resolve_output_folder(spark, out_dir),
    )
