"""Seeded splits and shuffles of the training library, reproducible on any cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from bindloom.operators.blocks import distinct_blocks, draw_held_out, with_held_blocks
from bindloom.operators.random_order import shuffle_and_renumber, with_random_key
from bindloom.operators.split import assign_splits
from bindloom.plans.warehouse.prepare import complete_rows
from bindloom.settings import SplitSettings
from bindloom.sources.datasets import (
    read_partitioned_datasets,
    read_table,
    write_dataset,
    write_partitioned_datasets,
)
from bindloom.sources.scratch import resolve_output_folder


def block_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 3% of the blocks and assign rows that use any of them to validation (``subset`` 1).

    Validation then measures how well a model generalises to chemistry unseen in training.
    """
    library_df = read_table(spark, data_dir, "library_train")
    annotated_df = with_held_blocks(
        library_df, draw_held_out(distinct_blocks(library_df))
    )
    subset = (size("held_blocks") > 0).cast("tinyint")
    return annotated_df.select("id", subset.alias("subset"), "held_blocks")


def split_unstratified(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the complete library rows 90/10 into train and val, without shuffling the table."""
    complete_df = complete_rows(read_table(spark, data_dir, "library_train"))
    assigned_df = assign_splits(complete_df, SplitSettings(val_share=0.1), key=["id"])
    split_datasets = write_partitioned_datasets(
        assigned_df,
        "split_name",
        ["train", "val"],
        resolve_output_folder(spark, out_dir),
    )
    return read_partitioned_datasets(split_datasets, "split_name").select(
        "id", "protein_name", "binds", "split_name"
    )


def shuffle_library(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_files: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Write the library in seeded random order to evenly sized files; return each row's position.

    Each file is written by a single task, so ``n_files`` should scale with the library size.
    """
    keyed_df = with_random_key(
        read_table(spark, data_dir, "library_train"), seed, key=["id"]
    )
    output_path = f"{resolve_output_folder(spark, out_dir)}/shuffled.parquet"
    shuffled_dataset = write_dataset(
        shuffle_and_renumber(keyed_df, n_files), output_path
    )
    return shuffled_dataset.read().select("id", "row_no", "file_no")
