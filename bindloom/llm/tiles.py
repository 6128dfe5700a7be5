"""Pairwise row comparison within groups that are too large for a single task.

Each group is split into blocks of bounded size, and a tile holds one or two blocks. Rows are
replicated across tiles; pairs are only generated inside the task that processes a tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from bindloom.operators.joins import Lookup

TILE_KEY = ("low_block", "high_block")


def deal_to_tiles(df: DataFrame, group_col: str, key_col: str) -> DataFrame:
    """Replicate rows so each probe is paired with every other row of its group in exactly one tile.

    ``df`` must have ``is_probe`` and ``load``, the fraction of a block that the row occupies. Two
    non-probe rows are never paired. Adds ``block`` and the ``TILE_KEY`` columns.
    """
    is_probe = col("is_probe")
    block_counts = Lookup(
        df.groupBy(group_col)
        .agg(
            ceil(F.sum(when(is_probe, col("load")).otherwise(0))).alias("probe_blocks"),
            ceil(F.sum(when(is_probe, 0).otherwise(col("load")))).alias("other_blocks"),
        )
        .where(col("probe_blocks") > 0)
    )
    n_probe = col("probe_blocks")
    n_other = col("other_blocks")
    row_hash = xxhash64(group_col, key_col)
    block = when(is_probe, pmod(row_hash, n_probe)).otherwise(
        n_probe + pmod(row_hash, n_other)
    )
    n_partners = when(is_probe, n_probe + n_other).otherwise(n_probe)
    return (
        block_counts.attach(df, [group_col], "inner")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("is_probe", "load", "probe_blocks", "other_blocks", "partner")
    )


def get_tile_row_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, probes first. Both may be the same block."""
    blocks = tile["block"].to_numpy()
    low, high = (
        np.flatnonzero(blocks == tile[column][0].as_py()) for column in TILE_KEY
    )
    return low, high
