"""Vocabulary construction, and coverage checks for the stored vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode

from bindloom.functions.tokens import tokenize
from bindloom.operators.parallel import repartition_aggregated
from bindloom.operators.sequences import used_tokens
from bindloom.plans.library.training_table import Sources
from bindloom.sources.scratch import resolve_output_folder
from bindloom.sources.vocabulary import Vocabulary, write_vocabulary

MOLECULE_SOURCES = ("train", "test", "extra")


def derive_vocabulary(df: DataFrame, column: str, path: str) -> Vocabulary:
    """Write the sorted tokens of a SMILES column to a text file and load it as a vocabulary."""
    write_vocabulary(used_tokens(df, column), path)
    return Vocabulary.from_file(df.sparkSession, path)


def build_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the vocabulary of all three molecule sources; return its tokens and line numbers."""
    molecules_df = Sources.from_tables(spark, data_dir).molecule_rows()
    path = f"{resolve_output_folder(spark, out_dir)}/vocabulary.txt"
    return derive_vocabulary(molecules_df, "smiles", path).lines


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token per source. Unknown tokens have a null id; unused ones have zero counts."""
    count_cols = [f"n_{origin}" for origin in MOLECULE_SOURCES]
    molecule_counts_df = (
        Sources.from_tables(spark, data_dir)
        .molecule_rows()
        .groupBy("smiles")
        .agg(
            *[
                count_if(col("origin") == origin).alias(f"n_{origin}")
                for origin in MOLECULE_SOURCES
            ]
        )
    )
    token_counts_df = (
        repartition_aggregated(molecule_counts_df, "smiles")
        .select(explode(tokenize("smiles")).alias("token"), *count_cols)
        .groupBy("token")
        .agg(*[F.sum(column).alias(column) for column in count_cols])
    )
    vocabulary_df = Vocabulary.from_table(spark, data_dir).ids()
    return vocabulary_df.join(token_counts_df, "token", "full").fillna(0, count_cols)
