"""Helpers for adding columns to documents, which may be very wide and have any column names."""

from pyspark.sql import Column, DataFrame


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    name = "_working"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten ``struct`` into top-level columns, overwriting any with the same names."""
    name = unused_column_name(df)
    struct_df = df.withColumn(name, struct)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns(
        {field: struct_df[name][field] for field in fields}
    ).drop(name)


def hint_shuffle_hash(keys_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join between a narrow table and the documents.

    The table grows with the corpus, so it is hashed per partition instead of broadcast. This also
    avoids sorting the texts.
    """
    return keys_df.hint("shuffle_hash")
