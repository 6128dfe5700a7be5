"""Tests for column functions and UDF helpers."""

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from bindloom.functions import scalars, tokens
from bindloom.operators.tasks import make_batch_predict_udf, map_with_default
from bindloom.sources.datasets import create_literal_df
from tests.support import assert_rows, collect_sorted_rows


def apply_column_function(spark, function, values, data_type):
    df = create_literal_df(spark, zip(values), f"x {data_type}")
    return [row[0] for row in df.select(function(col("x"))).collect()]


def test_clip_preserves_null(spark):
    clipped = apply_column_function(
        spark, lambda x: scalars.clip(x, 0, 1), [-5, 0, 2**40, None], "bigint"
    )
    assert clipped == [0, 0, 1, None]


def test_logistic_does_not_overflow(spark):
    assert apply_column_function(
        spark, scalars.logistic, [-1e4, 0.0, 1e4], "double"
    ) == [0, 0.5, 1]


def test_search_sorted(spark):
    indices = apply_column_function(
        spark, lambda x: scalars.search_sorted(x, [2, 2, 5]), range(7), "int"
    )
    assert indices == [0, 0, 2, 2, 2, 3, 3]


def test_one_hot(spark):
    encoded = apply_column_function(
        spark, lambda x: scalars.one_hot(x, 3), [0, 2, None], "int"
    )
    assert encoded == [[1, 0, 0], [0, 0, 1], None]
    with pytest.raises(SparkRuntimeException, match="out of range"):
        apply_column_function(spark, lambda x: scalars.one_hot(x, 3), [3], "int")


def test_row_hash_distinguishes_null_positions(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("", "a")]
    df = create_literal_df(spark, pairs, "x string, y string")
    assert df.select(scalars.row_hash(1, "x", "y")).distinct().count() == 4


def test_tokenize(spark):
    tokenized = apply_column_function(
        spark, tokens.tokenize, ["Cl/C=C\\[C@@H]%12Br", "x[]C l", None], "string"
    )
    assert tokenized == [
        ["Cl", "/", "C", "=", "C", "\\", "[C@@H]", "%12", "Br"],
        ["C"],
        [],
    ]
    assert apply_column_function(
        spark, lambda x: tokens.tokenize(x, r"\w+"), ["a bc"], "string"
    ) == [["a", "bc"]]


def test_encode_decode_round_trips_up_to_max_length(spark):
    vocabulary = [*tokens.SPECIAL_TOKENS, "C", "Cl", "é"]

    def round_trip(smiles):
        return tokens.decode(tokens.encode(smiles, vocabulary, 3), vocabulary)

    decoded = apply_column_function(spark, round_trip, ["ClC", "CN", "CCCC"], "string")
    assert decoded == ["ClC", "C[UNK]", "CCC"]


def test_map_with_default_returns_default_on_failure(spark):
    df = create_literal_df(spark, zip(["4", "x", None, "big", "text"]), "value string")
    invalid_results = {"big": 2**40, "text": "no number"}
    mapped_df = map_with_default(
        df, "value", lambda v: invalid_results.get(v) or int(v), "int", -1
    )
    assert_rows(
        mapped_df,
        [("4", 4, False), *[(v, -1, True) for v in ("x", None, "big", "text")]],
    )


def test_batch_predict_udf_loads_model_once_per_task(spark, set_conf):
    def load_model():
        batch_sizes = []

        def predict(batch):
            batch_sizes.append(len(batch))
            return pa.array([list(batch_sizes)] * len(batch))

        return predict

    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "6")
    batch_sizes_udf = make_batch_predict_udf(
        spark, load_model, "array<bigint>", batch_size=4
    )
    assert max(
        collect_sorted_rows(
            spark.range(9, numPartitions=1).select(batch_sizes_udf("id"))
        )
    ) == (
        [4, 2, 3],
    )
