"""Tests for dataset I/O, stored tables, vocabulary files, checkpoints and scratch storage."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from bindloom.sources import datasets, scratch
from bindloom.sources.datasets import read_dataset, create_literal_df, write_dataset
from bindloom.sources.storage import Location
from bindloom.sources.tensors import read_checkpoint, write_checkpoint
from bindloom.sources.vocabulary import Vocabulary, write_vocabulary
from tests.support import sort_rows, collect_sorted_rows


def with_injected_failure(df):
    return df.where(raise_error("made-up failure").isNull())


@pytest.mark.parametrize("path", ["a.tsv", "a.CSV", "a.csv.gz", "parquet"])
def test_read_dataset_rejects_unsupported_extensions(spark, path):
    with pytest.raises(ValueError, match="unsupported format"):
        read_dataset(spark, path)


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_strings_round_trip_through_write_and_read(spark, tmp_path, suffix):
    texts = [
        None,
        "",
        "NA",
        " a ",
        "a,b",
        '"',
        'a""b',
        "a\\",
        '\\"',
        "#a",
        "a\nb",
        "é\r\nb\r",
    ]
    rows = list(zip(texts, range(len(texts))))
    path = f"{tmp_path}/data.{suffix}"
    written = write_dataset(create_literal_df(spark, rows, "text string, n int"), path)
    assert (written.n_rows, collect_sorted_rows(written.read())) == (
        len(rows),
        sort_rows(rows),
    )
    with pytest.raises(ValueError, match="lacks the required columns"):
        read_dataset(spark, path, {"Text": "string"})


def test_large_csv_in_directory_is_read_as_multiple_partitions(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "20k")
    written = write_dataset(
        spark.range(20_000, numPartitions=1), f"{tmp_path}/data.csv"
    )
    df = read_dataset(spark, written.path, {"id": "int"})
    assert df.rdd.getNumPartitions() > 4 and df.distinct().count() == 20_000


@pytest.mark.parametrize(("multi_line", "n_rows"), [(False, 3), (True, 2)])
def test_file_and_parent_directory_return_same_rows(
    spark, tmp_path, multi_line, n_rows
):
    file = tmp_path / "folder.csv/file.csv"
    file.parent.mkdir()
    file.write_text('text\n"a\nb"\nc\n')
    paths = str(file), str(file.parent)
    file_df, directory_df = (
        read_dataset(spark, path, multi_line=multi_line) for path in paths
    )
    assert (
        collect_sorted_rows(file_df) == collect_sorted_rows(directory_df)
        and file_df.count() == n_rows
    )


def test_csv_null_markers_are_read_as_null(spark, tmp_path):
    path = tmp_path / "data.csv"
    path.write_bytes(b'text,n\r\nNA,1.0\r\n"null",nan\r\nna,\r\n NA,2\r\n')
    expected = [(None, 1), (None, None), ("na", None), (" NA", 2)]
    assert collect_sorted_rows(
        read_dataset(spark, str(path), {"n": "int"})
    ) == sort_rows(expected)


def test_overwrite_preserves_previous_data(spark, tmp_path):
    path = f"{tmp_path}/data.parquet"
    write_dataset(spark.range(3), path)
    with pytest.raises(SparkRuntimeException):
        write_dataset(with_injected_failure(spark.range(9)), path)
    assert spark.read.parquet(path).count() == 3
    write_dataset(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5
    assert spark.read.parquet(f"{tmp_path}/_replaced/*").count() == 3


def test_named_table_is_dropped_on_context_exit(spark, awkward_dir):
    with datasets.named_table(spark, awkward_dir, "vocab_lines") as name:
        assert spark.table(name).count() > 0
    with pytest.raises(AnalysisException):
        spark.table(name)


def test_vocabulary_is_written_as_single_sorted_file(spark, tmp_path):
    tokens = ["c", "C", "[\U0001f9ea]", "[＝]", "[a\nb]", "[a\rb]", "\\", "C"]
    path = tmp_path / "vocabulary.txt"
    write_vocabulary(create_literal_df(spark, zip(tokens), "token string"), str(path))
    assert path.read_bytes().count(b"\n") == len(set(tokens))
    assert list(Vocabulary.from_file(spark, str(path)).tokens[3:]) == sorted(
        set(tokens)
    )


def test_vocabulary_preserves_line_order_across_partitions(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "3000")
    tokens = [f"[{mass}C]" for mass in range(2000)]
    (tmp_path / "long.txt").write_text("\n".join(tokens))
    lines_df = Vocabulary.from_file(spark, f"{tmp_path}/long.txt").lines
    assert dict(collect_sorted_rows(lines_df)) == {
        token: n for n, token in enumerate(tokens, start=1)
    }


def test_vocabulary_assigns_ids_to_blank_and_duplicate_lines(spark, tmp_path):
    path = tmp_path / "vocabulary.txt"
    path.write_bytes("C\r\n\n \tN\u00a0\nC".encode())
    vocabulary = Vocabulary.from_file(spark, str(path))
    assert vocabulary.tokens == ("[PAD]", "[MASK]", "[UNK]", "C", "", "N", "C")
    assert dict(collect_sorted_rows(vocabulary.ids()))["C"] == 6


def test_checkpoint_round_trips_tensors_and_metadata(spark, tmp_path):
    tensors = {"a": np.arange(6.0).reshape(2, 3) / 7}
    path = f"{tmp_path}/model.parquet"
    write_checkpoint(spark, path, tensors, {"epoch": 3})
    loaded, metadata = read_checkpoint(spark, path)
    assert np.array_equal(loaded["a"], tensors["a"]) and metadata == {"epoch": 3}
    spark.read.parquet(path).withColumn("shape", lit([4])).write.parquet(
        f"{tmp_path}/bad"
    )
    with pytest.raises(ValueError, match="not the shape"):
        read_checkpoint(spark, f"{tmp_path}/bad")


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in file


def test_cleanup_deletes_only_dataframes_materialized_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_frames(spark):
        (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert Location(spark, file).exists()
    assert not Location(spark, file).exists() and outer_df.count() == 3


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(scratch.materialize(spark.range(3, numPartitions=1)))
        return intermediate_dfs[0].where("id > 0")

    result_df = scratch.materialize_with_cleanup(spark, build)
    assert (
        result_df.count() == 2
        and not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
