"""Tests for exports, the persisted ID mapping and label table, and distinct counts."""

import pytest

from bindloom.plans.warehouse import audits, id_mapping, label_table
from bindloom.sources.datasets import read_table
from tests.support import assert_rows, collect_sorted_rows, run_sql


def test_id_mapping(spark, data_dir, tmp_path):
    rows = collect_sorted_rows(
        id_mapping.upsert_id_mapping(spark, data_dir, str(tmp_path))
    )
    for kind, column in id_mapping.ENTITY_COLUMNS.items():
        entity_rows = sorted(
            (entity_id, batch, value)
            for k, value, batch, entity_id in rows
            if k == kind
        )
        query = (
            f"SELECT {column}, min(experimental_batch) FROM assay_results GROUP BY 1"
        )
        first_batches = dict(collect_sorted_rows(run_sql(data_dir, query)))
        first_batches.pop(None, None)
        assert {value: batch for _, batch, value in entity_rows} == first_batches
        assert [row[:2] for row in entity_rows] == list(
            enumerate(sorted(first_batches.values()))
        )

    entity_ids = {(kind, value): entity_id for kind, value, _, entity_id in rows}
    assays_df = read_table(spark, data_dir, "assay_results")
    expected = [
        (
            *rest,
            entity_ids.get(("molecule", smiles)),
            entity_ids.get(("protein", protein)),
        )
        for smiles, protein, *rest in collect_sorted_rows(assays_df)
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/assays_by_id.parquet"), expected)
    assert id_mapping.IdMapping(spark, f"{tmp_path}/id_mapping").extend(assays_df) == 0


def test_merge_new_labels_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = collect_sorted_rows(
        label_table.merge_new_labels(spark, awkward_dir, str(tmp_path))
    )
    second_run = collect_sorted_rows(
        label_table.merge_new_labels(spark, awkward_dir, str(tmp_path))
    )
    assert [row[:3] for row in second_run] == [row[:3] for row in first_run]
    assert {row[3] for row in first_run} == {"inserted", "updated", "confirmed", "kept"}
    assert {row[3] for row in second_run} == {"confirmed", "kept"}


def test_approx_distinct_molecules(spark, data_dir):
    query = """
        SELECT protein_name, experimental_batch, count(*), list(DISTINCT molecule_smiles)
        FROM assay_results WHERE molecule_smiles IS NOT NULL AND protein_name IS NOT NULL
        GROUP BY ALL
    """
    exact = sorted(collect_sorted_rows(run_sql(data_dir, query)))
    estimated = sorted(
        collect_sorted_rows(audits.approx_distinct_molecules(spark, data_dir))
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    seen_by_protein = {}
    for (protein, *_, molecules), (*_, batch_count, cumulative_count) in zip(
        exact, estimated
    ):
        seen_by_protein.setdefault(protein, set()).update(molecules)
        assert batch_count == pytest.approx(len(molecules), rel=0.03)
        assert cumulative_count == pytest.approx(
            len(seen_by_protein[protein]), rel=0.03
        )
