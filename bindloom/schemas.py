"""Input table schemas and encoding constants."""

# The screened proteins, in label vector order.
TARGETS = ("BRD4", "HSA", "sEH")
# Sentinel value in a label vector for a protein without a valid measurement.
UNKNOWN_LABEL = 2

BLOCK_COLUMNS = (
    "buildingblock1_smiles",
    "buildingblock2_smiles",
    "buildingblock3_smiles",
)

SEQUENCE_LENGTH = 128
VOCABULARY_SIZE = 44
FINGERPRINT_BITS = 2048

# Column names and types of a measurement record.
ASSAY_COLUMNS = {"molecule_smiles": "string", "protein_name": "string", "binds": "int"}

_LIBRARY_SCHEMA = (
    "id bigint, buildingblock1_smiles string, buildingblock2_smiles string, "
    "buildingblock3_smiles string, molecule_smiles string, protein_name string"
)
_VALIDATION_OUTPUTS_SCHEMA = (
    "sample_id bigint, run_id bigint, phase string, epoch_no int, batch_id bigint, "
    "targets array<tinyint>, probs array<float>"
)

TABLE_SCHEMAS = {
    "library_train": f"{_LIBRARY_SCHEMA}, binds tinyint",
    "library_test": _LIBRARY_SCHEMA,
    "extra_reads": "new_structure string, read_count bigint, control_count int, screen_name string",
    "upload_files": (
        "file_name string, bucket_name string, uploaded_at timestamp, file_text string, "
        "file_rows array<struct<molecule_smiles: string, protein_name: string, binds: int>>"
    ),
    "upload_events": "event_id bigint, event_time timestamp, payload string",
    "assay_results": (
        "molecule_smiles string, protein_name string, binds int, "
        "experimental_batch int, time_ingested timestamp"
    ),
    "pair_scores": (
        "score_id bigint, molecule_smiles string, protein_name string, binds int, "
        "prob double, scored_at timestamp"
    ),
    "label_scores": "sample_id bigint, batch_id bigint, binds array<tinyint>, probs array<float>",
    "token_scores": (
        "sample_id bigint, batch_id bigint, token_ids array<int>, targets array<int>, "
        "probs array<array<float>>"
    ),
    "epoch_outputs": _VALIDATION_OUTPUTS_SCHEMA,
    "long_run_outputs": _VALIDATION_OUTPUTS_SCHEMA,
    "vocab_lines": "line_no bigint, line_text string",
    "model_weights": "tensor_name string, shape array<int>, weights array<float>",
}
