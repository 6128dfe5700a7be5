"""Small test tables that cover many edge cases.

All data is synthetic; strings, files and payloads are intentionally malformed.
"""

import json
import random
from datetime import UTC, datetime, timedelta

NAN = float("nan")

MOLECULES = [
    None,
    "",
    "NA",
    " ",
    "—",
    "CCO",
    "OCC",
    " CCO ",
    "C#CC[C@@H](CC(=O)N[Dy])c1ccc(Br)cc1Cl",
    "[Dy]NC(=O)C/C=C\\C%10CC%10.[Dy]",
    'CC(=O)[O-].[Na+],"lot 2"',
    "O=С(N[Dy])C",
    "C[Dy)C[C@H](N",
    "[UNK][PAD]C\U0001f9ea[é]",
    "#C\\",
    "N" + "CCO" * 60,
]
PROTEINS = ["BRD4", "HSA", "sEH"] * 4 + [None, "", "NA", "seh", " HSA", "ＨＳＡ"]
LABELS = [0, 0, 0, 1, 1, None, 2, -1]
BLOCKS = [None, "", "NCC", "NCC ", "Nc1ccccc1", "OC(=O)CN"]
SCORES = [None, NAN, -0.1, 1.5, 0.0, 0.0, 0.5, 0.5, 1.0, 0.25, 0.75, 1e-300]
PROBABILITIES = [NAN, 0.0, 1.0, 0.5, 0.5, 0.25, 0.125, 0.9, 0.7]
VOCABULARY = [
    "C",
    "O ",
    "\tN",
    "",
    "[Dy]\r",
    "Cl",
    "(",
    ")",
    "\u00a0c\u2003",
    "1",
    " Cl",
    "[Te]",
]

HEADER = "molecule_smiles,protein_name,binds"
CSV_FILES = {
    "uploads/plain.csv": f"{HEADER}\nCCO,HSA,1\nCCO,HSA,1\nCCN,sEH,0\n",
    "uploads/crlf.csv": f"\r\n{HEADER}\r\nCCO,HSA,1.0\r\n\r\n CC\\ ,BRD4,-1",
    "uploads/deep/été (1).csv": 'binds,note,protein_name,molecule_smiles,binds\n0,"a,b",HSA,C,x',
    "uploads/quotes.csv": f'{HEADER}\n"C,""x"""y"z,"NA",""\nC"C,"HSA"A,"1"\n"open,HSA,1\n"a""',
    "uploads/short.csv": f"{HEADER}\nCCO\n,,\n \nNone,n/a,NaN\nC\rC,HSA,007",
    "uploads/header_only.csv": HEADER,
    "uploads/empty.csv": "",
    "uploads/blank.csv": "\n\r\n",
    "uploads/unreadable.csv": None,
    "uploads/misnamed.csv": "molecule_smiles,protein,binds\nC,HSA,1,extra",
    "uploads/spaced.csv": "molecule_smiles, protein_name,binds\nC,HSA,1",
    "uploads/long.csv": f"{HEADER}\nC,HSA,yes\nC,HSA,1,",
    "uploads/word.csv": f"{HEADER}\nC,HSA,0\nC,HSA,yes",
    "uploads/huge.csv": f"{HEADER}\nC,HSA,1234567890",
    "uploads/last_cr.csv": f"{HEADER}\nC,HSA,1\r",
    "uploads/upper.CSV": f"{HEADER}\nC,HSA,1",
    "uploads/table.tsv": "a\tb",
    "Uploads/case.csv": f"{HEADER}\nC,HSA,1",
    "staging/uploads/other.csv": f"{HEADER}\nC,HSA,1",
}
PARQUET_FILES = {
    "uploads/rows.parquet": [("NA", "", 1), (None, "HSA", None), ("CCO", "new", 9)],
    "uploads/no_rows.parquet": [],
    "uploads/broken.parquet": None,
}
BAD_PAYLOADS = [
    None,
    "",
    "ping",
    "null",
    '{"bucket": "lab-inbox"}',
    '{"bucket": "lab-inbox", "name": 7}',
    '{"bucket": "lab-inbox", "name": null}',
    '{"bucket": ["lab-inbox"], "name": "uploads/quiet.csv"}',
    '{"Bucket": "lab-inbox", "name": "uploads/quiet.csv"}',
    '{"bucket": "lab-inbox", "meta": {"name": "uploads/quiet.csv"}}',
    '{"bucket": "lab-inbox", "name": "uploads/quiet.csv", "size":',
    '{"bucket": "lab-inbox", "name": "uploads/quiet.csv"',
    '{"bucket": "lab-inbox", "name": "uploads/quiet.csv"} and more',
    '[{"bucket": "lab-inbox", "name": "uploads/quiet.csv"}]',
    "{'bucket': 'lab-inbox', 'name': 'uploads/quiet.csv'}",
]


def moment(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours, microseconds=-1)


def upload_files() -> list[tuple]:
    files = [(name, "lab-inbox", text, None) for name, text in CSV_FILES.items()]
    files += [(name, "lab-inbox", None, rows) for name, rows in PARQUET_FILES.items()]
    files += [
        ("uploads/plain.csv", "partner-inbox", f"{HEADER}\nCCC,HSA,0", None),
        ("uploads/crlf.csv", "lab-archive", f"{HEADER}\nCCCC,HSA,0", None),
        ("uploads/old.csv", "lab-archive", f"{HEADER}\nCCCC,HSA,0", None),
        ("uploads/quiet.csv", "lab-inbox", f"{HEADER}\nCCCCC,HSA,0", None),
    ]
    return [(name, bucket, moment(0), text, rows) for name, bucket, text, rows in files]


def upload_events(rng: random.Random) -> list[tuple]:
    locations = [
        (bucket, name) for name, bucket, *_ in upload_files() if "quiet" not in name
    ]
    locations += [
        ("lab-inbox", "uploads/gone.csv"),
        ("lab-inbox", "uploads/../uploads/quiet.csv"),
    ]
    payloads = [
        json.dumps({"meta": {"name": "x"}, "name": n, "bucket": b})
        for b, n in locations
    ]
    payloads = payloads + payloads[:6] + BAD_PAYLOADS
    events = [
        (event_id, moment(rng.randrange(3)), text)
        for event_id, text in enumerate(payloads)
    ]
    return events + events[::4]


def _make_library_rows(rng: random.Random, first_id: int, blocks: list) -> list[tuple]:
    molecules = [(*rng.choices(blocks, k=3), rng.choice(MOLECULES)) for _ in range(40)]
    return [
        (first_id + n, *rng.choice(molecules), rng.choice(PROTEINS)) for n in range(160)
    ]


def _make_assay_rows(rng: random.Random) -> list[tuple]:
    def make_measurements(n: int) -> list[tuple]:
        return [
            (rng.choice(MOLECULES), rng.choice(PROTEINS), rng.choice(LABELS))
            for _ in range(n)
        ]

    base_rows = make_measurements(20)
    loads = [
        (1, base_rows),
        (1, base_rows[::-1]),
        (1, base_rows + base_rows[:1]),
        (2, base_rows),
        (2, [("C", None, 1)]),
        (2, [(None, "C", 1)]),
        (2, [("", "C", 1)]),
        (3, [("CCO", "HSA", 0)] * 70),
        (5, [(None, None, None)]),
        (7, [*make_measurements(80), ("CCCl", "lonely", 1)]),
    ]
    return [
        (*row, batch, moment(12 * n))
        for n, (batch, rows) in enumerate(loads)
        for row in rows
    ]


def _make_pair_score_rows(rng: random.Random) -> list[tuple]:
    def random_score() -> float | None:
        return rng.choice(SCORES) if rng.random() < 0.5 else rng.random()

    rows = [
        (*map(rng.choice, (MOLECULES, PROTEINS, LABELS)), random_score())
        for _ in range(300)
    ]
    rows += [("CCO", "only binders", 1, 0.4), ("CCO", "no binders", 0, 0.6)]
    return [
        (row_id, *row, moment(12 * rng.randrange(5))) for row_id, row in enumerate(rows)
    ]


def _make_label_score_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.randrange(4),
            rng.choices([0, 0, 1, 2], k=3),
            rng.choices(PROBABILITIES, k=3),
        )
        for _ in range(80)
    ]
    rows += [(7, [2, 2, 2], [0.5] * 3), (8, [0, 1, 0], [NAN] * 3)]
    rows += [(9, [0, None, 0], [0.5, 0.5, None])]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _make_token_score_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id in range(12):
        ids = rng.choices([0, 1, 2, 3, 3, 4, 6, 14, 43], k=10) + [0] * 118
        targets = [
            token if i < 12 and rng.random() < 0.4 else -1
            for i, token in enumerate(ids)
        ]
        probs = [
            None if target < 0 else rng.choices(PROBABILITIES[1:], k=44)
            for target in targets
        ]
        rows.append((row_id % 3, ids, targets, probs))
    uniform = [0.5] * 44
    malformed = [
        [NAN, *uniform[1:]],
        [None, *uniform[1:]],
        uniform[1:],
        None,
        uniform,
        uniform,
    ]
    rows.append(
        (
            5,
            [3, 3, 3, 3, 99, -5] + [0] * 122,
            [3, 3, 3, 3, 99, 7] + [-1] * 122,
            malformed,
        )
    )
    rows.append((6, [0] * 128, [-1] * 128, [None] * 128))
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _make_epoch_output_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(150):
        phase, n_outputs = rng.choice([("clf", 1), ("fps", 5)])
        outputs = rng.choices([0, 1], k=n_outputs), rng.choices(
            PROBABILITIES, k=n_outputs
        )
        rows.append(
            (rng.randrange(2), phase, rng.randrange(6), rng.randrange(2), *outputs)
        )
    # Early stopping cases: a tie with the best epoch, an improvement after stopping, and
    # stopping at the last epoch.
    runs = {5: [0.5, 0.75, 0.75, 0.5, 0.25, 1.0], 6: [0.75, 0.5, NAN, 0.5, 0.5]}
    for run_id, probs in runs.items():
        rows += [
            (run_id, "clf", 2 + epoch, 0, [1], [prob])
            for epoch, prob in enumerate(probs)
        ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows by table name for every table except the model weights."""
    rng = random.Random(7)
    reads = [None, 0, 0, 1, 5, -3, 2**40]
    return {
        "library_train": [
            (*row, rng.choice(LABELS)) for row in _make_library_rows(rng, 0, BLOCKS)
        ],
        "library_test": _make_library_rows(rng, 100, [*BLOCKS[:4], "NCCF", "NCCBr"]),
        "extra_reads": [
            (rng.choice(MOLECULES), rng.choice(reads), 0, "x") for _ in range(60)
        ],
        "upload_files": upload_files(),
        "upload_events": upload_events(rng),
        "assay_results": _make_assay_rows(rng),
        "pair_scores": _make_pair_score_rows(rng),
        "label_scores": _make_label_score_rows(rng),
        "token_scores": _make_token_score_rows(rng),
        "epoch_outputs": _make_epoch_output_rows(rng),
        "vocab_lines": list(enumerate(VOCABULARY, start=1))[::-1],
    }
