"""Job settings and TOML configuration parsing."""

import math
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace

from bindloom.functions.losses import FOCAL_ALPHA, FOCAL_GAMMA
from bindloom.schemas import ASSAY_COLUMNS, SEQUENCE_LENGTH, VOCABULARY_SIZE

# Capped because each recipient protein stores a sum for every pair of donors.
_MAX_DONORS = 16


@dataclass(frozen=True)
class IngestSettings:
    """Upload ingestion settings: source prefix, columns to load and archive location.

    Loads into externally created tables are logged under ``log_dir``, which defaults to the
    store's ``_loads`` folder. All jobs that load the same table must use the same ``log_dir``.
    """

    columns: Mapping[str, str] = field(default_factory=ASSAY_COLUMNS.copy)
    experimental_batch: int = 1
    upload_prefix: str = "uploads/"
    archive_bucket: str = "lab-archive"
    log_dir: str = ""

    def __post_init__(self) -> None:
        if not self.columns or not set(self.columns.values()) <= {
            "string",
            "int",
            "double",
        }:
            raise ValueError(
                f"upload columns must be string, int or double: {self.columns}"
            )


@dataclass(frozen=True)
class SplitSettings:
    """Validation and test split sizes, as fractions of all rows.

    ``round_up`` sets the rounding direction for fractional row counts. ``strict`` rejects
    single-row strata and splits with fewer rows than there are strata.
    """

    val_share: float = 0.1
    test_share: float = 0.0
    stratify_by: str | None = None
    seed: int = 42
    round_up: bool = True
    strict: bool = False

    def __post_init__(self) -> None:
        if (
            min(self.val_share, self.test_share) < 0
            or self.val_share + self.test_share >= 1
        ):
            raise ValueError(
                "shares must not be negative and must leave rows for training"
            )


@dataclass(frozen=True)
class NetworkSettings:
    """Token network dimensions, and its dropout and masking rates for training."""

    vocabulary_size: int = VOCABULARY_SIZE
    sequence_length: int = SEQUENCE_LENGTH
    width: int = 32
    heads: int = 8
    layers: int = 2
    dropout: float = 0.1
    masking_rate: float = 0.15

    def __post_init__(self) -> None:
        if self.width % self.heads or self.width % 2:
            raise ValueError(
                "the width must be even and a multiple of the number of heads"
            )


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for a training run over epochs ``first_epoch`` to ``epochs - 1``.

    Training stops early after ``patience`` consecutive epochs without a lower validation loss. The
    learning rate is multiplied by ``plateau_factor`` after more than ``plateau_patience`` such
    epochs. Each epoch runs ``steps_per_epoch`` Adam steps, each on its own subset of the examples;
    0 derives the step count from the data size. The token network processes each subset in
    micro-batches of ``batch_size``.

    For the linear model, an L2 penalty of ``weight_decay`` / 2 times a protein's squared weights is
    added to the summed loss of its rows, so rare proteins are regularised most. A protein with more
    than ``examples_per_task`` examples is split across tasks, which does not affect the results.
    """

    seed: int = 42
    epochs: int = 10
    first_epoch: int = 0
    patience: int = 3
    steps_per_epoch: int = 0
    batch_size: int = 32
    learning_rate: float = 0.01
    plateau_factor: float = 0.5
    plateau_patience: int = 5
    focal_alpha: float = FOCAL_ALPHA
    focal_gamma: float = FOCAL_GAMMA
    adam_epsilon: float = 1e-7
    weight_decay: float = 0.1
    examples_per_task: int = 2**19

    def __post_init__(self) -> None:
        if not 0 <= self.first_epoch < self.epochs:
            raise ValueError("first_epoch must lie from 0 to epochs - 1")
        if min(self.patience, self.batch_size, self.examples_per_task) < 1:
            raise ValueError(
                "patience, batch_size and examples_per_task must be at least 1"
            )
        if min(self.focal_alpha, self.adam_epsilon) <= 0:
            raise ValueError("focal_alpha and adam_epsilon must be positive")
        if min(self.steps_per_epoch, self.focal_gamma, self.weight_decay) < 0:
            raise ValueError(
                "steps_per_epoch, focal_gamma and weight_decay must not be negative"
            )

    def updates_per_epoch(self, n_rows: int) -> int:
        """Return ``steps_per_epoch`` if set, else about the fourth root of ``n_rows`` (at least 2).

        More data gives both more updates and less noisy gradients: 11 updates for ten thousand
        rows and 1,001 for a trillion, where each is still enough work for a large cluster.
        """
        return self.steps_per_epoch or 1 + math.ceil(max(n_rows, 1) ** 0.25)


@dataclass(frozen=True)
class TransferSettings:
    """Transfer learning settings for rare proteins.

    The source proteins are the named ``donors``, or else the ``n_donors`` best-measured proteins.
    To be selected, a donor needs about ``donor_evidence`` rows of its minority class.
    ``amount_variance`` is the prior variance of a donor's contribution to a recipient's log odds.
    Smaller values require more evidence for a transfer.
    """

    donors: Sequence[str] = field(default_factory=list)
    n_donors: int = 8
    donor_evidence: float = 50.0
    amount_variance: float = 1.0

    def __post_init__(self) -> None:
        if self.n_donors < 1 or max(self.n_donors, len(self.donors)) > _MAX_DONORS:
            raise ValueError(f"there must be 1 to {_MAX_DONORS} donors")
        if min(self.donor_evidence, self.amount_variance) <= 0:
            raise ValueError("donor_evidence and amount_variance must be positive")


@dataclass(frozen=True)
class StreamSettings:
    """Streaming state store settings. Neither state option can change after the first run.

    ``state_partitions`` defaults to the session's shuffle partition count. In-memory state must
    fit in executor memory, so it only suits aggregations with few keys.
    """

    state_partitions: int | None = None
    state_on_disk: bool = True
    max_batch_bytes: int = 2**38


@dataclass(frozen=True)
class Settings:
    """Top-level settings. Each field maps to one table in the TOML file."""

    ingest: IngestSettings = field(default_factory=IngestSettings)
    split: SplitSettings = SplitSettings(stratify_by="protein_name")
    network: NetworkSettings = NetworkSettings()
    training: TrainingSettings = TrainingSettings()
    borrowing: TransferSettings = field(default_factory=TransferSettings)

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        """Parse TOML ``text`` as overrides of the defaults, rejecting unknown keys."""
        defaults, tables = cls(), tomllib.loads(text)
        _reject_unknown_settings(defaults, tables)
        for name, values in tables.items():
            _reject_unknown_settings(getattr(defaults, name), values)
        return cls(
            **{
                name: replace(getattr(defaults, name), **tables[name])
                for name in tables
            }
        )


def _reject_unknown_settings(settings: object, overrides: Mapping[str, object]) -> None:
    unknown_keys = overrides.keys() - {f.name for f in fields(settings)}
    if unknown_keys:
        raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
