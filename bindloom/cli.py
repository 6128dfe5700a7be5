"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import bindloom
from bindloom.models.fingerprint_model import FingerprintModel
from bindloom.models.network import Network
from bindloom.plans.catalog import discover_plans
from bindloom.plans.encoding.samples import write_encoded_library, write_samples
from bindloom.plans.evaluation.report import evaluate_dataset
from bindloom.plans.ingestion.loader import UploadLoader
from bindloom.plans.library.training_table import Sources
from bindloom.plans.modelling.panel import train_panel
from bindloom.plans.modelling.rare_proteins import extend_model
from bindloom.plans.modelling.retraining import retrain
from bindloom.plans.modelling.workflow import TrainingWorkflow
from bindloom.plans.warehouse.prepare import (
    export_table,
    preprocess_dataset,
    split_dataset,
)
from bindloom.schemas import ASSAY_COLUMNS
from bindloom.session import get_session
from bindloom.settings import Settings
from bindloom.sources.datasets import read_dataset, write_dataset
from bindloom.sources.object_store import ObjectStore
from bindloom.sources.storage import Location
from bindloom.sources.vocabulary import Vocabulary
from bindloom.streaming.job import read_table_stream
from bindloom.streaming.uploads import build_event_ingest_job, build_polling_ingest_job


class Commands:
    """Each public method is a subcommand. Parameters with a default become options."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark, self._settings = spark, settings

    def ingest(
        self, store: str, table: str, events: str | None = None, name: str | None = None
    ) -> None:
        """Load and archive all pending uploads, or only those listed in an events dataset."""
        loader = self._loader(store, table, name)
        result = (
            loader.ingest_announced(self._events(events)) if events else loader.sweep()
        )
        result.rejected().show(truncate=False)

    def watch(
        self,
        store: str,
        table: str,
        progress: str,
        every: str | None = None,
        name: str | None = None,
        events: str | None = None,
    ) -> None:
        """Stream from uploads or an events folder, once or at an interval such as '5 minutes'."""
        loader = self._loader(store, table, name)
        if events:
            event_stream = read_table_stream(self._spark, events, "upload_events")
            job = build_event_ingest_job(event_stream, loader, progress)
        else:
            job = build_polling_ingest_job(loader, progress)
        if every:
            job.start(every).awaitTermination()
        else:
            job.catch_up()

    def export(self, table: str, target: str) -> None:
        """Export a catalog table to a .parquet or .csv folder."""
        export_table(self._spark, table, target)

    def preprocess(self, source: str, folder: str) -> None:
        """Keep only the rows that have a molecule, a protein and a label."""
        preprocess_dataset(self._spark, source, folder)

    def split(self, source: str, folder: str) -> None:
        """Write train, val and test datasets of exact size."""
        split_dataset(self._spark, source, folder, self._settings.split)

    def library(
        self, train: str, test: str, extra: str, folder: str, files: int = 0
    ) -> None:
        """Build the training table, its vocabulary and its encoding from the raw sources."""
        write_encoded_library(
            Sources.from_files(self._spark, train, test, extra), folder, files
        )

    def encode(self, source: str, folder: str, vocabulary: str | None = None) -> None:
        """Write train and val samples with token ids and fingerprints."""
        assays = read_dataset(self._spark, source, ASSAY_COLUMNS)
        split = self._settings.split
        length = self._settings.network.sequence_length
        vocab = self._vocabulary(vocabulary)
        write_samples(assays, folder, vocab, split.val_share, split.seed, length)

    def train(
        self,
        table: str,
        work: str,
        publish: str,
        test: str | None = None,
        target: str = "binds",
        vocabulary: str | None = None,
        batch_size: int = 1024,
    ) -> None:
        """Train, test and publish a model, using the token network if a vocabulary is given."""
        vocab = self._vocabulary(vocabulary)
        paths = table, work, publish, test
        TrainingWorkflow(*paths, target, self._settings, vocab, batch_size).run(
            self._spark
        ).show()

    def panel(self, source: str, folder: str) -> None:
        """Train one model for all proteins in a dataset and validate it per protein."""
        train_panel(
            read_dataset(self._spark, source, ASSAY_COLUMNS), folder, self._settings
        )

    def extend(self, model: str, source: str, folder: str) -> None:
        """Extend a saved model to rare and new proteins by transfer from well-measured ones."""
        assays = read_dataset(self._spark, source, ASSAY_COLUMNS)
        extend_model(
            FingerprintModel.load(self._spark, model), assays, folder, self._settings
        )

    def retrain(
        self,
        store: str,
        events: str,
        table: str,
        test: str,
        registry: str,
        target: str = "binds",
        batch_size: int = 1024,
    ) -> None:
        """Load the events' uploads into a catalog table, then train, test and register a model."""
        sources = self._store(store), self._events(events)
        retrain(*sources, table, test, registry, target, batch_size, self._settings)

    def score(
        self,
        model: str,
        source: str,
        target: str,
        vocabulary: str | None = None,
        batch_size: int = 1024,
    ) -> None:
        """Add a prob column using a saved model. The token network requires its vocabulary."""
        if vocabulary:
            scorer = Network.load(
                self._spark, model, self._vocabulary(vocabulary), batch_size
            )
        else:
            scorer = FingerprintModel.load(self._spark, model, batch_size)
        pairs = read_dataset(self._spark, source, {"molecule_smiles": "string"})
        write_dataset(scorer.score_pairs(pairs), target)

    def evaluate(self, source: str, folder: str, target: str = "binds") -> None:
        """Write the metrics, ROC curve and confusion matrix for scored pairs."""
        metrics = evaluate_dataset(self._spark, source, folder, target)
        metrics.orderBy("metric").show(200, truncate=False)

    def plans(self) -> None:
        """List the plans available to 'run'."""
        for name, plan in discover_plans().items():
            print(f"{name:28} {_get_docstring_summary(plan)}")

    def run(self, plan: str, data_dir: str, out_dir: str | None = None) -> None:
        """Run a plan on a data folder and show the result, or write all outputs to a folder."""
        plan_func = discover_plans().get(plan)
        if plan_func is None:
            raise SystemExit(f"unknown plan {plan!r}; 'bindloom plans' lists them")
        writes_files = "out_dir" in inspect.signature(plan_func).parameters
        result = plan_func(
            self._spark, data_dir, **({"out_dir": out_dir} if writes_files else {})
        )
        if out_dir:
            write_dataset(result, f"{out_dir}/result.parquet")
        else:
            result.show(truncate=40)

    def _store(self, path: str) -> ObjectStore:
        return ObjectStore.at(Location(self._spark, path).qualified())

    def _events(self, path: str) -> DataFrame:
        return read_dataset(self._spark, path, {"payload": "string"})

    def _loader(self, store: str, table: str, name: str | None) -> UploadLoader:
        """Build a loader. ``table`` is a path if it contains a slash, otherwise a catalog name."""
        args = self._spark, self._store(store), table, self._settings.ingest
        return (
            UploadLoader(*args, name) if "/" in table else UploadLoader.for_table(*args)
        )

    def _vocabulary(self, path: str | None) -> Vocabulary | None:
        return Vocabulary.from_file(self._spark, path) if path else None


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bindloom", description=bindloom.__doc__)
    parser.add_argument("--settings", help="a TOML file like settings.example.toml")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(method),
            description=_get_docstring_summary(method),
        )
        _, *parameters = inspect.signature(method).parameters.values()
        for parameter in parameters:
            arg_type = int if parameter.annotation is int else str
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=arg_type)
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(option, type=arg_type, default=parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the subcommand."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(bindloom.__name__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    path = options.pop("settings")
    settings = Settings.from_toml(
        Location(spark, path).read_bytes().decode() if path else ""
    )
    getattr(Commands(spark, settings), options.pop("command"))(**options)
