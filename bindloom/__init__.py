"""Spark jobs for molecule and protein binding data: ingest, prepare, encode, train, evaluate."""

__version__ = "0.1.0"
