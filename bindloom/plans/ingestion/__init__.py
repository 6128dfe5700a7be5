"""Ingestion of uploaded files into the assay table."""
