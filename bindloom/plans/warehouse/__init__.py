"""Exporting, cleaning, splitting and auditing the assay table."""
