"""Readers and writers: datasets, stored tables, uploads, vocabularies and model tensors."""
