"""Losses and metrics over the outputs logged by training runs."""
