"""Reshaping, splitting and profiling the screened library and its building blocks."""
