"""Readers for the stored call tables and the raw CSV export lines."""

from emberlens.sources.tables import read_table

__all__ = ["read_table"]
