"""Readers and writers for the datasets the analyses use."""

from quarry.sources.tables import read_table

__all__ = ["read_table"]
