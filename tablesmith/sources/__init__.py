"""Readers for the sources a load starts from."""

from tablesmith.sources.files import read_csv_text, read_table, source_path

__all__ = ["read_csv_text", "read_table", "source_path"]
