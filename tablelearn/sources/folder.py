"""Locating the tables of one data folder (one Parquet table per name)."""

from __future__ import annotations


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
