"""Readers for topic logs, watched folders, the schema registry and generated events."""

from __future__ import annotations

import os


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
