"""Folders for tables that a corpus job writes and reads again."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from overround.session import checkpoint_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path for a new folder in the storage that driver and executors share."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
