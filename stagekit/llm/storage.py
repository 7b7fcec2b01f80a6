"""Intermediate tables in the shared working folder, and row identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagekit.session import new_work_folder


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and return it read back.

    This cuts the lineage at a table that every executor can read again, so an expensive pass
    over texts is neither repeated by later steps nor lost with an executor.
    """
    folder = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_identity(text: str = "text") -> Column:
    """A hash that tells apart rows which share an id, or have none, by their text."""
    return F.xxhash64(F.col(text))
