"""Column-level DataFrame operators: projection, in-place rewrites and bounded previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns, in the listed order."""
    return df.select(*columns)


def replace_columns(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Rewrite named columns in place, keeping their position and every other column."""
    return df.withColumns(dict(expressions))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order_by`` the first ``n`` in that order (a top-k, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
