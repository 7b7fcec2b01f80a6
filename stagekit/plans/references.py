"""Discovery of undeclared references between the extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.plans.extracts import EXTRACT_COLUMNS, EXTRACT_SCHEMAS, Extracts
from stagekit.sources.tables import EXTRACTS

_KEY_TYPES = (T.IntegerType, T.LongType, T.StringType)


def key_columns(tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """Table and name of every column of whole numbers or text."""
    return [(name, f.name) for name, df in tables.items() for f in df.schema.fields if isinstance(f.dataType, _KEY_TYPES)]


def column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-null whole number and text of the tables: the ``column`` it stands in and its fingerprint.

    A column is given by its position among the :func:`key_columns`, since every value that a task counts carries it.

    Values are compared as text. Two 64-bit hashes stand for a value, so that long texts are not
    shuffled; different values agree only with a probability of about n^2 / 2^129.
    """
    parts, columns = [], key_columns(tables)
    for name, df in tables.items():
        keys = [(k, column) for k, (table, column) in enumerate(columns) if table == name]
        if keys:
            values = F.array(*[F.struct(F.lit(k).alias("column"), F.col(column).cast("string").alias("text")) for k, column in keys])
            parts.append(df.select(F.inline(values)).where("text is not null"))
    fingerprint = (F.xxhash64("text").alias("h1"), F.xxhash64(F.lit("second"), "text").alias("h2"))
    return reduce(DataFrame.unionAll, parts).select("column", *fingerprint)


def find_references(tables: dict[str, DataFrame], min_matched: int = 90, max_repeated: int = 20) -> DataFrame:
    """The pairs of columns of which one takes nearly all its values from the other.

    A child column refers to a parent column if at least ``min_matched`` percent of its non-null
    rows hold a value of the parent, and at most ``max_repeated`` percent of the parent's distinct
    values stand in several rows. All columns of all tables are compared in one pass: values are
    counted per column, then the columns that share a value are paired. What is paired per value are
    columns, never rows, so a value that fills a table costs no more than any other.
    """
    counted = column_values(tables).groupBy("h1", "h2", "column").agg(F.count("*").alias("n"))
    shared = counted.groupBy("h1", "h2").agg(F.collect_list(F.struct("column", "n")).alias("found"))
    pairs = shared.select("found", F.explode("found").alias("child")).select("child", F.explode("found").alias("parent"))
    matched = pairs.groupBy(F.col("child.column").alias("child"), F.col("parent.column").alias("parent")).agg(
        F.sum("child.n").alias("matched_rows"), F.count("*").alias("values"), F.count_if(F.col("parent.n") > 1).alias("repeated")
    )
    # A column paired with itself matches all its rows and values, which gives its totals.
    itself = F.col("child") == F.col("parent")
    totals = matched.withColumns({
        "child_rows": F.max(F.when(itself, F.col("matched_rows"))).over(Window.partitionBy("child")),
        "parent_values": F.max(F.when(itself, F.col("values"))).over(Window.partitionBy("parent")),
        "parent_repeated": F.max(F.when(itself, F.col("repeated"))).over(Window.partitionBy("parent")),
    })
    found = totals.where(
        ~itself & (F.col("matched_rows") * 100 >= F.col("child_rows") * min_matched) & (F.col("parent_repeated") * 100 <= F.col("parent_values") * max_repeated)
    )
    names = [F.array(*[F.lit(column[k]) for column in key_columns(tables)]) for k in (0, 1)]
    return found.select(
        names[0][F.col("child")].alias("child_table"), names[1][F.col("child")].alias("child_column"),
        names[0][F.col("parent")].alias("parent_table"), names[1][F.col("parent")].alias("parent_column"),
        "child_rows", "matched_rows", "parent_repeated",
    )


def reference_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of extract columns of which one takes at least 90% of its values from the other."""
    x = Extracts(spark, root)
    return find_references({name: x[name] for name in EXTRACTS})


_KEY_COLUMNS = [
    (table, column)
    for table, columns in EXTRACT_COLUMNS.items()
    for column in columns
    if table not in EXTRACT_SCHEMAS or any(f"{column} {t}" in EXTRACT_SCHEMAS[table].split(", ") for t in ("int", "bigint", "string"))
]
_COLUMN_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS t, '{c}' AS c, CAST({c} AS VARCHAR) AS v, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}" for t, c in _KEY_COLUMNS
)
REFERENCE_DISCOVERY_SQL = f"""
WITH found AS MATERIALIZED ({_COLUMN_VALUES_SQL}),
totals AS (SELECT t, c, sum(n) AS rows, count(*) AS vals, count(*) FILTER (WHERE n > 1) AS repeated FROM found GROUP BY t, c),
matched AS (
  SELECT a.t AS child_table, a.c AS child_column, b.t AS parent_table, b.c AS parent_column, sum(a.n) AS matched_rows
  FROM found a JOIN found b ON a.v = b.v AND (a.t <> b.t OR a.c <> b.c) GROUP BY ALL)
SELECT m.child_table, m.child_column, m.parent_table, m.parent_column, CAST(k.rows AS BIGINT) AS child_rows,
       CAST(m.matched_rows AS BIGINT) AS matched_rows, p.repeated AS parent_repeated
FROM matched m JOIN totals k ON k.t = m.child_table AND k.c = m.child_column JOIN totals p ON p.t = m.parent_table AND p.c = m.parent_column
WHERE m.matched_rows >= 0.9 * k.rows AND p.repeated <= 0.2 * p.vals
"""
