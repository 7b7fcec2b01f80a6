"""Sources mixed to target weights by hash thresholds, without sorting documents.

Built from DataFrame functions only. Every document has a fixed place between 0 and 1, a hash of
it. A source whose target exceeds its size is taken whole as often as that fits; for the rest of its
target, documents below a threshold are taken once more. The threshold comes from sums of words by
source and bucket of places: the bucket in which the budget runs out is known after one pass, and
only that bucket is summed up again in finer buckets, three times in all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagekit.llm.storage import materialize, text_identity

#: Buckets of one refinement are told apart by this many bits; three refinements use 36 of 60.
BUCKET_BITS, LEVELS, PLACE_BITS = 12, 3, 60
#: Copies of each source's threshold, so that a large source's documents meet it in many tasks.
SALTS = 64


def word_count(text: str = "text") -> Column:
    """Runs without ASCII white space in a text; 0 if it is missing."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def place(doc_id: str = "doc_id", text: str = "text") -> Column:
    """The document's place: the same in every run, whatever else the corpus holds."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("place"), F.col(doc_id), text_identity(text)), 64 - PLACE_BITS)


def cycled_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources the ``weights`` in turn, in code point order, a NULL source last."""
    sources = sizes.select("source").distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    return sources.select("source", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (rank % len(weights) + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """Share all words among the sources by weight, none above ``most`` times its size.

    What a capped source leaves over is shared again by weight among the others. Ordered by size
    per weight, the capped sources come first, so running sums find them all at once. Returns
    ``source``, ``source_size`` and ``target``.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = weights.select(F.col("source").alias("named"), "weight")
    rows = totals.join(known, totals["source"].eqNullSafe(known["named"])).select("source", "source_size", "weight", (F.col("source_size") * F.lit(most)).alias("cap"))
    all_rows, before = Window.partitionBy(), Window.orderBy(F.col("cap") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / sharing)
    rows = rows.withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("capped"), F.col("level"))).over(all_rows)
    return rows.select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(level * F.col("weight")).alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source how often it is taken ``whole``, and the place ``below`` which documents are taken once more.

    ``sizes`` holds ``source``, ``size`` and ``place``.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    budgets = targets.withColumn("whole", whole).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    # ``key`` stands for the source where it may be NULL: joins and windows then need no special case.
    key = F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"))
    budgets = budgets.withColumn("key", key)
    rows = sizes.select(key.alias("key"), "size", "place")
    edge = budgets.select("key", "budget")
    for level in range(1, LEVELS + 1):
        shift = PLACE_BITS - BUCKET_BITS * level
        bucket = F.shiftright("place", shift)
        inside = rows if level == 1 else rows.withColumn("outer", F.shiftright("place", shift + BUCKET_BITS)).join(edge.select("key", F.col("bucket").alias("outer")), ["key", "outer"])
        sums = inside.groupBy("key", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        running = sums.withColumn("upto", F.sum("words").over(Window.partitionBy("key").orderBy("bucket")))
        left = edge.select("key", "budget")
        found = running.join(left, "key").where((F.col("upto") > F.col("budget")) & (F.col("upto") - F.col("words") <= F.col("budget")) & (F.col("words") > 0))
        edge = found.select("key", "bucket", "words", (F.col("budget") - F.col("upto") + F.col("words")).alias("budget"))
    # The last bucket holds about one document; it is taken if that brings the source nearer to its target.
    last = F.col("bucket") + (F.col("budget") * 2 >= F.col("words")).cast("bigint")
    below = edge.select("key", F.shiftleft(last, PLACE_BITS - BUCKET_BITS * LEVELS).alias("below"))
    return budgets.join(below, "key", "left").select("key", "source_size", "target", F.col("whole").cast("bigint").alias("whole"), F.coalesce("below", F.lit(0)).cast("bigint").alias("below"))


def mix_sources(docs: DataFrame, weights: DataFrame | Sequence[float], most: int = 3) -> DataFrame:
    """How often the mix takes each document so that every source reaches its share of all words.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; all its columns are returned in a struct
    ``doc``, with ``size`` (words), ``source_size``, ``target`` and ``copies``, from 0 to ``most``.
    ``weights`` holds ``source`` and ``weight`` (above 0) for every source, or lists weights that the
    sources take in turn. Documents without a source form one of their own. Missing and empty texts
    have no words. Rows that repeat both id and text have the same place and are taken alike.
    """
    measured = docs.select("source", word_count().alias("size"), place().alias("place"))
    sizes = materialize(measured, "sizes")
    if not isinstance(weights, DataFrame):
        weights = cycled_weights(sizes, weights)
    cuts = materialize(thresholds(sizes, source_targets(sizes, weights, most)), "thresholds")
    cuts = cuts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).withColumnRenamed("key", "cut_key")
    rows = docs.select(F.struct("*").alias("doc"), word_count().alias("size"), place().alias("place"), "source")
    rows = rows.withColumn("key", F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name")))
    joined = rows.join(cuts, (F.col("key") == F.col("cut_key")) & (F.col("place") % SALTS == F.col("salt")))
    copies = F.col("whole") + (F.col("place") < F.col("below")).cast("bigint")
    return joined.select("doc", "size", "source_size", "target", F.least(copies, F.lit(most)).cast("bigint").alias("copies"))
