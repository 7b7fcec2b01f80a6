"""A training corpus from raw documents: language, repeated lines, near-duplicates, benchmark leaks, mix.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
corpus tables. Its result is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.llm import decontamination, language, lines, mixing, queries, simhash
from stagekit.llm.storage import materialize
from stagekit.sources.tables import read_extract


#: A text of this many characters whose cosine with every known language is lower is in none of them.
JUDGED_CHARS, LEAST_SCORE = 200, 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop missing texts, texts without letters, and longer texts unlike every language named in ``lang``.

    If no document names its language, all texts with letters stay.
    """
    prototypes = language.language_prototypes(docs)
    if not prototypes[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_column(prototypes)
    return docs.where((found["lang"] != language.UNKNOWN) & ((found["score"] >= LEAST_SCORE) | (F.length("text") < JUDGED_CHARS)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated passages; ``n_chars`` follows the text."""
    cleaned = lines.remove_repeated_lines(docs, min_chars=lines.PASSAGE_CHARS, ends=lines.PHRASES, removed=None)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.without_leaks(docs, queries.benchmark_items(spark, sf_dir))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` of each.

    ``size``, ``source_size``, ``target`` and ``copies`` are added; one whose name a document column has already gets
    the prefix ``mix_``.
    """
    mixed = mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, most=3).where("copies > 0")
    taken = {c.lower() for c in docs.columns}
    added = (F.col(c).alias(f"mix_{c}" if c in taken else c) for c in ("size", "source_size", "target", "copies"))
    return mixed.select("doc.*", *added)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_extract(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
