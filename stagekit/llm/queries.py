"""The operators of this package applied to whole tables of a corpus.

Each function takes the session and the folder that holds the tables ``documents``, ``labels``,
``pages``, ``benchmark``, ``embeddings`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.llm import audit, chat, clusters, decontamination, embeddings, language, lines, mixing, personal, secrets, simhash, toxicity, urls
from stagekit.sources.tables import read_extract

URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block"))
SOURCE_WEIGHTS = (5, 2, 1)


def _in_fold(fold: int, folds: int) -> Column:
    """Whether a document belongs to this fold; one without an id belongs to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL's longest rule; pages that no rule lists are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return urls.judge_urls(read_extract(spark, root, "pages"), rules)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and name the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_extract(spark, root, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """Repair the turn order of every conversation and render it as marked-up text."""
    return chat.format_chats(read_extract(spark, root, "conversations"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with profiles learned from three quarters of the documents."""
    docs = read_extract(spark, root, "documents")
    prototypes = language.language_prototypes(docs.where(~_in_fold(2, 4)))
    found = docs.select("doc_id", _in_fold(2, 4).alias("held_out"), language.language_column(prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark's items with their last sentence as the answer."""
    return read_extract(spark, root, "benchmark").select("item_id", *decontamination.question_and_answer(F.col("text")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains, one row per document and item."""
    return decontamination.find_leaks(read_extract(spark, root, "documents"), benchmark_items(spark, root))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that repeat an earlier one."""
    cleaned = lines.remove_repeated_lines(read_extract(spark, root, "documents"), min_chars=lines.PASSAGE_CHARS, ends=lines.PHRASES)
    return cleaned.select("doc_id", "text", F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed"), "removed_lines")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 5, 2 and 1 in turn."""
    mixed = mixing.mix_sources(read_extract(spark, root, "documents").select("doc_id", "text", "source"), SOURCE_WEIGHTS, most=3)
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity with a classifier that saw no label of the held-out fifth."""
    docs, labels = read_extract(spark, root, "documents"), read_extract(spark, root, "labels")
    model = toxicity.train_classifier(docs.where(~_in_fold(0, 5)), labels.where(~_in_fold(0, 5)))
    scored = docs.select("doc_id", _in_fold(0, 5).alias("held_out"), toxicity.toxicity_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link embeddings of one label whose cosine is 0.93 or more, and mark one of each group as kept."""
    return embeddings.near_duplicate_vectors(read_extract(spark, root, "embeddings"), similarity=0.93)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Count per language what five quality filters remove in each of their 120 orders, and what good and toxic texts they cost."""
    docs, labels = read_extract(spark, root, "documents"), read_extract(spark, root, "labels")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")).alias("text_key"),
        *(failed.alias(name) for name, failed in audit.text_failures(F.col("text")).items()),
    )
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = audit.with_copy_flag(rows, "E").join(marks, "doc_id", "left")
    return audit.audit_filters(marked.fillna(False, ["good", "toxic"]), "ABCDE", ["good", "toxic"])


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Assign every embedding of 64 components to one of eight centroids, with the inertia of its cluster and of all."""
    assigned, centroids = clusters.cluster_vectors(read_extract(spark, root, "embeddings"), clusters=8, rounds=10)
    whole = F.sum(F.col("distance").cast("decimal(38, 0)"))
    inertia = {k: int(total) for k, total in assigned.groupBy("cluster").agg(whole).collect()}  # one row per centroid
    digests = [(k, min(inertia.get(k, 0), clusters.LONGEST), min(sum(inertia.values()), clusters.LONGEST), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids)]
    known = spark.createDataFrame(digests, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def _listed(spans: Column | str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Locate credentials in every document, by pattern and by learned format."""
    docs = read_extract(spark, root, "documents")
    found = docs.select("doc_id", secrets.secrets_column(secrets.learn_formats(docs)).alias("spans"))
    known = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id", *map(_count_kind, ("assign", "access", "hex")), F.sha2(_listed(known), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Locate personal data in every document, by pattern and by a classifier trained on the votes of weak labelers."""
    docs = read_extract(spark, root, "documents")
    found = docs.select("doc_id", personal.personal_data_column(personal.learn_spans(docs)).alias("spans"))
    fixed = personal.KINDS[: personal.FIXED]
    known = F.filter("spans", lambda s: s["kind"].isin(*fixed))
    return found.select("doc_id", *map(_count_kind, fixed), F.sha2(_listed(known), 256).alias("base_sha256"), _listed("spans").alias("spans"))
