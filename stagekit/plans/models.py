"""Learned checks: unusual unit prices per product, and fuzzy retailer-name matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagekit.operators.skew import salted_join
from stagekit.plans.extracts import Extracts

# Robust z-score above which a unit price is called anomalous.
ANOMALY_SCORE = 3.5
# Lines a product needs before its own statistics outweigh those of its product type.
SHRINK_LINES = 20
# The quartile range of a normal distribution in standard deviations.
QUARTILE_RANGE_SD = 1.349


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join a per-row table to a per-key table on ``keys``, salting the hot keys of the left side."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])

    def condition(lf: DataFrame, rf: DataFrame):
        cond = None
        for k in keys:
            term = lf[k] == rf[f"__r_{k}"]
            cond = term if cond is None else cond & term
        return cond

    joined = salted_join(left, renamed, condition, how, F.col(keys[0]), F.col(f"__r_{keys[0]}"))
    return joined.drop(*[f"__r_{k}" for k in keys])


def _quartiles(value: str) -> Column:
    return F.percentile_approx(value, [0.25, 0.5, 0.75], 10000)


def _valid(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) > 0)


def price_model(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Fit the unit-price model on all lines with a valid price.

    The main model is the product's markup: log(unit_price / unit_cost), whose median and quartile
    range are estimated per product; a line's expected price is its own cost times the product's
    typical markup. Lines without a valid cost fall back to the product's distribution of log
    unit price. Products with few lines borrow strength from the products of their type, those of
    unknown type from each other. The lines are read once, into mergeable sketches per product, so a
    hot product is summarised map-side; all else works on one row per product.
    Returns product_number with expected log markup and price and their robust scales.
    """
    features = {"lp": F.ln("unit_price"), "lm": F.when(_valid("unit_cost"), F.ln("unit_price") - F.ln("unit_cost"))}
    valid = lines.where(_valid("unit_price")).select("product_number", *[value.alias(v) for v, value in features.items()])
    per_product = valid.groupBy("product_number").agg(
        *[_quartiles(v).alias(f"p_{v}") for v in features], *[F.count(v).alias(f"n_{v}") for v in features]
    )
    types = product.where(F.col("product_number").isNotNull()).groupBy("product_number").agg(F.min("product_type_code").alias("type_code"))
    typed = per_product.join(types, "product_number", "left").withColumn("type_code", F.coalesce("type_code", F.lit(-1)))
    for v in features:
        typed = typed.withColumns({f"mid_{v}": F.col(f"p_{v}")[1], f"range_{v}": F.col(f"p_{v}")[2] - F.col(f"p_{v}")[0]})
    per_type = typed.groupBy("type_code").agg(
        *[_quartiles(f"mid_{v}").alias(f"t_{v}") for v in features], *[F.percentile_approx(f"range_{v}", 0.5).alias(f"t_range_{v}") for v in features]
    )
    out = []
    for v in features:
        w = F.col(f"n_{v}") / (F.col(f"n_{v}") + F.lit(SHRINK_LINES))
        of_type = F.greatest(F.col(f"t_{v}")[2] - F.col(f"t_{v}")[0], F.col(f"t_range_{v}"))
        out += [
            (w * F.coalesce(f"mid_{v}", F.lit(0.0)) + (1 - w) * F.col(f"t_{v}")[1]).alias(f"{v}_expected"),
            F.greatest(w * F.coalesce(f"range_{v}", F.lit(0.0)) + (1 - w) * of_type, F.lit(0.02)).alias(f"{v}_scale"),
        ]
    return typed.join(per_type, "type_code").select("product_number", *out)


def score_prices(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Score each line: robust z-score of its price against its product's model.

    Lines with a valid unit cost are scored on their markup over that cost; the others on
    their log price. Lines without a valid price, or of a product that the model has not seen, get no score.
    """
    joined = _join_on_keys(lines, model, ["product_number"], "left")
    by_markup = _valid("unit_cost") & F.col("lm_expected").isNotNull()
    expected_log = F.when(by_markup, F.ln("unit_cost") + F.col("lm_expected")).otherwise(F.col("lp_expected"))
    scale = F.when(by_markup, F.col("lm_scale")).otherwise(F.col("lp_scale"))
    score = F.when(_valid("unit_price"), F.abs(F.ln("unit_price") - expected_log) / (scale / F.lit(QUARTILE_RANGE_SD)))
    return joined.select(
        "order_detail_code", "order_number", "product_number", "unit_price",
        F.exp(expected_log).alias("expected_unit_price"),
        score.alias("score"),
        (score > ANOMALY_SCORE).alias("is_anomaly"),
    )


def unit_price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with a score of how unusual its unit price is for its product."""
    x = Extracts(spark, root)
    lines = x["order_details"]
    return score_prices(lines, price_model(lines, x["product"]))


# ------------------------------------------------------------------------- name matching

# Cosine of the learned trigram weights that a name needs to be taken as a match.
MATCH_THRESHOLD = 0.55


def _canonical(c: Column) -> Column:
    """Lower case, surrounding blanks removed, inner runs of white space reduced to one space."""
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def _trigrams(c: Column) -> Column:
    padded = F.concat(F.lit("  "), c, F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, 3)))


def _vectors(names: DataFrame, idf: DataFrame) -> DataFrame:
    """Unit-length TF-IDF vectors over the trigrams known to the master names: (name, gram, w).

    Trigrams no master name has cannot match anything and are left out.
    """
    grams = names.select("name", F.explode(_trigrams(F.col("name"))).alias("gram"))
    weighted = grams.join(idf, "gram").select("name", "gram", F.col("idf").alias("w"))
    norms = weighted.groupBy("name").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighted.join(norms, "name").select("name", "gram", (F.col("w") / F.col("norm")).alias("w"))


def _prefix(vectors: DataFrame, name: str, threshold: float) -> DataFrame:
    """The heaviest trigrams of each vector, up to where the rest alone cannot reach ``threshold``."""
    rest = F.sum(F.col("w") * F.col("w")).over(
        Window.partitionBy(name).orderBy(F.col("w").desc(), "gram").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return vectors.withColumn("rest", rest).where(F.col("rest") >= threshold * threshold - 1e-9).select(name, "gram")


def match_names(queries: DataFrame, master: DataFrame, threshold: float = MATCH_THRESHOLD, prefix_filter: bool = True) -> DataFrame:
    """Best master name for each query name.

    ``queries`` has ``name``; ``master`` has ``name``, ``code`` and ``raw`` (the name as written). Names
    are compared by the cosine of trigram vectors whose weights are learned from the master names: rare
    trigrams weigh more than the common endings of company names, and word order, added legal forms
    and typing errors change little. The best name is kept per query when it reaches ``threshold``
    (ties: the smallest code).

    Candidates share a trigram among the heaviest of both names. All vectors order trigrams alike, so
    two names without one have only trigrams in common behind the heavy part of one of them, whose
    length is below ``threshold``: no match is lost, and common trigrams do not pair every name with
    every other. ``prefix_filter=False`` joins every trigram instead, with the same result.
    Columns: name, code, master_name, similarity.
    """
    docs = master.select("name").where(F.col("name").isNotNull()).distinct()
    n_docs = docs.count()
    doc_freq = docs.select(F.explode(_trigrams(F.col("name"))).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    idf = doc_freq.select("gram", F.ln(F.lit(n_docs + 1.0) / F.col("df")).alias("idf")).where(F.col("idf") > 0)

    qv = _vectors(queries.select("name").where(F.col("name").isNotNull()).distinct(), idf)
    mv = _vectors(docs, idf).withColumnRenamed("name", "m_name")
    heavy, m_heavy = (_prefix(qv, "name", threshold), _prefix(mv, "m_name", threshold)) if prefix_filter else (qv, mv)
    pairs = heavy.select("name", "gram").join(m_heavy.select("m_name", "gram"), "gram").select("name", "m_name").distinct()
    cosine = (
        pairs.join(qv, "name").join(mv.withColumnRenamed("w", "m_w"), ["m_name", "gram"])
        .groupBy("name", "m_name").agg(F.round(F.sum(F.col("w") * F.col("m_w")), 9).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    coded = cosine.join(master.select(F.col("name").alias("m_name"), "code", F.col("raw").alias("master_name")), "m_name")
    best = coded.groupBy("name").agg(F.max_by(F.struct("code", "master_name", "similarity"), F.struct("similarity", -F.col("code"))).alias("b"))
    return best.select("name", "b.code", "b.master_name", "b.similarity")


def retailer_name_matching(spark: SparkSession, root: str, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Match the retailer names written on order headers to retailer master rows.

    Names are compared after case folding and blank normalisation; beyond that, by trigram weights
    learned from the retailer master. One row per distinct header name: header_name, orders
    (header rows using it), retailer_code, retailer_name, similarity, and match_type (``exact`` after normalisation, ``similar``, or NULL when no
    master name reaches the threshold).
    """
    x = Extracts(spark, root)
    headers = x["order_header"].where(F.col("retailer_name").isNotNull())
    names = headers.groupBy(F.col("retailer_name").alias("header_name")).agg(F.count(F.lit(1)).alias("orders"))
    names = names.withColumn("name", _canonical(F.col("header_name")))
    master = x["retailer"].select(_canonical(F.col("retailer_name")).alias("name"), F.col("retailer_code").alias("code"), F.col("retailer_name").alias("raw"))
    # Most names are equal once normalised; only the others need the search by similarity.
    known = master.where(F.col("name").isNotNull()).groupBy("name").agg(F.min(F.struct("code", "raw")).alias("m"))
    exact = known.select("name", F.col("m.code").alias("code"), F.col("m.raw").alias("master_name"), F.lit(1.0).alias("similarity"))
    others = names.select("name").distinct().join(exact, "name", "left_anti")
    matched = exact.unionByName(match_names(others, master, threshold))
    out = names.join(matched, "name", "left")
    return out.select(
        "header_name",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("code").alias("retailer_code"),
        F.col("master_name").alias("retailer_name"),
        F.col("similarity").cast("double").alias("similarity"),
        F.when(F.col("code").isNull(), F.lit(None).cast("string"))
        .when(F.col("similarity") >= 1.0 - 1e-9, F.lit("exact"))
        .otherwise(F.lit("similar")).alias("match_type"),
    )


def header_unmatched_retailer(spark: SparkSession, root: str, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Order headers whose retailer name matches no retailer even with the learned similarity.

    These are the names a data steward has to resolve by hand: neither case, blanks nor a
    close spelling connects them to the retailer master. Headers without a name are included.
    All six header columns, unchanged.
    """
    from stagekit.operators.checks import rows_with_parent
    from stagekit.operators.skew import HOT_KEY_BUCKETS

    x = Extracts(spark, root)
    headers = x["order_header"]
    matching = retailer_name_matching(spark, root, threshold)
    unmatched = matching.where(F.col("retailer_code").isNull()).select("header_name")
    named = rows_with_parent(headers, unmatched, "retailer_name", "header_name", salt_buckets=HOT_KEY_BUCKETS)
    return named.unionByName(headers.where(F.col("retailer_name").isNull()))
