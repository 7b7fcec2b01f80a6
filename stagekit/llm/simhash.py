"""Near-duplicate documents by SimHash fingerprints, with candidates pruned by pigeonring chains.

A fingerprint has 64 bits; two documents link when at most ``max_bits`` of them differ. The bits
are cut into consecutive segments laid out as a ring. If two fingerprints differ in at most
``max_bits`` bits, then from some segment on, every run of consecutive segments differs in at most
its proportional share of ``max_bits``. The first segments of such a run may not differ at all, so
they make the join key; longer runs are then checked against their shares, and only pairs that
pass have all 64 bits compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagekit.llm.components import connected_components, in_blocks, local_roots, whole_groups
from stagekit.llm.storage import materialize, text_identity

BITS = 64
#: Hashes whose bits are counted at once; bounds the memory that a very long text needs.
HASHES_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer.

    A-Z are lower-cased and words are runs without ASCII white space. Each run of
    ``shingle_words`` words is hashed (a shorter text as a whole); a bit is set when more than
    half of the hashes have it. A text without words, or a missing one, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))) or [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64, len(shingles))
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def ring_masks(segments: int) -> list[int]:
    """The bits of each segment, as evenly cut as possible."""
    cuts = [BITS * k // segments for k in range(segments + 1)]
    return [(1 << end) - (1 << start) for start, end in zip(cuts, cuts[1:])]


def chains(segments: int, max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each join key, its bits and the chain of (bits, most that may differ) to check after it.

    A chain of ``n`` segments may differ in ``n * max_bits // segments`` bits. While that is zero
    the segments must be equal. The segments that may hold one difference together come next: all
    but one of them must be equal too, which gives one key for each segment left out.
    """
    ring = ring_masks(segments)
    share = [n * max_bits // segments for n in range(segments + 1)]
    exact, single = share.count(0) - 1, sum(s <= 1 for s in share) - 1
    found = []
    for start in range(segments):
        turn = [ring[(start + k) % segments] for k in range(segments)]
        steps = [(sum(turn[:n]), share[n]) for n in range(exact + 1, segments + 1) if n == segments or share[n] < share[n + 1]]
        for left_out in range(exact, single):
            key = sum(turn[:exact]) + sum(turn[k] for k in range(exact, single) if k != left_out)
            found.append((key, steps))
    return found


def link_fingerprints(prints: DataFrame, max_bits: int = 3, segments: int = 7, block: int = 1024) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds distinct values in a bigint column ``fingerprint``. Within one key only the
    links of a spanning forest are returned, not every pair.
    """
    rules = chains(segments, max_bits)
    keys = F.array(*(F.struct(F.lit(n).alias("rule"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("bits")) for n, (mask, _) in enumerate(rules)))
    rows = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.rule", "k.bits")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["rule", "bits", "left", "right"]):
            prints = group["fingerprint"].to_numpy().view(np.uint64)
            i, j = np.triu_indices(len(prints), 1)
            differ = prints[i] ^ prints[j]
            for mask, most in rules[group["rule"].iat[0]][1]:
                near = np.bitwise_count(differ & np.uint64(mask)) <= most
                i, j, differ = i[near], j[near], differ[near]
            if len(i):
                root = local_roots(len(prints), i, j)
                moved = np.flatnonzero(root != np.arange(len(prints)))
                yield pd.DataFrame({"a": prints[moved].view(np.int64), "b": prints[root[moved]].view(np.int64)})

    return in_blocks(rows, ["rule", "bits"], "fingerprint", block).mapInPandas(compare, "a bigint, b bigint")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >= 1 << (BITS - 1) else bits


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are not read. Returns one row
    per document: ``doc_id``, ``text_hash``, ``fingerprint``, ``component`` (the group's lowest
    fingerprint) and ``component_id``, the smallest ``doc_id`` of the group (NULL if none of the
    group has an id). Missing and empty texts have
    fingerprint 0 and are linked like any other. Repeated rows stay repeated. Documents with equal
    fingerprints are compared as one, so a large group of copies costs no more than one row.
    """
    print_of = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64"), "bigint")
    marked = docs.select("doc_id", text_identity().alias("text_hash"), print_of("text").alias("fingerprint"))
    marked = materialize(marked, "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(link_fingerprints(prints.select("fingerprint"), max_bits))
    placed = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(lowest, "component").select("fingerprint", "component", "component_id")
    return marked.join(placed, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each group of near-duplicates, with all its columns.

    The document with the smallest id stays (one without id only if no other is there); of
    several rows with that id, the one whose text hashes lowest, once.
    """
    marked = near_duplicates(docs, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    kept = marked.groupBy("component").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_hash")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_identity().alias("hash"))
    stays = rows.join(kept, rows["id"].eqNullSafe(kept["doc_id"]) & (rows["hash"] == kept["text_hash"]), "left_semi")
    return stays.dropDuplicates(["id", "hash"]).select("row.*")
