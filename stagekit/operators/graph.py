"""Resolving chains of parent links (such as product variants) to their roots.

Pointer jumping: every node keeps a pointer and the number of links it stands for; each round
replaces the pointer by its target's pointer, so a chain of length ``d`` resolves in about
``log2(d)`` rounds of one join each. Each round's state is checkpointed to the shared checkpoint
folder, which cuts the lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagekit.session import checkpoint_root


def resolve_roots(links: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Follow ``node -> parent`` links to the end of each chain.

    ``links`` holds one row per node (node not NULL, unique). A walk stops at a node whose parent
    is NULL or itself (``broken`` false), or whose parent is not a node (``broken`` true; the
    root is that last node). Nodes on or leading into a cycle longer than one get NULL root and
    depth and ``broken`` true. Columns: node, root, depth (links followed), broken.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    nodes = links.select(F.col(node).alias("p"), F.col(parent).alias("b"))
    known = nodes.select(F.col("p").alias("__k"), F.lit(True).alias("__known"))
    with_target = nodes.join(known, nodes["b"] == known["__k"], "left").select("p", "b", F.coalesce("__known", F.lit(False)).alias("b_known"))
    terminal = F.col("b").isNull() | (F.col("b") == F.col("p")) | ~F.col("b_known")
    state = with_target.select(
        "p",
        F.when(terminal, F.col("p")).otherwise(F.col("b")).alias("nxt"),
        F.when(terminal, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("dist"),
        terminal.alias("done"),
        F.when(terminal, F.col("b").isNotNull() & (F.col("b") != F.col("p")) & ~F.col("b_known")).alias("broken"),
    ).checkpoint()

    active = state.where(~F.col("done")).count()
    total = state.count()
    for _ in range(int(math.log2(max(total, 2))) + 2):
        if active == 0:
            break
        look = state.select(
            F.col("p").alias("t_p"), F.col("nxt").alias("t_nxt"), F.col("dist").alias("t_dist"),
            F.col("done").alias("t_done"), F.col("broken").alias("t_broken"),
        )
        todo = state.where(~F.col("done"))
        stepped = todo.join(look, todo["nxt"] == look["t_p"], "inner").select(
            "p",
            F.col("t_nxt").alias("nxt"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_done").alias("done"),
            F.col("t_broken").alias("broken"),
        )
        state = state.where(F.col("done")).unionByName(stepped).checkpoint()
        still = state.where(~F.col("done")).count()
        if still == active:
            break
        active = still

    return state.select(
        F.col("p").alias(node),
        F.when(F.col("done"), F.col("nxt")).alias("root"),
        F.when(F.col("done"), F.col("dist").cast("int")).alias("depth"),
        F.when(F.col("done"), F.col("broken")).otherwise(F.lit(True)).alias("broken"),
    )
