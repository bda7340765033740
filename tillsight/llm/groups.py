"""Groups of similar rows: all-against-all checks in bounded blocks, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.storage import saved


def block_pairs(members: DataFrame, group: str, item: str, block_rows: int = 256, keep_own: bool = False) -> DataFrame:
    """Spread each group over pairs of blocks so that every two of its items meet in at least one pair.

    A group of g items is cut by hash into blocks of ``block_rows`` items, or the square root of g if that is
    more, so no task ever holds a whole large group. Adds the columns ``low`` and ``high``, the pair's blocks. With
    ``keep_own`` each block is also paired with itself, and ``own`` tells an item's block: for counts, where two items
    of one block must not be counted in several pairs.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("group_rows"))
    blocks = F.ceil(F.col("group_rows") / F.greatest(F.lit(block_rows), F.sqrt("group_rows"))).cast("int")
    own = F.pmod(F.xxhash64(item), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("blocks") - 1)
        if keep_own
        else F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    )
    return (
        members.join(sizes, group)
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("group_rows", "blocks", "other", *([] if keep_own else ["own"]))
    )


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same items as a symmetric boolean matrix does, at most one per item."""
    left, ends = np.ones(len(linked), dtype=bool), []
    for start in np.flatnonzero(linked.any(axis=1)).tolist():
        if not left[start]:
            continue
        left[start], open_items = False, [start]
        while open_items:
            item = open_items.pop()
            found = np.flatnonzero(linked[item] & left)
            left[found] = False
            ends.extend((item, other) for other in found.tolist())
            open_items.extend(found.tolist())
    pairs = np.array(ends, dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node, where the component is its smallest reachable node.

    ``links`` has the columns ``a`` and ``b``. Each pass hangs the neighbours of every node on the smallest one
    (first the larger neighbours, then the smaller ones), until the links are stars around each component's
    smallest node. A pass needs only minima and joins, so no component is ever gathered in one task.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (
            both.join(lowest, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        edges = saved(
            small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.toDF("a", "b")).distinct(),
            "links",
        )
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.toDF("node", "component")
        before = after
