"""Near-duplicate embeddings by cross-polytope hashing after fast Hadamard rotations.

A random rotation (signs and Hadamard transforms, three times) moves each vector somewhere on the sphere, and the
axis it is closest to is its hash. Three such hashes name a bucket. Multiprobe adds buckets where one of the hashes is
the second-closest axis. Vectors that share a bucket are compared exactly, block by block, and linked into groups; the
links of each vector are then counted within its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.groups import block_pairs, connected_components, spanning_links
from tillsight.llm.storage import saved
from tillsight.llm.vectors import matrix, usable, usable_vectors

TABLES = 12
HASHES = 3


def rotate(points: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotations: for each row of signs flip components, then apply the fast Hadamard transform."""
    for flips in signs:
        points = points * flips
        half = 1
        while half < points.shape[1]:
            pairs = points.reshape(len(points), -1, 2, half)
            points = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(points), -1)
            half *= 2
        points = points / np.sqrt(points.shape[1])
    return points


def _cosines(vectors: list) -> np.ndarray:
    points = np.stack(vectors).astype(np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return points @ points.T


def near_duplicate_vectors(table: DataFrame, least_cosine: float = 0.95, seed: int = 11, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Group vectors linked by a cosine of ``least_cosine`` or more: id, n_links, component_id, kept.

    One row per input row. ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id in the
    group and ``kept`` marks its rows. Rows whose vector is null, empty or zero, or holds null or non-finite
    components, link with nothing. Equal vectors always link. Vectors must have one length.
    """
    vectors = usable_vectors(table, id_column, vector_column).withColumn("node", F.xxhash64("vector"))
    rows = saved(vectors, "vectors")
    nodes = rows.groupBy("node").agg(F.min("id").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    nodes = saved(nodes, "vector-nodes")
    first = nodes.first()
    length = len(first["vector"]) if first else 1
    padded = 1 << (length - 1).bit_length()
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (TABLES, HASHES, 3, padded))

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("vector"))
            points = np.pad(points, ((0, 0), (0, padded - points.shape[1])))
            for number in range(TABLES):
                closest = []
                for own in signs[number]:
                    turned = rotate(points, own)
                    axes = np.argsort(-np.abs(turned), axis=1)[:, :2]
                    closest.append(2 * axes + (np.take_along_axis(turned, axes, axis=1) > 0))
                closest = np.stack(closest, axis=1)
                for other in range(-1, HASHES):
                    hashes = closest[:, :, 0].copy()
                    if other >= 0:
                        hashes[:, other] = closest[:, other, 1]
                    bucket = number
                    for k in range(HASHES):
                        bucket = bucket * 2 * padded + hashes[:, k]
                    yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int64()), batch.column("node")], names=["bucket", "node"])

    found = nodes.select("node", "vector").mapInArrow(buckets, "bucket long, node long").distinct().repartition("bucket")
    heads = found.groupBy("bucket").agg(F.min("node").alias("group"), F.max("node").alias("last")).where("group < last")
    members = found.join(heads, "bucket").select("group", "node").distinct()

    def link(members: pd.DataFrame) -> pd.DataFrame:
        linked = _cosines(members["vector"].tolist()) >= least_cosine
        np.fill_diagonal(linked, False)
        a, b = spanning_links(linked)
        ids = members["node"].to_numpy()
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    blocks = ["group", "low", "high"]
    contents = nodes.select("node", "vector", "copies")
    links = block_pairs(members, "group", "node").join(contents, "node").groupBy(blocks).applyInPandas(link, "a long, b long")
    components = connected_components(links)

    def count(members: pd.DataFrame) -> pd.DataFrame:
        linked = _cosines(members["vector"].tolist()) >= least_cosine
        if members["low"].iloc[0] != members["high"].iloc[0]:  # each block alone is counted in a pair of its own
            linked &= members["own"].to_numpy()[:, None] != members["own"].to_numpy()
        np.fill_diagonal(linked, False)
        return pd.DataFrame({"node": members["node"], "others": linked @ members["copies"].to_numpy()})

    grouped = components.select("node", F.col("component").alias("group")).union(components.select("component", "component")).distinct()
    paired = block_pairs(grouped, "group", "node", keep_own=True).join(contents, "node")
    counts = paired.groupBy(blocks).applyInPandas(count, "node long, others long").groupBy("node").agg(F.sum("others").alias("others"))
    named = nodes.drop("vector").join(grouped, "node", "left").withColumn("group", F.coalesce("group", "node"))
    least = named.groupBy("group").agg(F.min("least").alias("component_id"))
    named = named.join(least, "group").join(counts, "node", "left")
    named = named.select("node", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = rows.select("id", "node").join(named, "node").select("id", "n_links", "component_id")
    alone = table.where(~usable(F.col(vector_column).cast("array<double>")))
    alone = alone.select(F.col(id_column).cast("long").alias("id"), F.lit(0).cast("long").alias("n_links"), F.col(id_column).cast("long").alias("component_id"))
    return linked.union(alone).select(
        F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
