"""Nearest neighbours by multiprobe p-stable hashing.

A vector's hash is the cell of a grid in which a few random projections of it lie. A near vector may lie in another
cell; since projections of a difference are normally distributed, the chance for each cell around a query's own is
known, and a query visits these perturbed cells in the order of that chance until it has enough of it. What it meets in
several such tables is ranked by exact distance. Cells are compared in blocks of bounded size, and each comparison
returns only the nearest few. A query whose finds lie farther away than its cells were made for is searched again
with wider cells, and then among all rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.storage import saved
from tillsight.llm.vectors import matrix, usable_vectors

TABLES = 6
PROJECTIONS = 4
#: Chance that a near vector is met in one table; all tables together miss about (1 - TABLE_CHANCE) ** TABLES.
TABLE_CHANCE = 0.42
#: Vectors that the usual distance between neighbours, and with it the cells' width, is estimated from.
SAMPLE_VECTORS = 2_000
#: A cell is compared in blocks of at most this many vectors per this many in the table, and queries likewise.
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 500


def _usual_distances(vectors: DataFrame, nearest: int) -> list[float]:
    """Median distance to the ``nearest``-th neighbour within a bounded sample, and the 95th percentile if it is much longer.

    The whole table's distances are shorter.
    """
    share = min(1.0, SAMPLE_VECTORS / max(1, vectors.count()))
    drawn = vectors.where(F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * SAMPLE_VECTORS)
    points = matrix(drawn.select("vector").toArrow()["vector"])
    if len(points) < 2:
        return [1.0]
    squares = (points**2).sum(axis=1)
    distances = np.sqrt(np.maximum(squares[:, None] + squares - 2 * points @ points.T, 0))
    distances.sort(axis=1)
    usual, long = np.maximum(np.percentile(distances[:, min(nearest, len(points) - 1)], [50, 95]), 1e-9).tolist()
    return [usual, long] if long > 1.5 * usual else [usual]


def nearest_neighbours(table: DataFrame, is_query: str, nearest: int = 10, seed: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The nearest rows to each query row by Euclidean distance: query_id, rank (from 1), the neighbour's id, score.

    ``is_query`` is a SQL condition on ``id``. Queries are compared with every row but those of their own id; ties go to
    the smaller id. A query gets fewer than ``nearest`` rows only if the table has no more. Rows whose vector is null,
    empty or zero, or holds null or non-finite components, take no part. Vectors must have one length.
    """
    spark = table.sparkSession
    vectors = saved(usable_vectors(table, id_column, vector_column), "vectors")
    count = vectors.count()
    if not count:
        return spark.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    # Among equal vectors only those with the smallest ids can be a nearest neighbour.
    same = Window.partitionBy("vector").orderBy("id")
    candidates = saved(vectors.distinct().withColumn("place", F.row_number().over(same)).where(F.col("place") <= nearest + 1).drop("place"), "candidates")
    queries = vectors.where(is_query).dropDuplicates(["id"])
    length = len(vectors.first()["vector"])
    random = np.random.default_rng(seed)
    axes, offsets = random.normal(size=(TABLES, length, PROJECTIONS)), random.uniform(0, 1, (TABLES, PROJECTIONS))
    moves = np.array(list(itertools.product(range(-2, 3), repeat=PROJECTIONS)))
    normal = np.vectorize(lambda x: 0.5 * (1 + math.erf(x / math.sqrt(2))))

    schema = "cell_table int, cell long, id long, vector array<double>"
    blocks = lambda size: F.pmod(F.xxhash64("id"), F.lit(size)).alias("block")
    item = F.struct("id", "vector")
    query_blocks = blocks(1 + queries.count() // BLOCK_QUERIES)

    def celled(queries: DataFrame, distance: float) -> tuple[DataFrame, DataFrame]:
        """All candidates by cell, and the queries by the cells in which they may have neighbours within ``distance``."""
        width = 1.35 * distance
        shifts = width * offsets

        def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = matrix(batch.column("vector"))
                for number in range(TABLES):
                    cell = np.floor((points @ axes[number] + shifts[number]) / width).astype(np.int64)
                    yield _cell_rows(number, cell, batch, np.arange(len(points)))

        def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = matrix(batch.column("vector"))
                for number in range(TABLES):
                    places = points @ axes[number] + shifts[number]
                    cell = np.floor(places / width).astype(np.int64)
                    edges = (cell[:, :, None] + np.arange(-2, 4)) * width - places[:, :, None]
                    chances = np.diff(normal(edges / distance), axis=2)
                    each = np.prod([chances[:, k, moves[:, k] + 2] for k in range(PROJECTIONS)], axis=0)
                    order = np.argsort(-each, axis=1)
                    reached = np.cumsum(np.take_along_axis(each, order, axis=1), axis=1)
                    rows, steps = np.nonzero(np.column_stack([np.zeros(len(points)), reached[:, :-1]]) < TABLE_CHANCE)
                    yield _cell_rows(number, cell[rows] + moves[order[rows, steps]], batch, rows)

        indexed = candidates.mapInArrow(cells, schema).groupBy("cell_table", "cell", blocks(1 + count // BLOCK_VECTORS))
        asked = queries.mapInArrow(probes, schema).groupBy("cell_table", "cell", query_blocks)
        return saved(indexed.agg(F.collect_list(item).alias("items")), "cells"), asked.agg(F.collect_list(item).alias("queries"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                items, wanted = (batch.column(name)[row].values for name in ("items", "queries"))
                ids, points = items.field("id").to_numpy(), matrix(items.field("vector"))
                found = []
                for query, point in zip(wanted.field("id").to_pylist(), matrix(wanted.field("vector"))):
                    distances = np.sqrt(((points - point) ** 2).sum(axis=1))
                    distances[ids == query] = np.inf
                    best = np.lexsort((ids, distances))[:nearest] if len(ids) <= 64 else _smallest(ids, distances, nearest)
                    best = best[np.isfinite(distances[best])]
                    found.append([{"score": s, "id": i} for s, i in zip(distances[best].tolist(), ids[best].tolist())])
                yield pa.RecordBatch.from_arrays(
                    [wanted.field("id"), pa.array(found, pa.list_(pa.struct([("score", pa.float64()), ("id", pa.int64())])))], names=["query_id", "found"]
                )

    result = "query_id long, found array<struct<score:double,id:long>>"

    def best(pairs: DataFrame) -> DataFrame:
        ranked = pairs.select("items", "queries").mapInArrow(compare, result).groupBy("query_id").agg(F.flatten(F.collect_list("found")).alias("found"))
        return ranked.select("query_id", _nearest_finds("found", nearest).alias("found"))

    done, open_queries = spark.createDataFrame([], result), queries
    for distance in _usual_distances(candidates, nearest):
        indexed, asked = celled(open_queries, distance)
        near = saved(best(indexed.join(asked, ["cell_table", "cell"])), "neighbours")
        near = near.where((F.size("found") >= nearest) & (F.element_at("found", -1)["score"] <= distance))
        done = done.union(near)
        open_queries = saved(open_queries.join(near, F.col("id") == F.col("query_id"), "left_anti"), "open-queries")
    # The remaining queries are compared with every cell of the first table, which holds each row once.
    listed = open_queries.groupBy(query_blocks).agg(F.collect_list(item).alias("queries")).drop("block")
    done = done.union(best(indexed.where("cell_table = 0").withColumn("one", F.lit(1)).join(listed.withColumn("one", F.lit(1)), "one")))
    return done.select("query_id", F.posexplode("found").alias("place", "match")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("match.id").alias(id_column), F.col("match.score").alias("score")
    )


def _nearest_finds(found: str, nearest: int) -> Column:
    """The first ``nearest`` different finds (score, id) of all that a query has.

    Each table finds a row once at most, so they are among the first finds with repeats. Comparing all finds with each
    other would take time with the square of their number.
    """
    return F.slice(F.array_distinct(F.slice(F.sort_array(found), 1, TABLES * nearest)), 1, nearest)


def _smallest(ids: np.ndarray, distances: np.ndarray, nearest: int) -> np.ndarray:
    """Places of the nearest rows, ties by id, without sorting all of them."""
    limit = np.partition(distances, nearest - 1)[nearest - 1]
    close = np.flatnonzero(distances <= limit)
    return close[np.lexsort((ids[close], distances[close]))][:nearest]


def _cell_rows(number: int, cells: np.ndarray, batch: pa.RecordBatch, rows: np.ndarray) -> pa.RecordBatch:
    """Rows of a batch with the number of their grid cell; a cell's coordinates are packed 16 bits each."""
    packed = ((cells + 32768) & 0xFFFF) @ (np.int64(1) << (16 * np.arange(cells.shape[1], dtype=np.int64)))
    picked = batch.take(pa.array(rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(rows), number), pa.int32()), pa.array(packed, pa.int64()), picked.column("id"), picked.column("vector")],
        names=["cell_table", "cell", "id", "vector"],
    )
