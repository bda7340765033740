"""Near-duplicate texts by Jaccard similarity of their word shingles, with adaptive multi-match prefixes.

Each text's shingles are put in one global order, rare ones first. Two similar texts then share at least m
shingles among their first ``size - needed + m`` ones. Texts whose first shingles are common, and would meet
many candidates, take a longer prefix (a larger m). The longer the prefixes of two texts, the fewer shingles are
left unseen, so the more of them the two must share before they are verified. How common a shingle is comes from a count sketch over all texts.

The join looks for groups, not for all pairs: identical shingle sets are one node, texts that share a prefix
shingle meet in blocks of bounded size, and each block reports only links that connect it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm import text_arrays
from tillsight.llm.groups import block_pairs, connected_components, spanning_links
from tillsight.llm.storage import saved

#: The sketch has 2**20 counters at any corpus size (4 MB): a shingle in over 0.1 % of the texts stands out.
SKETCH_COUNTERS = 1 << 20
SKETCH_PARTS = 64
MOST_MATCHES = 24
#: Sending one more prefix shingle costs about as much as this many estimated candidates.
SEND_COST = 8.0
#: A filter of 2**25 bits (4 MB, at any corpus size) tells most texts without candidates before they are sent.
FILTER_BITS = 1 << 25


def _sketch(texts: DataFrame, width: int) -> np.ndarray:
    """How many texts hold a shingle of each hash remainder, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_COUNTERS, dtype=np.uint32)
        for batch in batches:
            data, bounds = text_arrays.string_buffers(batch.column(0))
            for first, last in text_arrays.slices(bounds):
                sets = list(text_arrays.shingle_sets(data, bounds[first : last + 1], width))
                slots, times = np.unique(np.concatenate(sets) & np.uint64(SKETCH_COUNTERS - 1), return_counts=True)
                counts[slots.astype(np.int64)] += times.astype(np.uint32)
        if counts.any():
            parts = [zlib.compress(part.tobytes(), 1) for part in np.split(counts, SKETCH_PARTS)]
            salt = np.random.default_rng().integers(0, 64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SKETCH_PARTS), pa.int32()), pa.array([int(salt)] * SKETCH_PARTS, pa.int32()), pa.array(parts, pa.binary())],
                names=["part", "salt", "counts"],
            )

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SKETCH_COUNTERS // SKETCH_PARTS, dtype=np.uint64)
        for packed in rows["counts"]:
            total += np.frombuffer(zlib.decompress(packed), dtype=np.uint32)
        total = np.minimum(total, 2**32 - 1).astype(np.uint32)
        return pd.DataFrame({"part": rows["part"].iloc[:1], "salt": [0], "counts": [zlib.compress(total.tobytes(), 1)]})

    schema = "part int, salt int, counts binary"
    partial = texts.mapInArrow(count, schema).groupBy("part", "salt").applyInPandas(add, schema)
    parts = {row.part: row.counts for row in partial.groupBy("part").applyInPandas(add, schema).collect()}
    if not parts:
        return np.zeros(SKETCH_COUNTERS, dtype=np.uint32)
    return np.concatenate([np.frombuffer(zlib.decompress(parts[k]), dtype=np.uint32) for k in range(SKETCH_PARTS)])


def _prefix(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """A text's first shingles in the global order, and how many of them a similar text must share.

    If m of them count as matches, the prefix has ``size - needed + m`` shingles, and at most
    ``(sum of their text counts) / m`` other texts can be candidates.
    """
    n = len(shingles)
    if not n:
        return shingles, 1
    seen = counts[(shingles & np.uint64(SKETCH_COUNTERS - 1)).astype(np.int64)]
    order = np.argsort(seen, kind="stable")
    needed = -(-percent * n // 100)
    matches = np.arange(1, min(MOST_MATCHES, needed) + 1)
    meets = np.cumsum(seen[order[: n - needed + matches[-1]]], dtype=np.float64)[n - needed + matches - 1]
    best = int(matches[np.argmin(meets / matches + SEND_COST * matches)])
    return shingles[order[: n - needed + best]], best


def _node(shingles: np.ndarray) -> int:
    """One number for a whole shingle set; different sets share one with a chance of about 2**-64."""
    total = np.sum(text_arrays.mix(shingles + np.uint64(0x632BE59BD9B4E019)), dtype=np.uint64) + np.uint64(len(shingles))
    return int(text_arrays.mix(np.array([total]))[0].view(np.int64))


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """For every two sets, how many elements they share."""
    elements = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, times = np.unique(elements, return_inverse=True, return_counts=True)
    common = np.cumsum(times > 1) - 1
    keep = times[columns] > 1
    owners, columns = owners[keep], common[columns[keep]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        first, last = np.searchsorted(columns, [start, start + 4096])
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owners[first:last], columns[first:last] - start] = 1
        counts += has @ has.T
    return counts.astype(np.int64)


def _with_similar_sizes(members: DataFrame, percent: int) -> DataFrame:
    """Group members for which their group holds another one of a similar enough size.

    Sizes are counted in bands, four to the largest ratio that similar texts can have, so a group of any size has
    few of them.
    """
    members = members.withColumn("band", F.floor(4 * F.log("n_shingles") / math.log(101 / percent)))
    nearby = Window.partitionBy("group").orderBy("band").rangeBetween(-4, 4)
    bands = members.groupBy("group", "band").count().withColumn("nearby", F.sum("count").over(nearby))
    return members.join(bands.where("nearby > 1"), ["group", "band"], "left_semi").select("group", "node")


def _filter(nodes: DataFrame) -> np.ndarray:
    """Bits that are set for every node in the table, and for few others while the table is small."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, dtype=bool)
        for batch in batches:
            bits[batch.column(0).to_numpy() % FILTER_BITS] = True
        yield from _packed_bits(bits)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                bits |= np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
        yield from _packed_bits(np.unpackbits(bits, bitorder="little").astype(bool))

    found = nodes.mapInArrow(mark, "bits binary").repartition(8).mapInArrow(unite, "bits binary").collect()
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in found:
        bits |= np.frombuffer(zlib.decompress(row.bits), dtype=np.uint8)
    return bits


def _packed_bits(bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    if bits.any():
        packed = zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1)
        yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], names=["bits"])


def near_duplicate_components(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group texts that are linked, directly or through others, by a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles) and ``component_id``, the smallest
    id in its group. A text with fewer words than a shingle has one shingle, its whole word sequence. Null, empty
    and blank texts have none and stay alone; equal texts always link. Other columns of the input are ignored. Rows
    without an id are grouped like others, and a group without any id has a null ``component_id``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    counts = spark.sparkContext.broadcast(_sketch(texts.select("text"), shingle_words))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_arrays.string_buffers(batch.column(1))
            for first, last in text_arrays.slices(bounds):
                sets = list(text_arrays.shingle_sets(data, bounds[first : last + 1], shingle_words))
                found = [_prefix(shingles, counts.value, percent) for shingles in sets]
                # Texts that share m shingles of prefixes made for m matches also share one of those made for one.
                firsts = [prefix[: len(prefix) - matches + 1] for prefix, matches in found]
                short = [np.unique(prefix.astype(np.uint32)) for prefix, _ in found]
                ends = np.cumsum([0, *map(len, firsts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array([len(shingles) for shingles in sets], pa.int64()),
                        pa.array([_node(shingles) if len(shingles) else None for shingles in sets], pa.int64()),
                        pa.array([prefix.tobytes() for prefix in short], pa.binary()),
                        pa.ListArray.from_arrays(ends, np.concatenate(firsts).view(np.int64)),
                    ],
                    names=["id", "n_shingles", "node", "prefix", "firsts"],
                )

    schema = "id long, n_shingles long, node long, prefix binary, firsts array<long>"
    entries = saved(texts.mapInArrow(prefixes, schema), "prefixes")
    keyed = entries.where("node is not null")
    postings = keyed.select("node", F.explode("firsts").alias("shingle")).repartition("shingle")
    first = postings.groupBy("shingle").agg(F.min("node").alias("group"), F.max("node").alias("last")).where("group < last")
    sizes = keyed.select("node", "n_shingles").distinct()
    members = saved(postings.join(first, "shingle").select("group", "node").distinct().join(sizes, "node"), "members")

    def share_enough(rows: pa.Table) -> pa.Table:
        prefixes = [np.frombuffer(x, dtype=np.uint32) for x in rows["prefix"].to_pylist()]
        sizes, common = rows["n_shingles"].to_numpy(), _shared(prefixes)
        # Where one of two prefixes ends first, all that its text shares up to there is in both prefixes.
        unseen = sizes - np.array([len(prefix) for prefix in prefixes])
        most = np.minimum(common + np.maximum(unseen[:, None], unseen[None, :]), np.minimum(sizes[:, None], sizes[None, :]))
        enough = (common > 0) & ((100 + percent) * most >= percent * (sizes[:, None] + sizes[None, :]))
        np.fill_diagonal(enough, False)
        return rows.select(["group", "low", "high", "node"]).filter(pa.array(enough.any(axis=1)))

    blocks = ["group", "low", "high"]
    one_each = keyed.select("node", "n_shingles", "prefix").dropDuplicates(["node"])
    candidates = saved(
        block_pairs(_with_similar_sizes(members, percent), "group", "node").join(one_each, "node").groupBy(blocks).applyInArrow(share_enough, "group long, low int, high int, node long"),
        "candidates",
    )
    wanted = spark.sparkContext.broadcast(_filter(candidates.select("node")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_arrays.string_buffers(batch.column(0))
            for low, high in text_arrays.slices(bounds):
                rows = [(_node(s), s) for s in text_arrays.shingle_sets(data, bounds[low : high + 1], shingle_words) if len(s)]
                rows = [(node, s.tobytes()) for node, s in rows if wanted.value[(node % FILTER_BITS) >> 3] >> (node & 7) & 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([node for node, _ in rows], pa.int64()), pa.array([s for _, s in rows], pa.binary())],
                    names=["node", "shingles"],
                )

    def verify(rows: pa.Table) -> pa.Table:
        shingles = [np.frombuffer(x, dtype=np.uint64) for x in rows["shingles"].to_pylist()]
        sizes, common = np.array([len(s) for s in shingles]), _shared(shingles)
        similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(similar, False)
        a, b = spanning_links(similar)
        nodes = rows["node"].to_numpy()
        return pa.table({"a": nodes[a], "b": nodes[b]})

    contents = texts.select("text").mapInArrow(sets, "node long, shingles binary").dropDuplicates(["node"])
    links = candidates.join(contents, "node").groupBy(blocks).applyInArrow(verify, "a long, b long")
    components = connected_components(links)
    nodes = keyed.groupBy("node").agg(F.min("id").alias("least")).join(components, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = nodes.join(least, "component").select("node", "component_id")
    return entries.join(named, "node", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
