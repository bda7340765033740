"""Hard negatives by the threshold algorithm: rows of other labels that are almost as similar to an anchor as its positives.

Rows lie in blocks. A block has one sorted list per dimension, and an anchor reads every list from the end at which
its own component makes scores high. No row that it hasn't met yet can score more than the sum over the places it has
reached, the threshold. Rows met in any list are scored exactly, in whole numbers, and reading stops once the
threshold lies strictly below the last score that is wanted. Blocks are independent; their few best rows are merged.

The first search finds each anchor's positives. Their scores give the windows in which the second one looks for
negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.storage import saved

#: Rows of a block, and anchors that are compared with it in one go.
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 256
#: The first places read in each list; every later step reads twice as far.
FIRST_PLACES = 64
#: Components are multiplied by this and rounded down, so that scores are exact.
STEPS = 256


class SortedLists:
    """Rows as whole numbers, with their places in ascending order of each dimension."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids = ids
        largest = float(np.abs(points).max(initial=0))
        # Doubles multiply fastest, and are exact up to 2**53.
        self.points = points.astype(np.float64) if largest**2 * points.shape[1] < 2**53 else points
        self.order = np.argsort(points, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(self.points.T, self.order, axis=1)

    def search(self, anchor: np.ndarray, wanted: list[tuple[float, float]], most: int, allowed: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each wanted (least, greatest) score, the places and scores of the ``most`` best allowed rows in between.

        Better rows come first, and equal ones by id.
        """
        anchor = anchor.astype(self.points.dtype)
        # The last wanted row of a window scores at most its greatest score, so no threshold above that can end the search.
        end = min((greatest for least, greatest in wanted if least <= greatest), default=-np.inf)
        rows, used = len(self.ids), np.flatnonzero(anchor)
        rising = anchor[used] > 0
        places = min(FIRST_PLACES, rows) if len(used) else rows
        seen = np.zeros(rows, dtype=bool)
        scores = np.zeros(rows, dtype=self.points.dtype)
        while True:
            reached = np.where(rising, self.sorted[used, rows - places], self.sorted[used, places - 1])
            threshold = reached @ anchor[used] if places < rows else -np.inf
            if threshold >= end > -np.inf:
                places = min(2 * places, rows)
                continue
            met = np.zeros(rows, dtype=bool) if places < rows else np.ones(rows, dtype=bool)
            if places < rows:
                met[self.order[used[rising], rows - places :]] = True
                met[self.order[used[~rising], :places]] = True
            new = np.flatnonzero(met & ~seen)
            scores[new] = self.points[new] @ anchor
            seen |= met
            open_rows = np.flatnonzero(seen & allowed)
            open_scores, found, done = scores[open_rows], [], True
            for least, greatest in wanted:
                inside = np.flatnonzero((open_scores >= least) & (open_scores <= greatest))
                if len(inside) > most:
                    last = -np.partition(-open_scores[inside], most - 1)[most - 1]
                    inside = inside[open_scores[inside] >= last]
                best = inside[np.lexsort((self.ids[open_rows[inside]], -open_scores[inside]))][:most]
                done &= least > greatest or threshold < (open_scores[best[-1]] if len(best) == most else least)
                found.append((open_rows[best], open_scores[best]))
            if done or places == rows:
                return found
            places = min(2 * places, rows)


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows in blocks of about ``size``, as one row of lists per block."""
    blocks = max(1, -(-rows.count() // size))
    item = F.struct("id", "label", "point")
    packed = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(item).alias("items"))
    return saved(packed.select("block", "items.id", "items.label", F.flatten("items.point").alias("points")), "blocks")


def _lists(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy(zero_copy_only=False)


def mine_hard_negatives(
    table: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each anchor and positive: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    ``is_anchor`` is a SQL condition on ``id``. A score is the inner product of two vectors whose components are
    multiplied by 256 and rounded down. An anchor's positives are the best other rows of its label; its negatives for
    one of them are the best rows of other labels whose score is ``least_percent`` to ``most_percent`` of the
    positive's. Ties go to the smaller id. All are returned if there are fewer than asked for, so a positive without
    negatives has no row. Rows with a null id, label or vector, and those with an empty vector or a null or non-finite
    component, take no part. Of rows that share an id one is an anchor, and none is its positive. Vectors must have one
    length, and scores must fit 64 bits.
    """
    spark = table.sparkSession
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = saved(
        table.where(F.coalesce(finite & (F.size(vector) > 0), F.lit(False)) & F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(
            F.col(id_column).cast("long").alias("id"),
            F.col(label_column).cast("string").alias("label"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS)).alias("point"),
        ),
        "whole-numbers",
    )
    blocks = _packed(rows, BLOCK_ROWS)
    blocks = blocks.repartition(max(blocks.count(), 1))
    anchors = saved(rows.where(is_anchor).dropDuplicates(["id"]), "anchors")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Positives of the anchors, or negatives of those that bring the windows for them."""
        number, lists, others = None, {}, {}
        for batch in batches:
            for row in range(len(batch)):
                if number != batch.column("block")[row].as_py():
                    number, lists, others = batch.column("block")[row].as_py(), {}, {}
                    ids, labels = _lists(batch, "id", row), _lists(batch, "label", row)
                    points = _lists(batch, "points", row).reshape(len(ids), -1)
                own_ids, own_labels = _lists(batch, "anchor_id", row), _lists(batch, "anchor_label", row)
                own_points = _lists(batch, "anchor_points", row).reshape(len(own_ids), -1)
                windows = batch.column("windows")[row].as_py() if "windows" in batch.schema.names else None
                found = []
                for k, (own, label) in enumerate(zip(own_ids.tolist(), own_labels)):
                    key = None if windows else label
                    if key not in lists:
                        members = np.flatnonzero(labels == label) if key else np.arange(len(ids))
                        lists[key] = members, SortedLists(ids[members], points[members])
                    members, searched = lists[key]
                    if not len(members):
                        continue
                    if windows:
                        wanted = [(-(-least_percent * p["score"] // 100), most_percent * p["score"] // 100) for p in windows[k]]
                        if label not in others:
                            others[label] = labels != label
                        best = searched.search(own_points[k], wanted, negatives, others[label])
                        found += [(own, p["id"], p["score"], searched.ids[at], scores) for p, (at, scores) in zip(windows[k], best)]
                    else:
                        [(at, scores)] = searched.search(own_points[k], [(-np.inf, np.inf)], positives, searched.ids != own)
                        found.append((own, None, None, searched.ids[at], scores))
                sizes = [len(each[3]) for each in found]
                ids_found, scores_found = ([each[part] for each in found] or [np.zeros(0)] for part in (3, 4))
                columns = [np.repeat(np.array([each[part] or 0 for each in found], dtype=np.int64), sizes) for part in range(3)]
                columns += [np.concatenate(ids_found).astype(np.int64), np.concatenate(scores_found).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["anchor_id", "positive_id", "positive_score", "id", "score"])

    result = "anchor_id long, positive_id long, positive_score long, id long, score long"

    def best(anchors: DataFrame, keys: list[str], most: int) -> DataFrame:
        """The best rows of all blocks for each key, with their rank."""
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
        found = blocks.crossJoin(anchors).mapInArrow(compare, result)
        return found.withColumn("rank", place).where(F.col("rank") <= most)

    asked = _packed(anchors, BLOCK_ANCHORS).select(
        F.col("block").alias("anchor_block"), F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("points").alias("anchor_points")
    )
    nearest = saved(best(asked, ["anchor_id"], positives), "positives")
    windows = nearest.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("windows"))
    item = F.struct("id", "label", "point", "windows")
    packed = (
        anchors.join(windows, F.col("id") == F.col("anchor_id"))
        .groupBy(F.pmod(F.xxhash64("id"), F.lit(max(1, -(-anchors.count() // BLOCK_ANCHORS)))).alias("anchor_block"))
        .agg(F.collect_list(item).alias("items"))
    )
    asked = saved(
        packed.select(
            "anchor_block",
            F.col("items.id").alias("anchor_id"),
            F.col("items.label").alias("anchor_label"),
            F.flatten("items.point").alias("anchor_points"),
            F.col("items.windows").alias("windows"),
        ),
        "windows",
    )
    return best(asked, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
