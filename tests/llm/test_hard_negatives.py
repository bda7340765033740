"""Hard negatives against brute force, with ties, copies, odd vectors and rare labels."""

from __future__ import annotations

import numpy as np
import pytest

from tillsight.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, id string"


def _brute_force(points: np.ndarray, labels: list[int], anchors: range, positives: int = 5, negatives: int = 10) -> set[tuple]:
    whole = np.floor(points.astype(np.float64) * 256).astype(np.int64)
    expected = set()
    for anchor in anchors:
        scores = whole @ whole[anchor]
        order = sorted(range(len(points)), key=lambda k: (-scores[k], k))
        for positive in [k for k in order if labels[k] == labels[anchor] and k != anchor][:positives]:
            fits = lambda k: 30 * scores[positive] <= 100 * scores[k] <= 90 * scores[positive]
            chosen = [k for k in order if labels[k] != labels[anchor] and fits(k)][:negatives]
            expected |= {(anchor, positive, rank, k, scores[positive], scores[k]) for rank, k in enumerate(chosen, 1)}
    return expected


def _table(spark, points, labels):
    odd = [(None, 1), ([float("nan")] * 8, 1), ([None, *[1.0] * 7], 1), ([float("inf")] * 8, 1), ([], 1), ([1.0] * 8, None)]
    rows = [(k, [float(x) for x in point], label, 3, "x") for k, (point, label) in enumerate(zip(points, labels))]
    rows += [(10_000 + 20 * k, vector, label, 3, "x") for k, (vector, label) in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block_rows", [100, 16_384])
def test_negatives_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "FIRST_PLACES", 4)
    random = np.random.default_rng(block_rows)
    points = random.normal(size=(600, 8)).astype(np.float32)
    points[100:250] = points[0]  # a large group of copies, in all labels
    points[250:300] = np.round(points[250:300])  # many equal scores
    points[300] = 0
    labels = [int(k) for k in random.integers(0, 4, 600)]
    labels[20] = 99  # the only row of its label
    found = hard_negatives.mine_hard_negatives(_table(spark, points, labels), "id % 20 = 0")
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    rows = [tuple(row) for row in found.collect()]
    expected = _brute_force(points, labels, range(0, 600, 20))
    assert len(rows) == len(expected) and set(rows) == expected


def test_search_stops_before_it_has_read_all_rows():
    random = np.random.default_rng(2)
    points = np.floor(random.normal(size=(5000, 3)) * 256).astype(np.int64)

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, rows):
            if isinstance(rows, np.ndarray):
                Counted.read += len(rows)
            return np.asarray(self)[rows]

    lists = hard_negatives.SortedLists(np.arange(5000), points)
    lists.points = lists.points.view(Counted)
    [(at, scores)] = lists.search(points[7], [(-np.inf, np.inf)], 5, np.ones(5000, dtype=bool))
    exact = points @ points[7]
    assert at.tolist() == np.lexsort((np.arange(5000), -exact))[:5].tolist() and scores.tolist() == exact[at].tolist()
    assert Counted.read < 2500


def test_tables_without_anchors_or_positives(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), "id % 20 = 0").count() == 0
    lonely = _table(spark, np.ones((3, 8), np.float32), [1, 2, 3])
    assert hard_negatives.mine_hard_negatives(lonely, "id = 0").count() == 0
    assert hard_negatives.mine_hard_negatives(lonely, "id = 77").count() == 0
