"""Vector operators against brute force, on small tables with unusable and repeated vectors."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from tillsight.llm import neighbours, vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int"


def _table(spark, points):
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15]]
    rows = [(k, [float(np.float32(x)) for x in point], 0) for k, point in enumerate(points)]
    return spark.createDataFrame(rows + [(10_000 + k, vector, 1) for k, vector in enumerate(odd)], SCHEMA)


def _points() -> np.ndarray:
    random = np.random.default_rng(3)
    points = random.normal(size=(300, 16))
    points[100:140] = points[0] + 0.05 * random.normal(size=(40, 16))
    points[200:220] = points[7]
    return points.astype(np.float32).astype(np.float64)


def test_nearest_neighbours_equal_brute_force(spark):
    points = _points()
    rows = neighbours.nearest_neighbours(_table(spark, points), "id % 50 = 0").collect()
    hits = 0
    for query in range(0, 300, 50):
        distances = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distances[query] = np.inf
        found = sorted((row.rank, row.vec_id, row.score) for row in rows if row.query_id == query)
        assert [rank for rank, _, _ in found] == list(range(1, 11))
        assert all(abs(distances[k] - score) < 1e-9 for _, k, score in found)
        hits += len({k for _, k, _ in found} & set(np.lexsort((np.arange(300), distances))[:10].tolist()))
    assert hits >= 54


def test_many_finds_of_a_query_are_merged_quickly(spark):
    """Comparing each of these finds with all others would take minutes."""
    finds = F.expr("transform(sequence(1, 200000), k -> struct(double(200000 - k div 4) as score, bigint(k div 4) as id))")
    began = time.monotonic()
    found = spark.range(1).select(finds.alias("found")).select(neighbours._nearest_finds("found", 10).alias("found")).first()["found"]
    assert [row.id for row in found] == list(range(50_000, 49_990, -1))
    assert time.monotonic() - began < 20


def test_neighbours_outside_of_large_tight_groups(spark, monkeypatch):
    # With one projection, even a narrow cell holds many rows that are far from a query.
    monkeypatch.setattr(neighbours, "PROJECTIONS", 1)
    random = np.random.default_rng(4)
    tight = np.repeat(random.normal(size=(30, 16)), 60, axis=0) + 0.05 * random.normal(size=(1800, 16))
    points = np.concatenate([random.normal(size=(1200, 16)), tight]).astype(np.float32).astype(np.float64)
    rows = neighbours.nearest_neighbours(_table(spark, points), "id % 60 = 0 and id < 1200").collect()
    hits = 0
    for query in range(0, 1200, 60):
        distances = ((points - points[query]) ** 2).sum(axis=1)
        distances[query] = np.inf
        hits += len({row.vec_id for row in rows if row.query_id == query} & set(np.argsort(distances)[:10].tolist()))
    assert hits >= 190


def test_few_vectors_are_all_found(spark):
    rows = neighbours.nearest_neighbours(_table(spark, _points()[:4]), "id = 2").orderBy("rank").collect()
    assert {row.vec_id for row in rows} == {0, 1, 3}
    assert neighbours.nearest_neighbours(spark.createDataFrame([], SCHEMA), "id = 2").count() == 0


def test_duplicate_vectors_equal_brute_force(spark):
    points = _points()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    component = np.arange(300)
    for _ in range(10):
        component = np.array([component[row].min() for row in links])
    got = {row.vec_id: (row.n_links, row.component_id, row.kept) for row in vector_duplicates.near_duplicate_vectors(_table(spark, points)).collect()}
    assert {k: got[k] for k in range(300)} == {k: (links[k].sum() - 1, component[k], component[k] == k) for k in range(300)}
    assert all(got[10_000 + k] == (0, 10_000 + k, True) for k in range(5))
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
