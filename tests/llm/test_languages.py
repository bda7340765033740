"""Language identification: codewords, held-out accuracy on made-up languages, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import languages

SCHEMA = "doc_id long, text string, lang string, score string, learn string"


def _text(language: int, seed: int, words: int = 60) -> str:
    """Text in a made-up language, whose words are built from 30 syllables of its own choice."""
    own, draw = random.Random(language), random.Random(seed)
    syllables = [own.choice("bcdfghklmnprstvz") + own.choice("aeiouyéü") + own.choice(["", "n", "r", "s"]) for _ in range(30)]
    return " ".join("".join(draw.choice(syllables) for _ in range(draw.randint(1, 4))) for _ in range(words))


@pytest.mark.parametrize("count", [1, 2, 4, 5, 12, 60])
def test_codewords_differ(count):
    code = languages.codewords(count)
    assert set(np.unique(code)) <= {-1.0, 1.0}
    different = (code[:, None, :] != code).sum(axis=2)[~np.eye(count, dtype=bool)]
    assert different.min(initial=99) >= (1 if count == 2 else 2 if count < 5 else 8)


@pytest.mark.parametrize("count", [3, 9])
def test_held_out_texts_get_their_language(spark, count):
    rows = [(k, _text(k % count, k), f"l{k % count}", "x", "y") for k in range(900)]
    found = languages.predict_languages(spark.createDataFrame(rows, SCHEMA), learn_from=F.col("doc_id") % 7 != 0).collect()
    held_out = [row for row in found if row.doc_id % 7 == 0]
    assert np.mean([row.lang_pred == rows[row.doc_id][2] for row in held_out]) >= 0.99
    assert all(0 <= row.score <= 1 for row in found)


def test_a_rare_language_is_learnt_beside_a_frequent_one_and_wrong_labels(spark):
    frequent = [(k, _text(0, k), "l0" if k % 20 else "l1", "x", "y") for k in range(2000)]
    rare = [(5000 + k, _text(1, 5000 + k), "l1", "x", "y") for k in range(400)]
    found = languages.predict_languages(spark.createDataFrame(frequent + rare, SCHEMA)).collect()
    right = [row.lang_pred == ("l1" if row.doc_id >= 5000 else "l0") for row in found]
    assert np.mean(right) >= 0.97


def test_odd_rows(spark):
    mixed = " ".join(a for k in range(20) for a in (_text(0, k, 3), _text(1, k, 3)))
    odd = [None, "", "  ", "12 345 !?", _text(0, 7), _text(0, 7), _text(1, 8, 30_000), "ß", mixed]
    rows = [(k, _text(k % 2, k), f"l{k % 2}", "x", "y") for k in range(200)] + [(1000 + k, text, None, "x", "y") for k, text in enumerate(odd)]
    rows += [(None, None, "l1", "x", "y"), (None, _text(1, 3), "l1", "x", "y")]
    found = languages.predict_languages(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {row.doc_id: row.lang_pred for row in found}
    assert len(found) == len(rows)
    assert [got[1000 + k] for k in range(7)] == ["und"] * 4 + ["l0", "l0", "l1"]
    assert got[1007] in ("l0", "l1")
    assert sorted(row.lang_pred for row in found if row.doc_id is None) == ["l1", "und"]


def test_nothing_to_learn_from(spark):
    unlabelled = spark.createDataFrame([(1, "some text", None, "x", "y"), (2, None, "en", "x", "y")], SCHEMA)
    assert [(row.lang_pred, row.score) for row in languages.predict_languages(unlabelled).collect()] == [("und", 0.0)] * 2
    assert languages.predict_languages(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([(1, "some text", "en", "x", "y")], SCHEMA)
    assert languages.predict_languages(one).first().lang_pred == "en"
