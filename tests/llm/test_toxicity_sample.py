"""Which labelled texts the toxicity model learns from."""

from __future__ import annotations

import random

from tillsight.llm import toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "sta", "tor", "vel") for b in ("n", "ra", "sil", "dem", "po", "gu")]


def _prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


def test_thousands_of_copies_of_one_text_leave_room_for_others(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_TEXTS", 150)
    # "zugrobb" is a made-up insult.
    toxic = [_prose(k, 40) + " zugrobb " + _prose(k + 500, 20) for k in range(300)]
    texts = [_prose(1)] * 3000 + [_prose(k + 1000) for k in range(3000)] + toxic + [None, ""]
    documents = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(k, int("zugrobb" in (text or ""))) for k, text in enumerate(texts)] + [(99_999, 1), (None, 0), (5, None)], "doc_id long, toxic int")
    sample = toxicity.draw_labelled_texts(documents, labels).collect()
    drawn = {kind: [row for row in sample if row.toxic == kind] for kind in (0, 1)}
    assert 60 < len(drawn[1]) <= 150 and 60 < len(drawn[0]) <= 150
    assert len({row.text for row in drawn[0]}) > 25
    assert round(sum(row.stands_for for row in drawn[0])) == 6000 and round(sum(row.stands_for for row in drawn[1])) == 300
    scored = toxicity.score_toxicity(documents, toxicity.draw_labelled_texts(documents, labels)).select("doc_id", "toxicity").collect()
    right = [(row.toxicity >= 0.3) == (6000 <= row.doc_id < 6300) for row in scored]
    assert sum(right) >= 0.98 * len(right)


def test_the_sample_is_bounded_by_characters_too(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_CHARACTERS", 5_000)
    documents = spark.createDataFrame([(k, "ab " * (100 if k else 100_000)) for k in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(60)], "doc_id long, toxic int")
    assert sum(len(row.text) for row in toxicity.draw_labelled_texts(documents, labels).collect()) <= 5_000
