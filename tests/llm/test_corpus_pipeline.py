"""The whole corpus pipeline on odd rows, and its stages' effect on the documents they are for."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, quality string, mix_row int"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "sta", "tor", "vel") for b in ("n", "ra", "sil", "dem", "po", "gu")]


def _prose(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("." if k % 9 == 8 else "") for k in range(words))


def test_stages_in_order(spark, scratch):
    # The password is made up for the test.
    texts = [*(_prose(k) for k in range(60)), _prose(3), _prose(3) + " end", _prose(80) + " password = zzqk39dmx02lzp", None, "", "  "]
    texts += [_prose(k).upper().replace(" ", "!! ") for k in range(100, 110)]
    rows = [(k if k % 13 else None, text, "en", "ab"[k % 2] if k % 5 else None, 1, "r", "q", 5) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, scratch), "stage")
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")]
        seen[name] = [tuple(row) for row in docs.collect()]
        assert all(row[2] == "en" and row[4:] == (1, "r", "q", 5) for row in seen[name])
    good, single, hidden, mixed = ([row[1] for row in found] for found in seen.values())
    assert sorted(good, key=str) == sorted(texts[:66], key=str)
    assert sorted(single, key=str) == sorted([*texts[:60], *texts[62:66]], key=str)
    assert [text for text in hidden if text and "zzqk39" in text] == [] and len(hidden) == len(single)
    assert set(mixed) <= {text for text in hidden if text and text.strip()}
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == ["doc_id", "n_tokens", "token_ids"]
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in result.collect())


def test_an_empty_corpus(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
