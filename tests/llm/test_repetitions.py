"""Periodic runs against a brute-force search, and on rows with nulls, blanks, repeats and clashing columns."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tillsight.llm import queries, repetitions, text_arrays

SCHEMA = "doc_id long, text string, runs int, collapsed string, id string"


def _brute_force(words: list, least_length: int, least_exponent: int) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // least_exponent + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            run = words[start : at + q]
            smallest = next(p for p in range(1, q + 1) if run[p:] == run[:-p])
            if len(run) >= max(least_length, least_exponent * q) and smallest == q:
                found.append((start, len(run), q))
            at = max(at, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _words(draw: random.Random) -> list[str]:
    words: list[str] = []
    while len(words) < draw.randint(0, 80):
        piece = [draw.choice("abcd") for _ in range(draw.randint(1, 7))]
        words += piece * draw.choice([1, 1, 2, 4, 6])
    return words


@pytest.mark.parametrize(("least_length", "least_exponent"), [(6, 4), (2, 2)])
def test_runs_equal_brute_force(least_length, least_exponent):
    draw = random.Random(least_length)
    texts = [_words(draw) for _ in range(1500)]
    data, bounds = text_arrays.string_buffers(pa.array([" ".join(words) for words in texts]))
    found = list(repetitions.text_runs(data, bounds, least_length, least_exponent))
    for words, (split, runs) in zip(texts, found, strict=True):
        assert [word.decode() for word in split] == words
        assert runs == _brute_force(words, least_length, least_exponent)
        assert repetitions.find_runs(words, least_length, least_exponent) == runs


def test_texts_collapse_to_one_period(spark):
    texts = [None, "", " \n ", "Ho ho ho ho ho ho ho", "x\ty z  x y z x y z\nx y z x w", "a b c d e f g", "é" + " ü ö" * 5]
    rows = [(k, text, 1, "x", "y") for k, text in enumerate(texts)] + [(3, texts[3], 1, "x", "y"), (None, texts[3], 1, "x", "y")]
    found = repetitions.find_periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {row.doc_id: ([tuple(run) for run in row.runs], row.collapsed) for row in found}
    assert len(found) == len(rows)
    assert got[0] == got[1] == got[2] == ([], "")
    assert got[3] == got[None] == ([(1, 6, 1)], "Ho ho")
    assert got[4] == ([(0, 13, 3)], "x y z w")
    assert got[5] == ([], texts[5])
    assert got[6] == ([(1, 10, 2)], "é ü ö")
    assert repetitions.find_periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_very_long_text_is_searched_as_a_whole(spark):
    cycle = [f"w{k}" for k in range(40_000)]
    text = " ".join(["start", *cycle * 5, "end"])
    row = repetitions.find_periodic_runs(spark.createDataFrame([(1, text, 1, "x", "y")], SCHEMA)).first()
    assert [tuple(run) for run in row.runs] == [(1, 200_000, 40_000)]
    assert row.collapsed == " ".join(["start", *cycle, "end"])


def test_report_describes_the_longest_run(spark):
    documents = spark.createDataFrame([(1, "a b a b a b a b a b c c c c c c", 1, "x", "y"), (2, None, 1, "x", "y")], SCHEMA)
    one, none = queries.periodic_run_report(documents).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 10, 2, 5000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 and len(none.runs_sha256) == 64
