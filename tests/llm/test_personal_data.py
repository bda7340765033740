"""Personal data in whole documents against plain regular expressions, and which words reveal an identifier."""

from __future__ import annotations

import hashlib
import os
import re

from tillsight.llm import personal_data, queries


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda value: all(int(part) <= 255 for part in value.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda value: _luhn(re.sub("[^0-9]", "", value))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: 9 <= len(re.sub("[^0-9]", "", value)) <= 15),
}


def _base_spans(text: str) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in PATTERNS.items() for m in re.finditer(pattern, text) if valid(m[0])]


def test_report_equals_plain_patterns_on_stored_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.personal_data_in_texts(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = _base_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(span.startswith(kind) for span in expected) for kind in PATTERNS]
        assert row.spans.split(",")[: len(expected)] == (expected or [""])[: len(expected)]


def test_words_reveal_identifiers_if_little_else_follows_them(spark):
    # All addresses and identifiers are made up for the test. "of the" stands before addresses, but mostly before words.
    long = "x" * 200
    texts = [f"{lead} someone{k}@example.org" for k in range(4) for lead in ("of the", f"contact\n  {long}")]
    texts += ["the colour of the sky and of the sea, of the hills and of the woods"] * 3
    texts += ["of the AB12345", f"contact {long} CD12345", f"contact {long}   EF12345."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "linked"] for r in personal_data.find_personal_data(rows).collect()}
    assert [found[k] for k in range(11, 14)] == [[], ["CD12345"], ["EF12345"]]


def test_only_words_that_may_reveal_something_are_counted_in_all_texts(spark, monkeypatch):
    # All addresses and identifiers are made up for the test.
    lines = [f"{lead} someone{k}@example.org" for k in range(4) for lead in ("of the", "written to", "passport no")]
    texts = spark.createDataFrame([(k, line) for k, line in enumerate(lines + ["of the hills and of the woods"] * 2000)], "id long, text string")
    identifiers = [(lead, True) for lead in ("of the", "written to", "passport no")] * 4
    matches = spark.createDataFrame([*identifiers, ("of the", False), ("passport no", False)], "pattern string, seed boolean")
    kept = []

    def saved(rows, name):
        kept.append(sorted(row.pattern for row in rows.collect()))
        return rows

    monkeypatch.setattr(personal_data, "saved", saved)
    found = personal_data._telling_patterns(matches.select("pattern").distinct(), matches, texts)
    assert kept == [["of the", "passport no"], ["passport no"], ["passport no"]]
    assert [row.pattern for row in found.collect()] == ["passport no"]


def test_places_in_a_text_with_thousands_of_finds(spark):
    text = " ".join(f"word {k} mail a{k}@b.org" for k in range(3000))  # made-up addresses
    spans = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert [f"{s.kind}:{s.start}:{s.end}" for s in spans] == _base_spans(text)
