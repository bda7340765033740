"""Secrets in texts: fixed patterns, and literals that source or configuration text assigns to telling names.

Besides three plain patterns, the scan reads assignments anywhere in a line (``name = literal``, ``{"name": "literal"}``,
``call(name="literal")``, ``name := other_name + "literal"``), follows names to the literals they stand for, and scores
each literal by the names that finally receive it. A literal whose target name speaks of credentials is reported where
it is written.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of the fixed patterns, in the order in which spans that start together are listed; "named" comes last.
PATTERN_KINDS = ("assign", "access", "hex")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

_LINE = re.compile(r"^.*[:=].*$", re.M)
#: Pieces of a line: a name that is assigned to, a quoted literal, a bracket, a separator, or a bare word.
_PIECE = re.compile(
    r"""(?<![\w$.?-])(?<!\?\x20)(?P<quote>["']?)(?P<name>[A-Za-z_$][\w$.-]{0,99})(?P=quote)[ \t]*(?::=|=(?!=)|:(?![:/=]))"""
    r"""|"(?P<double>[^"\n]*)"|(?<!\w)'(?P<single>[^'\n]*)'|(?P<open>[(\[{])|(?P<close>[)\]}])|(?P<end>[,;])|(?P<join>\+)|(?P<bare>[^\s,;+"'()\[\]{}]+)""",
    re.A,
)
_OPERATOR = re.compile(r"\W+|or|and|if|else|new|await", re.A)
#: Words that a declaration may begin with.
_DECLARING = {"export", "const", "let", "var", "final", "static", "public", "private", "String"}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: How strongly a part of a name says that its value is a credential. A literal is reported from 1.0 on.
NAME_SCORES = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 1.0, "credentials": 1.0,
    "token": 0.8, "apikey": 1.0, "pass": 0.7, "private": 0.5, "key": 0.5, "auth": 0.5, "api": 0.4, "access": 0.4,
    "signing": 0.5, "encryption": 0.5, "client": 0.2, "session": 0.3, "bearer": 0.7,
}


def _literal_score(literal: str) -> float:
    """Long literals without blanks that mix letters and digits look like credentials."""
    if len(literal) < 8 or any(c.isspace() for c in literal):
        return -1.0
    return 0.3 * any(c.isdigit() for c in literal) + 0.1 * (len(set(literal)) >= 8) - 0.2


class _Assignments:
    """The names that a text assigns to, with the literals, other names and nested assignments that each receives."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.weights: list[float] = []
        self.literals: list[list[tuple[int, int]]] = []
        self.sources: list[list[int]] = []
        self.latest: dict[str, int] = {}
        for line in _LINE.finditer(text):
            self._read(*line.span())

    def _read(self, start: int, end: int) -> None:
        """Read a line, or a quoted literal that holds assignments itself."""
        # Open assignments, each with its depth in brackets, whether it began the line, and whether its value is complete.
        depth, targets, named = 0, [], []
        first = True
        for piece in _PIECE.finditer(self.text, start, end):
            kind = piece.lastgroup
            if kind == "name":
                while targets and targets[-1][1] >= depth and targets[-1][3] is not None:
                    targets.pop()
                number = len(self.weights)
                self.weights.append(sum(NAME_SCORES.get(part.lower(), 0.0) for part in set(_NAME_PARTS.findall(piece["name"]))))
                self.literals.append([])
                self.sources.append([])
                if targets:
                    self.sources[targets[-1][0]].append(number)
                    targets[-1][3] = targets[-1][3] or False
                targets.append([number, depth, first and not depth, None])
                named.append((piece["name"], number))
                continue
            if kind == "open":
                depth += 1
            elif kind == "close":
                depth -= 1
                while targets and targets[-1][1] > depth:
                    targets.pop()
            elif kind == "end":
                while targets and targets[-1][1] >= depth and (piece["end"] == ";" or not targets[-1][2]):
                    targets.pop()
            elif kind == "join" or kind == "bare" and _OPERATOR.fullmatch(piece["bare"]):
                if targets:
                    targets[-1][3] = targets[-1][3] and False
            else:
                if kind != "bare" and _LINE.search(piece[kind]):
                    self._read(*piece.span(kind))
                if targets and targets[-1][3] and targets[-1][1] == depth and not targets[-1][2]:
                    targets.pop()  # a blank ended the value
                if targets:
                    self._receive(targets[-1], piece, kind)
            first = first and (bool(targets) or piece[0] in _DECLARING)
            if kind == "end" and piece["end"] == ";":
                # A name stands for its new value from the next statement on.
                self.latest.update(named)
                named = []
        self.latest.update(named)

    def _receive(self, target: list, piece: re.Match, kind: str) -> None:
        value, begun = piece[kind], target[3] is not None
        target[3] = True
        if kind == "bare" and value in self.latest:
            self.sources[target[0]].append(self.latest[value])
        elif kind != "bare" or not (value[0].isalpha() or value[0] in "_$"):
            self.literals[target[0]].append(piece.span(kind))
        elif not begun and any(c.isdigit() for c in value) and self.text[piece.end() : piece.end() + 1] not in ("(", "["):
            # Configuration files write literals without quotes.
            self.literals[target[0]].append(piece.span(kind))

    def telling(self) -> set[tuple[int, int]]:
        """Places of the literals that reach a telling name, each judged by the most telling one."""
        found, seen = set(), set()
        for top in sorted((k for k, weight in enumerate(self.weights) if weight), key=lambda k: -self.weights[k]):
            reached = [top]
            while reached:
                if (k := reached.pop()) not in seen:
                    seen.add(k)
                    reached += self.sources[k]
                    found |= {place for place in self.literals[k] if self.weights[top] + _literal_score(self.text[slice(*place)]) >= 1.0}
        return found


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then kind; places count characters, ends are exclusive."""
    if not text:
        return []
    spans = [("hex", *found.span()) for found in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *found.span()) for found in _ACCESS.finditer(text) if len(found[0]) >= 20]
    if "=" in text or ":" in text:
        spans += [("assign", *found.span()) for found in _ASSIGN.finditer(text) if len(found[1]) >= 6]
        base = sorted((start, end) for _, start, end in spans)
        furthest = [0, *accumulate((end for _, end in base), max)]
        starts = [start for start, _ in base]
        spans += [("named", a, b) for a, b in _Assignments(text).telling() if furthest[bisect_right(starts, a)] < b]
    order = {kind: k for k, kind in enumerate((*PATTERN_KINDS, "named"))}
    return sorted(spans, key=lambda span: (span[1], order[span[0]], span[2]))


def secret_spans(text: Column) -> Column:
    """All secrets of a text as an array of (kind, start, end); null and empty texts have none."""

    @F.arrow_udf(SPANS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(x.as_py())] for x in texts], kind)

    return scan(text)


def redact_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each secret in the texts by ``<secret>``; overlapping secrets become one. Null texts stay null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if (text := x.as_py()) is None else _redacted(text) for x in texts], pa.string())

    return documents.withColumn(text_column, redact(F.col(text_column)))


def _redacted(text: str) -> str:
    parts, at = [], 0
    for _, start, end in find_spans(text):
        if start >= at:
            parts += [text[at:start], "<secret>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
