"""Language identification by error-correcting output codes.

Every language has a codeword, and the codewords differ in many bits. One linear classifier over hashed character
trigrams predicts each bit. A text gets the language whose codeword is nearest to the predicted bits; a bit's loss counts
by how well its classifier knows that language, so a few wrong bits are outvoted. If a second language is
almost as near, the answer is flagged as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm import text_arrays

#: Answer for texts without letters.
UNDETERMINED = "und"
#: Trigrams are hashed into this many features.
FEATURES = 1 << 11
#: The classifiers learn from about this many texts in all, evenly drawn from the languages.
TRAINING_TEXTS = 3_000
#: Share of all languages' likelihood below which the best one is ambiguous.
CLEAR_SHARE = 0.6

#: Capitals count as small letters; digits, marks and blanks all separate words alike.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[65:91] += 32
_LETTERS[[*range(65), *range(91, 97), *range(123, 128)]] = 0


def trigrams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed trigram that starts at each byte of the given texts; a text is followed by blanks."""
    first = _LETTERS[data[int(bounds[0]) : int(bounds[-1])]]
    ends = (bounds[1:] - bounds[0])[np.diff(bounds) > 0] - 1
    second = np.append(first[1:], np.uint32(0))
    second[ends] = 0
    third = np.append(second[1:], np.uint32(0))
    third[ends] = 0
    codes = (first << np.uint32(16) | second << np.uint32(8) | third) * np.uint32(0x9E3779B1)
    return codes >> np.uint32(32 - FEATURES.bit_length() + 1)


def trigram_shares(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per text: how often each hashed trigram occurs in it, as a share of its bytes."""
    sizes = np.diff(bounds)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(owners * FEATURES + trigrams(data, bounds), minlength=len(sizes) * FEATURES)
    return (counts.reshape(len(sizes), FEATURES) / np.maximum(sizes, 1)[:, None]).astype(np.float32)


def codewords(languages: int, seed: int = 3) -> np.ndarray:
    """A row of +1 and -1 per language. Few languages get every possible split of them, many get the best of some random codes."""
    if languages <= 5:
        splits = np.arange(1, max(2, 1 << (languages - 1)))
        return 1.0 - 2 * (splits >> np.arange(languages)[:, None] & 1)
    random, best, distance = np.random.default_rng(seed), None, -1.0
    for _ in range(100):
        code = random.choice([-1.0, 1.0], (languages, math.ceil(10 * math.log2(languages))))
        nearest = -float(np.max(code @ code.T - 2 * code.shape[1] * np.eye(languages)))
        if best is None or nearest > distance:
            best, distance = code, nearest
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    trust: np.ndarray  # how much each bit counts for each language; a language's bits sum to their number
    weights: np.ndarray  # trigrams x bits
    offsets: np.ndarray

    def shares(self, margins: np.ndarray) -> np.ndarray:
        """Likelihood of each language given the bits' margins, as shares of one."""
        losses = np.logaddexp(0, -margins[:, None, :] * self.code) * self.trust
        likelihood = np.exp(losses.sum(axis=2).min(axis=1, keepdims=True) - losses.sum(axis=2))
        return likelihood / likelihood.sum(axis=1, keepdims=True)

    def margins(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Signed certainty of each bit for each text; all texts must hold something."""
        found = self.weights[trigrams(data, bounds)]
        sums = np.add.reduceat(found, bounds[:-1] - bounds[0], axis=0, dtype=np.float64)
        return sums / np.diff(bounds)[:, None] + self.offsets


def fit_languages(shares: np.ndarray, languages: list[str], passes: int = 150) -> LanguageModel:
    """Fit one logistic classifier per bit of the codewords, all at once, by accelerated gradient steps."""
    names, owners = np.unique(np.array(languages, dtype=object), return_inverse=True)
    code = codewords(len(names))
    sides = code[owners]
    scale = 1 / np.sqrt(np.mean(shares**2, axis=0) + 1e-8)
    inputs = np.column_stack([shares * scale, np.ones(len(shares))]).astype(np.float32)
    step = 4 / max(1e-9, float(np.linalg.norm(inputs @ (inputs.T @ np.ones(len(inputs), np.float32))) / math.sqrt(len(inputs))))
    weights = speed = np.zeros((inputs.shape[1], code.shape[1]), dtype=np.float32)
    for _ in range(passes):
        ahead = weights + 0.9 * speed
        pull = sides / (1 + np.exp(np.clip(sides * (inputs @ ahead), -50, 50)))
        speed = 0.9 * speed + step * (inputs.T @ pull.astype(np.float32) - 1e-3 * ahead)
        weights = weights + speed
    right = (inputs @ weights) * sides > 0
    trust = np.stack([right[owners == k].mean(axis=0) for k in range(len(names))]) + 1e-3
    trust *= code.shape[1] / trust.sum(axis=1, keepdims=True)
    return LanguageModel(names.tolist(), code, trust, weights[:-1] * scale[:, None].astype(np.float32), weights[-1].astype(np.float64))


def _training_shares(documents: DataFrame) -> tuple[np.ndarray, list[str]]:
    """Trigram shares of a sample with about as many texts of each language; they are counted where the texts lie."""
    counts = {row.lang: row["count"] for row in documents.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return np.zeros((0, FEATURES), np.float32), []
    each = max(1, TRAINING_TEXTS // len(counts))
    ranges = 1 << 30
    limits = documents.sparkSession.createDataFrame(
        [(lang, min(ranges, math.ceil(1.1 * each / count * ranges) + ranges // count)) for lang, count in counts.items()], "lang string, below long"
    )
    drawn = documents.join(F.broadcast(limits), "lang").where(F.pmod(F.xxhash64("id", "text"), F.lit(ranges)) < F.col("below"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_arrays.string_buffers(batch.column(1))
            for first, last in text_arrays.slices(bounds):
                shares = trigram_shares(data, bounds[first : last + 1])
                packed = pa.array([row.tobytes() for row in shares], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), packed], names=["lang", "shares"])

    rows = drawn.select("lang", "text").mapInArrow(count, "lang string, shares binary").limit(2 * TRAINING_TEXTS + len(counts)).toArrow()
    shares = np.frombuffer(b"".join(rows["shares"].to_pylist()), dtype=np.float32).reshape(-1, FEATURES)
    return shares, rows["lang"].to_pylist()


def predict_languages(
    documents: DataFrame, learn_from: Column | None = None, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """The language of every whole text: one row (id, lang_pred, score, ambiguous) per input row.

    The classifiers learn from texts whose language is given, of the rows for which ``learn_from`` holds (default:
    all). ``score`` is the language's share of the likelihood, 0 to 1. Null texts and those without a letter get
    ``und`` with score 0, and so do all texts if there is nothing to learn from. Rows with equal or null ids are kept
    as they are; other columns of the input are ignored.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
        F.col(language_column).alias("lang"),
        F.coalesce(F.lit(True) if learn_from is None else learn_from, F.lit(False)).alias("learn"),
    )
    shares, languages = _training_shares(texts.where("learn and lang is not null and text <> ''").select("id", "text", "lang"))
    model = documents.sparkSession.sparkContext.broadcast(fit_languages(shares, languages) if languages else None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_arrays.string_buffers(batch.column(1))
            for first, last in text_arrays.slices(bounds):
                names, scores = np.full(last - first, UNDETERMINED, dtype=object), np.zeros(last - first)
                known = np.flatnonzero(batch.column(2).slice(first, last - first).to_numpy(zero_copy_only=False).astype(bool))
                if len(known) and model.value:
                    full = bounds[first : last + 1][np.append(np.diff(bounds[first : last + 1]) > 0, True)]
                    places = np.searchsorted(full, bounds[first:last][known])
                    found = model.value.shares(model.value.margins(data, full))[places]
                    names[known] = np.array(model.value.languages, dtype=object)[found.argmax(axis=1)]
                    scores[known] = found.max(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(names, pa.string()),
                        pa.array(scores, pa.float64()),
                        pa.array((scores > 0) & (scores < CLEAR_SHARE)),
                    ],
                    names=["id", "lang_pred", "score", "ambiguous"],
                )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = texts.select("id", "text", lettered).mapInArrow(predict, "id long, lang_pred string, score double, ambiguous boolean")
    return found.withColumnRenamed("id", id_column)
