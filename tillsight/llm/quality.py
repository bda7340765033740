"""A quality classifier without hand labels: overlapping heuristics, weighed by their estimated accuracies.

Simple heuristics look at every text. Some speak against it: too many capitals, symbols, exclamation marks,
repeated words, or parts without letters. Others speak for it: mostly plain letters, sentences of usual length,
words that don't repeat. Expectation-maximisation over the counts of all vote patterns estimates how often each
heuristic fires on good and on bad texts, which turns a text's votes into a probability. These probabilities are the labels
of a linear scorer over hashed character shapes, and the scorer judges every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm import text_arrays
from tillsight.llm.storage import saved

#: Byte classes: letters, capitals, digits, blanks, sentence marks, exclamation and question marks, symbols, line ends.
_CLASSES = np.zeros(256, dtype=np.uint16)
for _number, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b".,;:'\"-()", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~", b"\r\n"), 1):
    _CLASSES[list(_bytes)] = _number
SHAPES = 512
FEATURES = SHAPES + 2

#: Most texts that the linear scorer is trained on; they are drawn by a hash of text and row, so copies are drawn apart.
TRAINING_TEXTS = 10_000
VOTES = 8
VOTES_AGAINST = 5


def text_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, hashed shape frequencies (float32) and the bits of the heuristics that fire on it."""
    n, low = len(bounds) - 1, int(bounds[0])
    classes = _CLASSES[data[low : int(bounds[-1])]]
    owners = np.repeat(np.arange(n), np.diff(bounds))
    shapes = np.zeros((n, SHAPES))
    if len(classes) > 2:
        inside = owners[2:] == owners[:-2]
        codes = owners[2:] * SHAPES + (classes[:-2] * 64 + classes[1:-1] * 8 + classes[2:])
        shapes = np.bincount(codes[inside], minlength=n * SHAPES).reshape(n, SHAPES).astype(float)
    kinds = np.bincount(owners * 8 + classes, minlength=n * 8).reshape(n, 8).astype(float)
    words, ranges = text_arrays.word_hashes(data, bounds)
    same = np.concatenate([[0], np.cumsum(np.append(False, words[1:] == words[:-1]))]) if len(words) else np.zeros(1)
    counts = np.diff(ranges)
    repeats = (same[ranges[1:]] - same[np.minimum(ranges[:-1] + 1, ranges[1:])]) / np.maximum(counts, 1)
    shown = np.maximum(kinds.sum(axis=1) - kinds[:, 3] - kinds[:, 7], 1)
    votes = np.stack(
        [
            kinds[:, 1] > 0.3 * np.maximum(kinds[:, 0] + kinds[:, 1], 20),
            kinds[:, 6] > 0.05 * np.maximum(shown, 40),
            kinds[:, 5] > 0.05 * np.maximum(shown, 40),
            (repeats > 0.2) & (counts >= 10),
            kinds[:, 0] + kinds[:, 1] < 0.6 * shown,
            (kinds[:, 0] > 0.85 * shown) & (kinds[:, 6] <= 0.01 * shown),
            np.abs(np.log((counts + 1) / (kinds[:, 4] + 1))) < 3,
            repeats < 0.1,
        ],
        axis=1,
    )
    features = np.empty((n, FEATURES), dtype=np.float32)
    features[:, :SHAPES] = np.sqrt(shapes / np.maximum(shapes.sum(axis=1, keepdims=True), 1))
    features[:, SHAPES], features[:, SHAPES + 1] = repeats, 1
    return features, (votes << np.arange(VOTES)).sum(axis=1)


def vote_posteriors(patterns: np.ndarray, counts: np.ndarray, passes: int = 50) -> np.ndarray:
    """Probability that a text with each vote pattern is bad, by expectation-maximisation over all texts' counts."""
    fires = (patterns[:, None] >> np.arange(VOTES) & 1).astype(float)
    against, supporting = fires[:, :VOTES_AGAINST].any(axis=1), fires[:, VOTES_AGAINST:].all(axis=1)
    bad = np.where(against & ~supporting, 0.9, 0.1)
    for _ in range(passes):
        logs = []
        for weight in (bad * counts, (1 - bad) * counts):
            rate = (weight @ fires + 0.5) / (weight.sum() + 1)
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + fires @ np.log(rate) + (1 - fires) @ np.log(1 - rate))
        bad = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return bad


def fit_linear(features: np.ndarray, labels: np.ndarray, passes: int = 400, rate: float = 4.0, decay: float = 1e-5) -> np.ndarray:
    """Weights of a logistic scorer for labels between 0 and 1, by accelerated gradient steps."""
    weights = np.zeros(features.shape[1], dtype=np.float64)
    speed = np.zeros_like(weights)
    for _ in range(passes):
        ahead = weights + 0.9 * speed
        slope = features.T @ (1 / (1 + np.exp(-features @ ahead)) - labels) / max(1, len(labels)) + decay * ahead
        speed = 0.9 * speed - rate * slope / 4
        weights += speed
    return weights


def quality_scorer(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """Learn the scorer's weights from the texts alone. The vote patterns are counted over all texts but null and empty ones."""

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_arrays.string_buffers(batch.column(1))
            for first, last in text_arrays.slices(bounds):
                features, found = text_features(data, bounds[first : last + 1])
                drawn = batch.column(0)[first:last].to_numpy(zero_copy_only=False)
                rows = [row.tobytes() if chosen else None for row, chosen in zip(features, drawn)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(rows, pa.binary())], names=["votes", "features"])

    texts = documents.select(F.col(text_column).alias("text")).where("text <> ''")
    share = min(1.0, TRAINING_TEXTS / max(1, texts.count()))
    drawn = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 30)) < int(share * (1 << 30))
    judged = saved(texts.select(drawn.alias("drawn"), "text").mapInArrow(votes, "votes int, features binary"), "votes")
    patterns = judged.groupBy("votes").count().toPandas()  # at most 2**VOTES rows
    if patterns.empty:
        return np.zeros(FEATURES)
    posterior = dict(zip(patterns["votes"], vote_posteriors(patterns["votes"].to_numpy(), patterns["count"].to_numpy())))
    sample = judged.where("features is not null").limit(2 * TRAINING_TEXTS).toPandas()
    if sample.empty:
        return np.zeros(FEATURES)
    features = np.frombuffer(b"".join(sample["features"]), dtype=np.float32).reshape(-1, FEATURES)
    return fit_linear(features, sample["votes"].map(posterior).to_numpy())


def score_quality(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``quality`` (0 bad to 1 good) to every document; null and empty texts are neither, with 0.5.

    A column named ``quality`` in the input is replaced.
    """
    weights = quality_scorer(documents, text_column)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, bounds = text_arrays.string_buffers(texts)
        scores = [np.zeros(0)]
        for first, last in text_arrays.slices(bounds):
            features, _ = text_features(data, bounds[first : last + 1])
            scores.append(1 / (1 + np.exp(np.clip(features @ weights, -500, 500))))
        return pa.array(np.where(np.diff(bounds) > 0, np.concatenate(scores), 0.5), pa.float64())

    return documents.withColumn("quality", score(F.col(text_column)))
