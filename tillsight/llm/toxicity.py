"""Toxic texts by a string-kernel support vector machine that tolerates gaps and inserted characters.

Two strings are similar if they share three-letter subsequences; each one counts less the wider it is spread. The
kernel is approximated by its values at a few landmark strings (Nystroem), which are picked from the labelled
texts: fragments that are far more frequent in toxic than in clean texts. A linear machine separates passages with
insults from the most similar passages of clean texts. Its weights over the landmarks add up to one weight per
subsequence, so a whole text is scored in one pass over its bytes. Its worst passage decides together with how densely
such passages stand, as a long clean text may hold an insult's letters once.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm import text_arrays
from tillsight.llm.storage import saved

#: Places of the second and third letter after the first one, and what a subsequence spread so counts.
SPREADS = ((1, 2, 1.0), (1, 3, 0.5), (2, 3, 0.5), (1, 4, 0.25), (2, 4, 0.25), (3, 4, 0.25))
TABLE = 1 << 16
PASSAGE = 10
#: Most labelled texts of either kind that the machine is fitted on, and most landmarks.
TRAINING_TEXTS = 1_500
#: Most characters of the labelled texts of either kind that are drawn from a corpus.
TRAINING_CHARACTERS = 30_000_000
MOST_LANDMARKS = 64
#: How much more frequent than in clean texts a landmark must be in toxic ones.
TIMES_MORE_FREQUENT = 5

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[list(b"\t\n\v\f\r ")] = 0


def _codes(data: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Hashed subsequences that start at each byte, one array per spread, with what they count."""
    letters = np.append(_LOWER[data], np.zeros(4, dtype=np.uint32))
    n = len(data)
    for second, third, worth in SPREADS:
        yield (letters[:n] * 0x9E3779B1 ^ letters[second : n + second] * 0x85EBCA6B ^ letters[third : n + third] * 0xC2B2AE35) >> 16, worth


def _subsequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-letter subsequences of a string, and what each of them counts."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    found = [(codes[: max(0, len(data) - third)], worth) for (codes, worth), (_, third, _) in zip(_codes(data), SPREADS)]
    return np.concatenate([codes for codes, _ in found]), np.concatenate([np.full(len(codes), worth) for codes, worth in found])


def passage_scores(data: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The score of the passage that starts at each byte of the given texts."""
    low, high = int(bounds[0]), int(bounds[-1])
    data = data[low:high]
    at = np.zeros(len(data), dtype=np.float32)
    for codes, worth in _codes(data):
        at += np.float32(worth) * weights[codes]
    running = np.concatenate([[0.0], np.cumsum(at, dtype=np.float64), np.full(PASSAGE, np.sum(at, dtype=np.float64))])
    return running[PASSAGE : PASSAGE + len(data)] - running[: len(data)]


def worst_passages(passages: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest passage score of each text, and where that passage starts (relative to the first text)."""
    bounds = bounds - int(bounds[0])
    worst, place = np.full(len(bounds) - 1, -np.inf), np.zeros(len(bounds) - 1, dtype=np.int64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        worst[full] = np.maximum.reduceat(passages, bounds[:-1][full])
        hits = np.flatnonzero(passages == np.repeat(worst, np.diff(bounds)))
        owners = np.searchsorted(bounds, hits, "right") - 1
        place[owners[::-1]] = hits[::-1]
    return worst, place


def text_signs(data: np.ndarray, bounds: np.ndarray, weights: np.ndarray, limit: float) -> np.ndarray:
    """For each text, its worst passage's score, and by how much its passages exceed ``limit`` on average."""
    passages = passage_scores(data, bounds, weights)
    excess = np.concatenate([[0.0], np.cumsum(np.maximum(passages - limit, 0))])[bounds - int(bounds[0])]
    worst, _ = worst_passages(passages, bounds)
    return np.column_stack([np.where(np.isfinite(worst), worst, 0), np.diff(excess) / np.maximum(np.diff(bounds), 1)])


def _fragments(text: str) -> set[str]:
    return {text[k : k + length] for length in (4, 5) for k in range(len(text) - length + 1)}


def pick_landmarks(toxic: list[str], clean: list[str]) -> list[str]:
    """Fragments of four or five letters that cover the toxic texts' own recurring words and are far rarer in clean texts."""
    word = re.compile(r"[^\W\d_]+")
    clean_words = Counter(found for text in clean for found in set(word.findall(text)))
    toxic_words: dict[str, set[int]] = {}
    for text in toxic:
        # Copies of a text count once: they share, most likely, the lowest checksum of three words in a row.
        words = text.split()
        k = min((zlib.crc32(" ".join(words[at : at + 3]).encode()) for at in range(max(1, len(words) - 2))), default=0)
        for found in set(word.findall(text)):
            toxic_words.setdefault(found, set()).add(k)
    # Rates are taken per word, since a long clean text may well hold an insult's letters once.
    scale = sum(map(len, toxic_words.values())) / max(1, clean_words.total())
    in_clean: Counter[str] = Counter()
    for found, times in clean_words.items():
        for fragment in _fragments(f" {found} "):
            in_clean[fragment] += times
    holders: dict[str, set[tuple[int, str]]] = {}
    for found, where in toxic_words.items():
        if clean_words[found] * scale * TIMES_MORE_FREQUENT <= len(where):
            for fragment in _fragments(f" {found} "):
                holders.setdefault(fragment, set()).update((k, found) for k in where)
    least = max(3, 0.01 * len(toxic))
    frequent = [f for f, who in holders.items() if len(who) >= max(least, TIMES_MORE_FREQUENT * (in_clean[f] * scale + 1))]
    open_words, landmarks = set().union(*map(holders.__getitem__, frequent)) if frequent else set(), []
    while frequent and len(landmarks) < MOST_LANDMARKS:
        best = max(frequent, key=lambda f: (len(holders[f] & open_words), len(holders[f]), f))
        if len(holders[best] & open_words) < least:
            break
        landmarks.append(best)
        open_words -= holders[best]
        frequent.remove(best)
    return landmarks


def fit_toxicity(texts: list[str], labels: list[int]) -> tuple[np.ndarray, float, np.ndarray, float]:
    """Subsequence weights, the score from which a passage looks toxic, and slopes and offset that turn a text's signs into a probability."""
    texts = [" ".join(["", *text.lower().split()]) for text in texts]
    toxic, clean = ([text for text, label in zip(texts, labels) if label == kind] for kind in (1, 0))
    landmarks = pick_landmarks(toxic, clean) if toxic and clean else []
    if not landmarks:
        return np.zeros(TABLE, dtype=np.float32), 0.0, np.zeros(2), float(np.log((len(toxic) + 0.5) / (len(clean) + 0.5)))
    basis = np.zeros((len(landmarks), TABLE), dtype=np.float32)
    for row, fragment in zip(basis, landmarks):
        np.add.at(row, *_subsequences(fragment))
    values, axes = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    to_features = axes / np.sqrt(np.maximum(values, 1e-6))
    weights = basis.sum(axis=0)
    data, bounds = text_arrays.string_buffers(pa.array(texts))
    truth = np.array(labels)
    passages = {text[at.start() : at.start() + PASSAGE + 2]: 1 for text in toxic for at in re.finditer("|".join(map(re.escape, landmarks)), text)}
    for _ in range(4):
        # Each text is represented by its worst passages so far, as only a toxic text's insults are toxic.
        _, places = worst_passages(passage_scores(data, bounds, weights), bounds)
        for k, place in enumerate(places.tolist()):
            if bounds[k + 1] > bounds[k]:
                piece = bytes(data[place : min(place + PASSAGE + 2, bounds[k + 1])]).decode(errors="ignore")
                passages[piece] = int(truth[k]) if piece not in passages else min(passages[piece], int(truth[k]))
        pieces = list(passages)
        kernel = np.stack([basis[:, codes] @ worths for codes, worths in map(_subsequences, pieces)]) @ to_features
        side = np.array([2 * passages[piece] - 1 for piece in pieces], dtype=np.float64)
        machine = _support_vector_machine(kernel, side)
        weights = (basis.T @ (to_features @ machine[:-1])).astype(np.float32)
    limit = -float(machine[-1])
    return weights, limit, *_probabilities(text_signs(data, bounds, weights, limit), truth)


def _support_vector_machine(features: np.ndarray, side: np.ndarray, cost: float = 100.0, passes: int = 2000) -> np.ndarray:
    """Weights and offset of a linear machine with squared hinge loss; both sides weigh the same."""
    features = np.column_stack([features, np.ones(len(features))])
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum()))
    weights = speed = np.zeros(features.shape[1])
    step = 1 / (1 / cost + 2 * np.linalg.norm(features * np.sqrt(share)[:, None], 2) ** 2)
    for _ in range(passes):
        ahead = weights + 0.95 * speed
        missing = np.maximum(0, 1 - side * (features @ ahead))
        speed = 0.95 * speed - step * (ahead / cost - 2 * features.T @ (share * side * missing))
        weights = weights + speed
    return weights


def _probabilities(signs: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and offset of a logistic curve through the labels, by Newton steps on centred signs."""
    middle, spread = signs.mean(axis=0), np.maximum(signs.std(axis=0), 1e-9)
    design, fit = np.column_stack([(signs - middle) / spread, np.ones(len(signs))]), np.zeros(signs.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        slope = design.T @ (p - truth) + 0.01 * fit
        fit = fit - np.linalg.solve((design * (p * (1 - p) + 1e-6)[:, None]).T @ design + 0.01 * np.eye(len(fit)), slope)
    return fit[:-1] / spread, float(fit[-1] - fit[:-1] @ (middle / spread))


def draw_labelled_texts(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A bounded sample of labelled documents: ``text``, ``toxic``, and how many labelled texts each row ``stands_for``.

    ``labels`` has the id and ``toxic`` (1 or 0). Only ids and lengths of texts are shuffled; the drawn ids, of which
    there are few, then pick their texts. Copies of a text are drawn apart, each by its id. Null and empty texts, and
    labels without a document, are left out; of rows that share an id one counts.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text <> ''")
    kinds = labels.where("toxic in (0, 1)").select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    usable = texts.select("id", F.length("text").alias("size")).join(kinds, "id").groupBy("id").agg(F.max("toxic").alias("toxic"), F.max("size").alias("size"))
    usable = saved(usable, "labelled-ids")
    counts = usable.groupBy("toxic").agg(F.count("*").alias("labelled"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    by_draw = Window.partitionBy("toxic").orderBy("draw", "id")
    drawn = (
        usable.join(F.broadcast(counts), "toxic")  # one row per kind
        .withColumn("draw", draw)
        .where(F.col("draw") * F.col("labelled") < 1.1 * TRAINING_TEXTS)
        .withColumn("place", F.row_number().over(by_draw))
        .withColumn("characters", F.sum("size").over(by_draw))
        .where((F.col("place") <= TRAINING_TEXTS) & (F.col("characters") <= TRAINING_CHARACTERS))
        .withColumn("stands_for", F.col("labelled") / F.count("*").over(Window.partitionBy("toxic")))
        .select("id", "toxic", "stands_for")
    )
    found = texts.join(F.broadcast(saved(drawn, "drawn-ids")), "id")  # at most two times TRAINING_TEXTS ids
    return saved(found.groupBy("id").agg(*(F.first(name).alias(name) for name in ("text", "toxic", "stands_for"))).drop("id"), "labelled-texts")


def score_toxicity(documents: DataFrame, labelled: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability that a text is toxic, to every document.

    ``labelled`` has the columns ``text`` and ``toxic`` (1 or 0; rows with nulls are ignored); at most
    ``TRAINING_TEXTS`` of either kind are used. If it is a sample, ``stands_for`` says how many texts each row stands
    for. Null and empty texts score 0. A column named ``toxicity`` in the input is replaced.
    """
    weight = F.col("stands_for") if "stands_for" in labelled.columns else F.lit(1.0)
    usable = labelled.where("text <> '' and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"), weight.alias("stands_for"))
    counts = {row.toxic: row for row in usable.groupBy("toxic").agg(F.count("*").alias("rows"), F.sum("stands_for").alias("texts")).collect()}
    rows_of, texts_of = ([getattr(counts[kind], name) if kind in counts else 0 for kind in (0, 1)] for name in ("rows", "texts"))
    # The row's number keeps copies of a text from being drawn all together.
    draw = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, TRAINING_TEXTS / max(1, rows_of[1])).otherwise(TRAINING_TEXTS / max(1, rows_of[0]))
    rows = usable.where(draw < share).limit(3 * TRAINING_TEXTS).toPandas()
    weights, limit, slopes, offset = fit_toxicity(rows["text"].tolist(), rows["toxic"].tolist())
    # The drawn texts hold more toxic ones than the labelled corpus does.
    drawn = rows["toxic"].value_counts()
    offset += float(np.log((texts_of[1] + 0.5) / (texts_of[0] + 0.5) * (drawn.get(0, 0) + 0.5) / (drawn.get(1, 0) + 0.5)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, bounds = text_arrays.string_buffers(texts)
        signs = [np.zeros((0, 2))]
        for first, last in text_arrays.slices(bounds):
            signs.append(text_signs(data, bounds[first : last + 1], weights, limit))
        scores = 1 / (1 + np.exp(-np.clip(np.concatenate(signs) @ slopes + offset, -500, 500)))
        return pa.array(np.where(np.diff(bounds) > 0, scores, 0.0), pa.float64())

    return documents.withColumn("toxicity", score(F.col(text_column)))
