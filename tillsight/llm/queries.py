"""Ready-made training-data jobs over a folder of tables, one per function."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    bpe,
    languages,
    mixing,
    neighbours,
    personal_data,
    quality,
    repetitions,
    secret_scan,
    shingle_join,
    token_files,
    toxicity,
    vector_duplicates,
)
from tillsight.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The content of the word-level BPE tokenizer's file, in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per pattern kind, a digest of the patterns' spans, and the list of all spans."""
    of = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda span: span["kind"].isin(*kinds))
    digest = F.sha2(_span_list(base), 256).alias("base_sha256")
    return found.select("doc_id", *map(of, kinds), digest, _span_list(F.col("spans")).alias("spans"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode_texts(_table(spark, folder, "documents"), word_tokenizer())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat each other: groups linked by 85 % or more of their four-word shingles."""
    return shingle_join.near_duplicate_components(_table(spark, folder, "documents"), shingle_words=4, percent=85)


def secrets_in_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passwords, access keys and other secrets."""
    documents = _table(spark, folder, "documents")
    found = documents.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("spans"))
    return _span_report(found, secret_scan.PATTERN_KINDS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes from each document, with sources weighted 5 to 2 to 1 in turn."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def personal_data_in_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold e-mail and network addresses, card and phone numbers, and similar identifiers."""
    return _span_report(personal_data.find_personal_data(_table(spark, folder, "documents")), personal_data.KINDS)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list where each document's ids lie, with a checksum of them."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), scratch_path(spark, "tokens"), word_tokenizer(), end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are toxic, learnt from three quarters of the labelled ones; the rest are held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    scored = toxicity.score_toxicity(documents, toxicity.draw_labelled_texts(documents, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted")
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document's text is as training data, and whether to keep it."""
    scored = quality.score_quality(_table(spark, folder, "documents"))
    return scored.select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("keep"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), "id % 100 = 0")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point in nearly the same direction, and which one of each to keep."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """How many periodic runs each text has, its longest one, and digests of all runs and of the text without repeats."""
    found = repetitions.find_periodic_runs(documents)
    longest = F.array_min(
        F.transform("runs", lambda run: F.struct((-run["length"]).alias("length"), run["start"].alias("start"), run["period"].alias("period")))
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.length")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("(-1000 * longest.length) div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those whose language is given; the rest are held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = languages.predict_languages(_table(spark, folder, "documents"), learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
