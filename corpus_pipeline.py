"""From raw documents to training tokens: drop poor texts and copies, hide secrets, mix the sources, encode.

Every stage takes and returns the table of documents (``doc_id, text, lang, source, n_chars``); the last one returns
token ids. Each stage's result is written to the shared checkpoint folder and read again, so a lost executor never
costs more than the stage at hand. ``n_chars`` stays that of the original text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import bpe, mixing, quality, queries, secret_scan, shingle_join
from tillsight.llm.storage import saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; those without text stay."""
    # The row travels as one value, so that no column of its own clashes with the score.
    whole = docs.select(F.struct("*").alias("document"), "text")
    return quality.score_quality(whole).where("quality >= 0.5").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % or more of its five-word shingles: the first in the table.

    All documents without words stay, and so do documents without or with equal ids if their texts differ.
    """
    numbered = saved(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    groups = shingle_join.near_duplicate_components(numbered.select("row", "document.text"), id_column="row")
    first = groups.where("row = component_id").select("row")
    return numbered.join(first, "row", "left_semi").select("document.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passwords, keys and similar literals replaced in their texts; null and empty texts stay so."""
    return secret_scan.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights; those without words are left out."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix, repeated ones included; a text without words has none."""
    encoded = bpe.encode_texts(docs, queries.word_tokenizer(), decode=False)
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("keep good texts", keep_good_texts),
    ("keep one of each group of near copies", keep_one_of_each),
    ("hide secrets", hide_secrets),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over a folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
