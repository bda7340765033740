"""Mixing sources to target weights by capped water-filling, with seeded whole and fractional repetitions.

The mix is as large as the corpus. Each source gets its weight's share of it, but at most a maximum number of
epochs over its own texts; what a clamped source leaves goes to the others by weight, until none is above its
limit. A source's texts are then repeated a whole number of times, and a seeded random part of them once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.storage import saved

#: Texts of a source are drawn in this many random groups, so a source's texts never need one common order.
DRAW_GROUPS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[float, ...], most_epochs: float) -> DataFrame:
    """Add ``target`` to a table with one row per source: ``source`` (or null) and its ``source_size``.

    Sources take the weights in turn, by code point, null last. A source is clamped when the water level at
    which the smaller limits are already full still reaches its own limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    whole = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    choices = F.array(*map(F.lit, map(float, weights)))
    return (
        sources.withColumn("weight", F.get(choices, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("most", most_epochs * F.col("source_size"))
        .withColumn("limit_per_weight", F.col("most") / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("rest") / F.col("open_weight"))
        .withColumn("level", F.first(F.when(F.col("level") < F.col("limit_per_weight"), F.col("level")), True).over(whole))
        .select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"))
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    most_epochs: float = 3.0,
    seed: int = 17,
    keys: tuple[str, ...] = ("doc_id",),
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """How many words of each document the mix takes: its ``keys``, ``size``, ``source_size``, ``target``, ``taken``.

    A size is a number of words; null and empty texts have size 0 and are never taken. A null source is a source
    of its own. ``taken`` counts repetitions; the last document drawn from a source may be taken in part, so that
    the source meets its target to the word. Equal seeds draw equal mixes.
    """
    sizes = saved(
        documents.select(
            *keys,
            F.col(source_column).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), *keys, text_column).alias("draw"),
        ).withColumn("draw_group", F.pmod("draw", F.lit(DRAW_GROUPS))),
        "sizes",
    )
    source_key = F.concat_ws("", F.when(F.col("source").isNull(), "none").otherwise("source "), "source")
    groups = sizes.groupBy("source", "draw_group").agg(F.sum("size").alias("group_size"))
    targets = source_targets(groups.groupBy("source").agg(F.sum("group_size").alias("source_size")), weights, most_epochs)
    earlier = Window.partitionBy("source_key").orderBy("draw_group").rowsBetween(Window.unboundedPreceding, -1)
    drawn = (
        groups.withColumn("source_key", source_key)
        .join(targets.withColumn("source_key", source_key).drop("source"), "source_key")
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn(
            "left",
            F.round("target").cast("long") - F.col("epochs") * F.col("source_size") - F.coalesce(F.sum("group_size").over(earlier), F.lit(0)),
        )
        .select("source_key", "draw_group", "source_size", "target", "epochs", "left")
    )
    in_group = Window.partitionBy("source_key", "draw_group").orderBy("draw", *keys).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("source_key", source_key)
        .join(drawn, ["source_key", "draw_group"])
        .withColumn("once_more", F.col("left") - F.coalesce(F.sum("size").over(in_group), F.lit(0)))
        .withColumn("once_more", F.greatest(F.lit(0), F.least("once_more", "size")))
        .select(*keys, "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("once_more")).alias("taken"))
    )


def mixed_documents(documents: DataFrame, source_column: str = "source", text_column: str = "text", **options) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken; one taken in part counts from half on.

    Rows are told apart by a number of their own, so documents with equal or null ids are drawn separately.
    Documents without words have nothing to take and are left out.
    """
    numbered = saved(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("mix_row")), "numbered")
    contents = [F.col("document")[column].alias(name) for column, name in ((source_column, "source"), (text_column, "text"))]
    taken = mix_sources(numbered.select("mix_row", *contents), keys=("mix_row",), **options).where("taken > 0")
    copies = taken.select("mix_row", F.round(F.col("taken") / F.col("size")).cast("int").alias("mix_copies"))
    repeated = numbered.join(copies.where("mix_copies > 0"), "mix_row")
    return repeated.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select("document.*")
