"""Personal data in texts: four fixed patterns, and further identifiers found by the words before them.

The patterns' finds are seeds. The two words before an identifier form a lexical pattern, and patterns and
identifiers form a graph: a pattern is as good as the identifiers it stands before, an identifier as good as its
patterns. A few passes spread the seeds' scores through the graph, and the best patterns reveal identifiers that
no fixed pattern describes. Words that mostly stand before other words, such as "of the", say nothing about what follows
and reveal nothing, however many seeds they happen to precede. All of it is built from Spark SQL functions.

Matches are located by marking them: each match is set between two control characters, the text is split there,
and the lengths of the parts give the places.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.storage import saved

KINDS = ("email", "ip", "card", "phone")

#: A match can only start where its first run of characters starts, or where the last match ended. Saying so, and
#: never giving back matched characters, keeps the search linear in long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Identifiers that a pattern of words may reveal: five or more characters with a digit among them. They end on a letter,
#: digit or underscore, so a full stop after one isn't part of it.
IDENTIFIER = r"(?<![\w@.+-])(?=[A-Za-z_@.+-]*+[0-9])[\w@.+-]{4,}\w"
MARK = "\x01"

#: The last two words of a text, and any word with a digit or an at sign. Both can only start where a word starts.
LAST_WORDS = r"(?<!\S)(\S++\s++\S++)\s*+$"
SPECIFIC_WORD = r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++"

#: A pattern needs this many different seeds behind it and this score before it reveals anything, and an identifier must
#: follow it in this share of all the places where its words stand.
LEAST_SEEDS = 3
LEAST_SCORE = 0.8
LEAST_FOLLOWED = 0.5
PASSES = 3
#: One text in this many is looked through first for words that stand in too many places.
FIRST_TEXTS = 16


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _general(words: Column) -> Column:
    """Words in lower case, each one with a digit or an at sign as ``#``, so that a pattern may hold an identifier."""
    return F.regexp_replace(F.regexp_replace(F.lower(words), r"\s++", " "), SPECIFIC_WORD, "#")


def _located(text: Column, pattern: str) -> Column:
    """Matches of a pattern as (start, end, value, words), where ``words`` are the two words before it, or empty.

    Words are looked for as far back as the second match before.
    """
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string,words:string>>)")

    def places(parts: Column) -> Column:
        # Adding to an array copies it, so places are gathered in runs of about the square root of all parts.
        run = (F.ceil(F.sqrt(F.size(parts))) + 1).cast("int")

        def add_run(found: Column, first: Column) -> Column:
            def add(state: Column, at: Column) -> Column:
                part = parts[at]
                end = state["at"] + F.length(part)
                before = F.concat(*(F.coalesce(F.get(parts, at - back), F.lit("")) for back in range(5, 0, -1)))
                words = _general(F.regexp_extract(before, LAST_WORDS, 1))
                match = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"), words.alias("words"))
                return F.struct(end.alias("at"), F.when(at % 2 == 1, F.concat(state["found"], F.array(match))).otherwise(state["found"]).alias("found"))

            numbers = F.sequence(first, F.least(first + run, F.size(parts)) - 1)
            start = F.struct(found["at"].alias("at"), none.alias("found"))
            return F.aggregate(numbers, start, add, lambda state: F.struct(state["at"].alias("at"), F.concat(found["found"], state["found"]).alias("found")))

        start = F.struct(F.lit(0).alias("at"), none.alias("found"))
        return F.when(F.size(parts) > 1, F.aggregate(F.sequence(F.lit(0), F.size(parts) - 1, run), start, add_run, lambda state: state["found"])).otherwise(none)

    return _bound(F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{MARK}$0{MARK}")), MARK, -1), places)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        short = F.regexp_replace(value, r"(?<![0-9])0+(?=[0-9])", "")
        return short.rlike(r"^(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        from_right = F.transform(F.split(F.reverse(digits), ""), lambda digit: digit.cast("int"))
        total = F.aggregate(
            F.transform(from_right, lambda digit, k: F.when(k % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)),
            F.lit(0),
            lambda total, digit: total + digit,
        )
        return total % 10 == 0
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _kind_spans(text: Column, kind: str) -> Column:
    found = F.filter(_located(text, PATTERNS[kind]), lambda match: _valid(kind, match["value"]))
    return F.transform(found, lambda match: F.struct(F.lit(kind).alias("kind"), *(match[name].alias(name) for name in ("start", "end", "value", "words"))))


def pattern_spans(text: Column) -> Column:
    """Finds of the four fixed patterns as an array of (kind, start, end, value, words), by kind, then start."""
    return F.concat(*(_kind_spans(text, kind) for kind in KINDS))


def _revealing_patterns(edges: DataFrame) -> DataFrame:
    """Score the graph of (pattern, identifier, seed) edges; returns the patterns that reveal identifiers."""
    edges = edges.distinct()
    scores = edges.select("pattern", "identifier", "seed", F.col("seed").cast("double").alias("score"))
    for _ in range(PASSES):
        patterns = scores.groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + F.lit(0.5))).alias("pattern_score"), F.sum(F.col("seed").cast("int")).alias("seeds")
        )
        reached = edges.join(patterns, "pattern").groupBy("identifier").agg(F.max("pattern_score").alias("reached"))
        scores = saved(
            edges.join(reached, "identifier").select(
                "pattern", "identifier", "seed", F.when(F.col("seed"), 1.0).otherwise(F.col("reached")).alias("score")
            ),
            "identifier-scores",
        )
    patterns = scores.groupBy("pattern").agg(
        (F.sum("score") / (F.count("*") + F.lit(0.5))).alias("pattern_score"), F.sum(F.col("seed").cast("int")).alias("seeds")
    )
    return patterns.where((F.col("seeds") >= LEAST_SEEDS) & (F.col("pattern_score") >= LEAST_SCORE)).select("pattern")


def _telling_patterns(patterns: DataFrame, matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Patterns behind which an identifier follows in most of the places where their words stand in the texts.

    Patterns that only stand before seeds have nothing to reveal and are left out. Words as frequent as "of the" already
    stand in too many places of a few texts, so a first pass over these rules them out; only the rest are counted in all
    texts.
    """
    few = F.pmod(F.xxhash64("id"), F.lit(FIRST_TEXTS)) == 0
    pairs = _bound(
        F.split(F.trim(_general(F.col("text"))), " "),
        lambda words: F.zip_with(words, F.slice(words, 2, F.size(words)), lambda first, second: F.concat_ws(" ", first, second)),
    )
    followed = matches.join(patterns, "pattern", "left_semi").groupBy("pattern").agg(F.count("*").alias("followed"), F.bool_and("seed").alias("known"))
    telling = saved(followed.where("not known").drop("known"), "patterns")
    for part in (texts.where(few), texts):
        standing = part.select(F.explode(pairs).alias("pattern")).join(telling, "pattern", "left_semi").groupBy("pattern").agg(F.count("*").alias("places"))
        enough = F.col("followed") >= LEAST_FOLLOWED * F.coalesce("places", F.lit(0))
        telling = saved(telling.join(standing, "pattern", "left").where(enough).drop("places"), "telling-patterns")
    return telling.select("pattern")


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every whole text: one row (id, spans) per input row.

    ``spans`` lists (kind, start, end) by kind (email, ip, card, phone, then linked) and start; places count
    characters. Null and empty texts have none. Rows with equal or null ids are scanned separately.
    """
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), MARK, "\x02")
    with_digits = F.when(text.rlike("[0-9@]"), text).otherwise("")
    found = saved(
        documents.select(F.col(id_column).alias("id"), with_digits.alias("text"))
        .select("id", pattern_spans(F.col("text")).alias("seeds"), _located(F.col("text"), IDENTIFIER).alias("identifiers"))
        .withColumn("row", F.monotonically_increasing_id()),
        "personal-data",
    )
    match = lambda found, seed: F.struct(*(found[name].alias(name) for name in ("start", "end", "value", "words")), F.lit(seed).alias("seed"))
    matches = F.concat(F.transform("seeds", lambda found: match(found, True)), F.transform("identifiers", lambda found: match(found, False)))
    # What a fixed pattern found is a seed as a whole; identifiers that overlap one don't count again.
    forward = Window.partitionBy("row").orderBy("start", F.desc("seed")).rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("seed")).rowsBetween(Window.unboundedPreceding, 0)
    overlaps = (F.max(F.when(F.col("seed"), F.col("end"))).over(forward) > F.col("start")) | (
        F.min(F.when(F.col("seed"), F.col("start"))).over(backward) < F.col("end")
    )
    each = saved(
        found.select("row", F.explode(matches).alias("match"))
        .select("row", "match.start", "match.end", F.lower("match.value").alias("identifier"), F.col("match.words").alias("pattern"), "match.seed")
        .withColumn("overlaps", F.coalesce(overlaps, F.lit(False)))
        .where("pattern <> '' and (seed or not overlaps)")
        .drop("overlaps"),
        "identifiers",
    )
    revealing = _telling_patterns(_revealing_patterns(each.select("pattern", "identifier", "seed")), each, documents.select(F.col(id_column).alias("id"), text.alias("text")))
    linked = (
        each.where("not seed")
        .join(revealing, "pattern", "left_semi")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(F.lit("linked").alias("kind"), "start", "end"))).alias("linked"))
    )
    spans = F.transform("seeds", lambda seed: F.struct(*(seed[name].alias(name) for name in ("kind", "start", "end"))))
    return found.join(linked, "row", "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("linked").isNull(), spans).otherwise(F.concat(spans, "linked")).alias("spans"),
    )
