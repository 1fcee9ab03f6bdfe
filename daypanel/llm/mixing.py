"""Mixtures of document sources: each source gives its weighted share of words, again and again if it is small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.llm.running_totals import ranged, with_running

MOST_REPEATS = 3
SOURCES_TO_BROADCAST = 50_000
WORD = r"[^\x20\x09-\x0D]+"
ADDED = ("size", "source_size", "target", "taken")


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_name(source: Column) -> Column:
    """A name that is never null and sorts by code point, the null source last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("~"))


def repeating_weights(docs: DataFrame, weights: Sequence[float], source: str = "source") -> DataFrame:
    """(``name``, ``weight``) of every source in code point order, null last; the weights repeat."""
    names = docs.select(source_name(F.col(source)).alias("name")).distinct()
    numbered = with_running(ranged(names.withColumn("all", F.lit(0)), "name"), ["all"], ["name"], {"n": F.lit(1)})
    at = ((F.col("n") - 1) % len(weights) + 1).cast("int")
    return numbered.select("name", F.element_at(F.array(*map(F.lit, weights)), at).cast("double").alias("weight"))


def with_targets(sources: DataFrame, total: int, most_repeats: int) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with their ``target`` share of ``total`` words.

    A target stops at ``most_repeats`` times the source's size, and the others share what is left
    over by weight, until no target is above its limit.
    """
    limit, level, n_full = F.col("source_size") * most_repeats, 0.0, -1
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        given, weight, n = sources.agg(
            F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight"))), F.count_if(full)
        ).first()
        if n == n_full:
            return sources.withColumn("target", F.when(full, limit).otherwise(F.lit(level) * F.col("weight")).cast("double"))
        n_full, level = n, (total - given) / weight if weight else level


def to_each_task(sources: DataFrame) -> DataFrame:
    """A stored table of sources, for a join without moving the other side if it has a moderate number of rows."""
    return F.broadcast(sources) if sources.count() <= SOURCES_TO_BROADCAST else sources


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    most_repeats: int = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with the words that a mixture of as many words as they hold takes of each.

    ``weights`` has the ``weight`` of each source ``name`` (see ``source_name``); others have
    none. ``size`` is a text's number of words (null: 0) and ``source_size`` the sum over its
    source, whose ``target`` follows from the weights. ``taken`` counts the words that the
    mixture takes, repeats included.

    A source repeats as a whole as often as its target allows. For the rest, its documents are
    sorted by a random key, word counts are added up in that order, and the document at which the
    target is reached gives only its first words. The key hashes ``seed``, the document's key and its text,
    so reruns agree, and rows equal in both are cut alike. Texts are never shuffled, unless there are
    more than 50,000 sources. Other columns pass through; those with the added names (in either
    case) are replaced.
    """
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 1)
    sized = docs.select(source_name(F.col(source)).alias("name"), drawn.alias("drawn"), n_words(F.col(text)).alias("size"))
    alike = sized.groupBy("name", "drawn").agg(F.sum("size").alias("words"), F.count("*").alias("n_rows"))
    placed = ranged(alike, "name", "drawn")
    sizes = placed.groupBy("name").agg(F.sum("words").alias("source_size")).join(weights, "name", "left")
    sources = sizes.select("name", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")).checkpoint()
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    budget = F.round("target").cast("long")
    sources = with_targets(sources, total, most_repeats).withColumns(
        {
            "rounds": F.when(F.col("source_size") > 0, F.expr("cast(round(target) as long) div source_size")).otherwise(0),
            "rest": F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0),
        }
    ).checkpoint()
    running = with_running(placed, ["name"], ["drawn"], {"through": F.col("words")}).join(to_each_task(sources), "name")
    before = F.col("through") - F.col("words")
    cut = running.where((before <= F.col("rest")) & (F.col("rest") < F.col("through"))).select(
        "name", F.col("drawn").alias("cut"), F.floor((F.col("rest") - before) / F.col("n_rows")).alias("cut_words")
    )
    plan = to_each_task(sources.join(cut, "name", "left").drop("weight", "rest").checkpoint())

    kept = [c for c in docs.columns if c.lower() not in ADDED]
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
        source_name(F.col(source)).alias("name"),
        drawn.alias("drawn"),
        n_words(F.col(text)).alias("size"),
    )
    part = F.when(F.col("drawn") < F.col("cut"), F.col("size")).when(F.col("drawn") == F.col("cut"), F.col("cut_words"))
    taken = F.col("rounds") * F.col("size") + F.coalesce(part, F.lit(0))
    return rows.join(plan, "name").select(
        *(F.col(f"row.`{c}`") for c in kept), "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mixture itself: the rows of ``mix_sources`` once for each ``repeat`` taken, the last one cut to its words."""
    repeats = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = mixed.where("taken > 0").withColumn("repeat", F.explode(F.sequence(F.lit(1), repeats)))
    left = (F.col("taken") - (F.col("repeat") - 1) * F.col("size")).cast("int")
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    return rows.withColumn(text, F.when(left < F.col("size"), F.array_join(F.slice(words, F.lit(1), left), "")).otherwise(F.col(text)))
