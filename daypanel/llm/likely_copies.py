"""Clusters of likely near copies, found from hashed shingle sets without comparing any texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.llm.components import connected_components
from daypanel.operators.key_filter import MAYBE, marked
from daypanel.llm.near_duplicates import CLOSE, IN_REACH, SHARED, frequent_cells, prefixes, shared_prefixes
from daypanel.session import checkpoint_dir


def likely_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(``id``, ``component``) of every document that has a likely near copy; a component is its smallest id.

    Meant for uses where a wrong link costs little, such as keeping copies out of one training
    sequence. Documents are linked if their sets of five-word shingles are equal, or if they share
    enough shingles of their prefixes with the least edited copy and their sets' parity bits
    differ as little as those of sets with a similarity of 0.8. Links that only other pairs of a
    group would show are not looked for. Null keys and texts without words have no copies.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = prefixes(texts, frequent_cells(texts)).where("n_shingles > 0 and id is not null").checkpoint()
    alike = sets.groupBy("signature", "n_shingles").agg(F.min("id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    held = sets.select("id", "signature", "n_shingles").join(alike, ["signature", "n_shingles"])
    equal = held.where("id <> lead").select(F.col("lead").alias("a"), F.col("id").alias("b")).checkpoint()

    # Only sets that may have an equal one before them go through a join.
    seen = marked(sets, "id", equal.select(F.col("b").alias("id")))
    copies = seen.where(MAYBE).join(equal.select(F.col("b").alias("id")).distinct(), "id", "left_anti")
    leads = seen.where(~F.col(MAYBE)).unionByName(copies).drop(MAYBE)

    near = shared_prefixes(leads).groupBy("pivot", "id", "pivot_n", "n").count()
    near = near.where(f"{IN_REACH.format('pivot_n', 'n')} and 4 * count >= {SHARED.format('pivot_n', 'n')}")
    near = near.select(F.col("pivot").alias("a"), F.col("id").alias("b")).checkpoint()
    ends = near.select(F.col("a").alias("id")).union(near.select("b"))
    outline = marked(sets.select("id", "parity", F.col("n_shingles").alias("n")), "id", ends).where(MAYBE).drop(MAYBE)
    close = near.alias("p").join(outline.alias("l"), F.expr("p.a = l.id")).join(
        outline.alias("r"), F.expr(f"p.b = r.id and {CLOSE}")
    )
    return connected_components(close.select("a", "b").union(equal))
