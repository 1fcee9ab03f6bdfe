"""The corpus jobs: each applies an operator to a folder's tables and reduces its findings to digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.llm.decontaminate import find_benchmark_passages
from daypanel.operators.key_filter import MAYBE, marked
from daypanel.llm.language_model import score_texts
from daypanel.llm.likely_copies import likely_copies
from daypanel.llm.mixing import mix_sources, repeating_weights
from daypanel.llm.near_duplicates import near_duplicate_components
from daypanel.llm.packing import pack
from daypanel.llm.pseudonyms import pseudonymise
from daypanel.llm.quality_model import score_quality, train
from daypanel.llm.quality_rules import apply_quality_rules
from daypanel.llm.repeats import find_repeats
from daypanel.llm.secret_scan import find_secrets
from daypanel.llm.shards import assign_shards
from daypanel.llm.token_alignment import BYTES_PER_BLOCK, align_tokens, with_pair_counts
from daypanel.session import run_folder
from daypanel.sources.tables import table_path

PSEUDONYM_KEY_CONF = "spark.daypanel.pseudonymKey"


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 8,192 characters, likely near copies and equal sources apart."""
    docs = table(spark, data_dir, "documents", "doc_id", "text", "source")
    docs = docs.withColumn("key", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    copies = likely_copies(docs, key="key").withColumnRenamed("id", "key").checkpoint()
    seen = marked(docs, "key", copies.select("key"))
    found = seen.where(MAYBE).join(copies, "key", "left")
    alone = seen.where(~F.col(MAYBE)).withColumn("component", F.lit(None).cast("long"))
    blank = ~F.coalesce("text", F.lit("")).rlike(r"\S")  # near copies only if equal
    cluster = F.when(blank, F.xxhash64("text")).otherwise(F.coalesce("component", "key"))
    return pack(found.unionByName(alone).withColumn("cluster", cluster), cluster="cluster")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the fixed formats and all findings as kind:start:end."""
    found = find_secrets(table(spark, data_dir, "documents", "doc_id", "text"))
    fixed = F.filter("secrets", lambda s: s["kind"] != "guess")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("guess"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of which benchmark items."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    found = find_benchmark_passages(docs, table(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, equal texts together."""
    placed = assign_shards(table(spark, data_dir, "documents", "doc_id", "text"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the line rules keep it."""
    judged = apply_quality_rules(table(spark, data_dir, "documents", "doc_id", "text"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "kept_share",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its near-duplicate component."""
    return near_duplicate_components(table(spark, data_dir, "documents", "doc_id", "text"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every text, learnt from nine tenths of the documents."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return score_texts(docs, "crc32(cast(cast(doc_id as string) as binary)) % 10 = 0")


def private_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal values replaced; the key is a setting of the session."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return pseudonymise(docs, spark.conf.get(PSEUDONYM_KEY_CONF, "daypanel"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 100 bytes and more of earlier text, and a digest of the rest."""
    found = find_repeats(table(spark, data_dir, "documents", "doc_id", "text"))
    n_bytes = F.octet_length("text").cast("long")
    return found.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each text is good, learnt from the labels of two thirds of the documents."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    network = train(docs, table(spark, data_dir, "labels", "doc_id", "quality").where(~held_out))
    scored = score_quality(docs, network)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def aligned_tokenizers(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its pairs of tokens are.

    ``tokenizers`` is the folder of the two vocabulary files on every machine; without it, the
    environment variable TOKENIZER_DIR names it.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    aligned = align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")

    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    path = f"{run_folder(spark, 'token_alignment')}/documents"
    aligned.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.aggregate("times", F.lit(0).cast("long"), lambda n, t: n + t).alias("n_links"),
        digest.alias("groups_sha256"),
        "pairs",
        "times",
    ).write.parquet(path)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counted = with_pair_counts(spark.read.parquet(path), n_bytes // BYTES_PER_BLOCK + 1)
    return counted.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mixture takes in which the sources weigh 1, 2, 3 by turns."""
    docs = table(spark, data_dir, "documents", "doc_id", "text", "source")
    mixed = mix_sources(docs, repeating_weights(docs, (1, 2, 3)))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
