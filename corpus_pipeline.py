"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which ``run`` writes as Parquet
and reads again as the next stage's input, so a lost executor costs at most one stage's work.
All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.llm.decontaminate import find_benchmark_passages
from daypanel.llm.jobs import PSEUDONYM_KEY_CONF
from daypanel.llm.near_duplicates import near_duplicate_components
from daypanel.llm.packing import pack
from daypanel.llm.pseudonyms import pseudonymise
from daypanel.llm.quality_rules import apply_quality_rules
from daypanel.session import run_folder
from daypanel.sources.tables import table_path


def _apart(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, so that columns of any name survive an operator."""
    return docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def _rows(found: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` again, with a new text and its length if one is given."""
    changed = {} if text is None else {"text": text, "n_chars": F.char_length(text).cast("long")}
    return found.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops failing lines, and documents that the quality rules reject, null and empty texts among them."""
    judged = apply_quality_rules(_apart(docs)).where("kept")
    return _rows(judged, docs, F.col("clean_text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group; rows without an id all stay."""
    leads = near_duplicate_components(docs.select("doc_id", "text")).where("doc_id = component_id")
    kept = docs.join(leads.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return _rows(find_benchmark_passages(_apart(docs), benchmark).where("n_hit = 0"), docs)


def hide_private_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal values by pseudonyms; every document stays."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, "daypanel")
    return _rows(pseudonymise(_apart(docs), key), docs, F.col("text"))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs all documents into training sequences; each lists the documents it holds."""
    return pack(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pseudonyms", hide_private_values),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed sequences."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
