"""Versioned tables: replace or change a stored table in one atomic step without deleting anything.

A table is a folder of versions ``v=<n>`` and of changes ``c=<n>``, numbered together. A change
holds only the rows that it adds, replaces or takes away; readers lay the changes since the
newest version over it, the newest last, and a new version now and then keeps them few. A write goes to the next version folder; Spark
creates the ``_SUCCESS`` marker only once every task has committed, so readers take the
newest version that has it. A write that stops halfway leaves a version without marker,
which readers ignore and the next write skips past.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GONE = "_gone"
CHANGES_KEPT = 10


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _versions(spark: SparkSession, root: str, kind: str = "v") -> list[tuple[int, bool]]:
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for st in fs.listStatus(hroot):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{kind}="):
            try:
                n = int(name[2:])
            except ValueError:
                continue
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            out.append((n, done))
    return sorted(out)


def table_exists(spark: SparkSession, root: str) -> bool:
    """True when the folder holds data: a committed version or any other committed table."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return False
    if any(done for _, done in _versions(spark, root)):
        return True
    return fs.exists(jvm.org.apache.hadoop.fs.Path(hroot, "_SUCCESS")) or len(fs.listStatus(hroot)) > 0


def _next_path(spark: SparkSession, root: str, kind: str) -> str:
    taken = [n for k in "vc" for n, _ in _versions(spark, root, k)]
    return f"{root.rstrip('/')}/{kind}={max(taken, default=-1) + 1:08d}"


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns its folder."""
    path = _next_path(df.sparkSession, root, "v")
    df.write.mode("errorifexists").parquet(path)
    return path


def write_changes(rows: DataFrame, root: str, keys: Sequence[str], gone: DataFrame | None = None) -> None:
    """Change the table at ``root``: ``rows`` are added or replace those with their keys, ``gone`` lists keys to take away.

    Only what differs from the stored table is written, so a repeated change writes nothing. Keys must be unique.
    """
    spark, keys = rows.sparkSession, list(keys)
    stored = read_changed(spark, root, keys)
    rows = rows.select(stored.columns)
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in stored.columns]
    held = stored.join(rows.select(*keys), keys, "left_semi")
    matches = same[0]
    for s in same[1:]:
        matches = matches & s
    new = rows.alias("n").join(held.alias("o"), matches, "left_anti").withColumn(GONE, F.lit(False))
    if gone is not None:
        lost = stored.join(gone, keys, "left_semi").join(rows, keys, "left_anti")
        new = new.unionByName(lost.withColumn(GONE, F.lit(True)))
    new = new.persist()
    try:
        if not new.isEmpty():
            new.write.mode("errorifexists").parquet(_next_path(spark, root, "c"))
    finally:
        new.unpersist()
    if len(_changes(spark, root)) > CHANGES_KEPT:
        write_version(read_changed(spark, root, keys), root)


def _changes(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the finished changes since the newest finished version."""
    base = max((n for n, done in _versions(spark, root) if done), default=-1)
    return [n for n, done in _versions(spark, root, "c") if done and n > base]


def read_changed(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The table at ``root`` with its changes: of the rows with equal keys, the newest one."""
    base, numbers = read_current(spark, root), _changes(spark, root)
    if not numbers:
        return base
    parts = [spark.read.parquet(f"{root.rstrip('/')}/c={n:08d}").withColumn("_change", F.lit(n)) for n in numbers]
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    newest = Window.partitionBy(*keys).orderBy(F.desc("_change"))
    last = changes.withColumn("_newest", F.row_number().over(newest)).where("_newest = 1")
    kept = base.join(last.select(*keys), list(keys), "left_anti")
    return kept.select(base.columns).unionByName(last.where(~F.col(GONE)).select(base.columns))


def current_version(spark: SparkSession, root: str) -> str | None:
    done = [n for n, ok in _versions(spark, root) if ok]
    return f"{root.rstrip('/')}/v={done[-1]:08d}" if done else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)
