"""Tables that last between runs: appended metrics, changed rows, and the refreshed panel."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daypanel.plans import evaluation, export, panel
from daypanel.session import OUTPUT_DIR_CONF, table_folder
from daypanel.sources import versions
from daypanel.sources.tables import read_readings


@pytest.fixture
def output(spark, tmp_path):
    spark.conf.set(OUTPUT_DIR_CONF, f"{tmp_path}/out")
    yield
    spark.conf.unset(OUTPUT_DIR_CONF)


def test_two_runs_append_two_sets_of_metrics(spark, small_dir, output):
    n = [evaluation.run_metrics_log(spark, small_dir).count() for _ in range(2)]
    logged = spark.read.parquet(table_folder(spark, "run_metrics", small_dir))
    assert n[0] == n[1] > 0 and logged.count() == 2 * n[0]
    assert logged.select("logged_at").distinct().count() == 2


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, value string")


def test_the_newest_change_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "CHANGES_KEPT", 3)
    root, want = str(tmp_path), {k: "old" for k in range(6)}
    versions.write_version(table(spark, list(want.items())), root)
    for step in range(5):
        new = {step: f"s{step}", 5: f"s{step}", 10 + step: None}
        versions.write_changes(table(spark, list(new.items())), root, ["id"], gone=table(spark, [(9 + step, "")]).select("id"))
        want = {k: v for k, v in (want | new).items() if k != 9 + step}
        assert dict(map(tuple, versions.read_changed(spark, root, ["id"]).collect())) == want
    assert len(versions._versions(spark, root)) == 2  # the changes were folded into a new version once


def test_unfinished_changes_and_repeated_ones_count_for_nothing(spark, tmp_path):
    root = str(tmp_path)
    versions.write_version(table(spark, [(1, "a"), (2, None)]), root)
    (tmp_path / "c=00000001").mkdir()  # as a stopped write leaves it
    versions.write_changes(table(spark, [(1, "a"), (2, None)]), root, ["id"])
    assert not versions._changes(spark, root)
    versions.write_changes(table(spark, [(1, "b")]), root, ["id"])
    assert versions._changes(spark, root) == [2]
    assert dict(map(tuple, versions.read_changed(spark, root, ["id"]).collect())) == {1: "b", 2: None}


def test_refresh_writes_only_days_that_change(spark, small_dir, output):
    root = table_folder(spark, "daily_panel", small_dir)
    refreshed = export.refresh_daily_panel(spark, small_dir).toPandas()
    (number,) = versions._changes(spark, root)
    written = spark.read.parquet(f"{root}/c={number:08d}")
    exports = export.export_readings(spark, small_dir).select("id", F.to_date("time").alias("date")).distinct()
    assert 0 < written.count() <= exports.count() < len(refreshed)
    assert written.join(exports, ["id", "date"], "left_anti").isEmpty()
    again = export.refresh_daily_panel(spark, small_dir).toPandas()
    assert versions._changes(spark, root) == [number]
    order = ["id", "date"]
    assert again.sort_values(order).reset_index(drop=True).equals(refreshed.sort_values(order).reset_index(drop=True))


def test_refreshed_panel_is_that_of_the_merged_log(spark, small_dir, output):
    merged = export.merge_export_into_log(spark, small_dir).drop("source")
    days = merged.select("id", F.to_date("time").alias("date")).distinct()
    whole = export.recomputed_days(spark, days, merged, small_dir)
    got = export.refresh_daily_panel(spark, small_dir)
    assert got.columns == panel.build_daily_panel(spark, small_dir).columns
    rounded = [F.round(c, 6).alias(c) if t == "double" else c for c, t in whole.dtypes]
    assert got.select(*rounded).exceptAll(whole.select(*rounded)).isEmpty() and got.count() == whole.count()
    assert isinstance(got.first()["date"], dt.date)


def test_refresh_matches_only_replaceable_readings_by_row_number(spark, small_dir, output, monkeypatch):
    matched, touched_days = [], export.touched_days

    def counted(log, exports):
        matched.append(log.count())
        return touched_days(log, exports)

    monkeypatch.setattr(export, "touched_days", counted)
    export.refresh_daily_panel(spark, small_dir)
    log = read_readings(spark, small_dir)
    replaced = log.join(export.export_readings(spark, small_dir), "row_no", "left_semi").count()
    assert replaced <= matched[0] < replaced + log.count() / 10
