"""Feature-table round trips, class edges, and training logs read in blocks; all rows are made up for the tests."""

from __future__ import annotations

import pytest

from daypanel.plans import experiments, export, mood, training_logs
from daypanel.sources import sinks


def test_reload_keeps_ids_and_empty_columns(spark, tmp_path):
    rows = [("007", 1.0, None), ("12", 2.5, None)]
    sinks.write_indexed_csv(spark.createDataFrame(rows, "id string, x double, y double"), f"{tmp_path}/t")
    back = sinks.read_feature_table(spark, f"{tmp_path}/t", {"id": "string", "y": "double"})
    assert back.dtypes == [("id", "string"), ("x", "double"), ("y", "double")]
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_quantile_edges_are_reported(spark, small_dir, tmp_path):
    days = mood.quantile_mood_classes(spark, small_dir, str(tmp_path)).toPandas()
    edges = spark.read.parquet(f"{tmp_path}/quantile_edges").first()["edges"]
    assert edges == sorted(set(edges))
    assert (edges[0], edges[-1]) == (days.average_mood.min(), days.average_mood.max())
    for value, found in zip(days.average_mood, days.quantile_class):
        assert found == max(1, sum(value > e for e in edges))


def test_runs_reach_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(training_logs, "BLOCK_LINES", 2)
    start = "Testing learning rate: 1e-3, features in hidden layer {}, stacked LSTM 1"
    lines = ["Epoch: 0, train loss: 9", start.format(5), "Epoch: 0, train loss: 1.5\r", "noise", "noise",
             "Epoch: 1, train loss: nan", start.format(15), "epoch: 1, train loss: 2", "Epoch: 3, train loss: 0.5"]
    table = spark.createDataFrame([("a", k, line) for k, line in enumerate(lines, 1)], "log_name string, line_no bigint, line string")
    found = training_logs.run_lines(table).orderBy("line_no").collect()
    assert [(r.line_no, r.run_no, r.run.hidden_size) for r in found] == [(2, 1, 5), (3, 1, 5), (6, 1, 5), (7, 2, 15), (9, 2, 15)]


def test_importances_are_shares(spark, small_dir):
    found = experiments.forest_feature_importances(spark, small_dir).toPandas()
    assert len(found) == 22 and (found.importance >= 0).all()
    assert found.groupby("task").importance.sum().round(9).isin([0, 1]).all()
    assert found.groupby("task")["rank"].apply(list).map(lambda r: r == list(range(1, 12))).all()


def test_stopped_ingest_stores_each_line_once(spark, monkeypatch, tmp_path):
    texts = ['"1","P1","2031-03-01 10:00:00.000","mood",7', '"2","P1","2031-03-01 11:00:00.000","mood",8', "broken"]
    lines = spark.createDataFrame([("a.csv", k, t) for k, t in enumerate(texts, 2)], "file_name string, line_no bigint, line string")
    append = sinks.append_table

    def stops(df, path):
        if path.endswith("done_files"):
            raise OSError("stopped")
        append(df, path)

    monkeypatch.setattr(sinks, "append_table", stops)
    with pytest.raises(OSError):
        export.ingest_lines(spark, lines, str(tmp_path))
    monkeypatch.setattr(sinks, "append_table", append)
    for _ in range(2):
        export.ingest_lines(spark, lines, str(tmp_path))
        assert spark.read.parquet(f"{tmp_path}/event_log_exports").count() == 2
        assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1
