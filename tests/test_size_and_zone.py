"""Many names, very long fields and other time zones change nothing but the amount of work."""

from __future__ import annotations
from daypanel.operators.panel import daily_pivot_discovered
from daypanel.operators.profile import coverage_matrix, daily_record_counts
from daypanel.operators.readings import derive_time_parts
from daypanel.sources.export_files import parse_lines


def _log(spark, rows):
    return spark.createDataFrame(rows, "row_no long, id string, time string, variable string, value double").selectExpr(
        "row_no", "id", "cast(time as timestamp_ntz) as time", "variable", "value"
    )


def test_fifteen_hundred_variables(spark):
    rows = [(k, "a", "2031-03-09 10:00:00", f"v{k}", float(k)) for k in range(1500)]
    log = _log(spark, [*rows, (-1, "a", "2031-03-09 11:00:00", "mood", 7.0), (-2, "b", "2031-03-10 11:00:00", "mood", 5.0)])
    cover = coverage_matrix(log)
    assert cover.count() == 2 * 1501 and cover.where("n_readings = 1").count() == 1502
    pivot = daily_pivot_discovered(log, ["v3"])
    assert pivot.count() == 2 * 1501
    assert pivot.where("id = 'a' and variable = 'v1499'").first()["value"] == 1499.0
    assert daily_record_counts(log).count() == 4


def test_clock_time_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        log = _log(spark, [(1, "a", "2031-03-09 02:30:05.25", "mood", 7.0)])  # the hour that the clock change skips
        assert derive_time_parts(log).first()["time_of_day"] == "02:30:05.250000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_long_fields_and_plain_headers(spark):
    # Made-up export lines, some of them corrupt.
    long_name = "x" * 20_000
    lines = [
        ',id,time,variable,value',
        f'"1","a","2031-03-09 10:00:00","{long_name}",1',
        f'"{long_name}',
        '"3","a ""b"", c","2031-03-09 10:00:00","mood",2',
        ',"a","2031-03-09 10:00:00","mood",2',
    ]
    table = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "file_name string, line_no long, line string")
    got = {r.line_no: r for r in parse_lines(table).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].reason is None and got[1].variable == long_name and got[3].id == 'a "b", c'
    assert got[2].reason == "field_count" and got[4].reason == "row_no"
