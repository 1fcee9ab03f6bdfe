"""Jobs on the recurrent network's printed training logs: loss curves and a comparison of settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypanel.sources.tables import read_training_lines

NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
START = rf"^Testing learning rate: ({NUMBER}), features in hidden layer ([0-9]+), stacked LSTM ([0-9]+)\z"
EPOCH = rf"^Epoch: ([0-9]+), train loss: ({NUMBER}|nan)\z"
SCORE = rf"^(Test loss|Accuracy): ({NUMBER}|nan)\z"
BLOCK_LINES = 100_000  # lines of one log that are numbered in one task
SETTINGS = ["learning_rate", "hidden_size", "num_layers"]

# Every start, epoch and score line with the run it belongs to.
RUN_LINES_SQL = rf"""
SELECT *, count(*) FILTER (WHERE line LIKE 'Testing%') OVER (PARTITION BY log_name ORDER BY line_no) AS run_no
FROM (SELECT DISTINCT log_name, line_no, trim(line, ' ' || chr(9) || chr(13)) AS line FROM training_log_lines) l
WHERE regexp_matches(line, '{START}') OR regexp_matches(line, '{EPOCH}') OR regexp_matches(line, '{SCORE}')
"""

RUN_SETTINGS_SQL = rf"""
SELECT log_name, run_no, CAST(regexp_extract(line, '{START}', 1) AS DOUBLE) AS learning_rate,
  CAST(regexp_extract(line, '{START}', 2) AS INT) AS hidden_size,
  CAST(regexp_extract(line, '{START}', 3) AS INT) AS num_layers
FROM ({RUN_LINES_SQL}) r WHERE line LIKE 'Testing%'
"""

TRAIN_LOSS_CURVE_SQL = rf"""
WITH e AS (
  SELECT log_name, run_no, line_no, CAST(regexp_extract(line, '{EPOCH}', 1) AS INT) AS epoch,
    CAST(nullif(regexp_extract(line, '{EPOCH}', 2), 'nan') AS DOUBLE) AS train_loss
  FROM ({RUN_LINES_SQL}) r WHERE line LIKE 'Epoch%'
)
SELECT log_name, CAST(run_no AS INT) AS run_no, learning_rate, hidden_size, num_layers, epoch, train_loss
FROM e JOIN ({RUN_SETTINGS_SQL}) s USING (log_name, run_no)
QUALIFY row_number() OVER (PARTITION BY log_name, run_no, epoch ORDER BY line_no DESC) = 1
"""

COMPARE_LOGGED_SETTINGS_SQL = rf"""
WITH v AS (
  SELECT log_name, run_no, regexp_extract(line, '{SCORE}', 1) AS kind,
    CAST(nullif(regexp_extract(line, '{SCORE}', 2), 'nan') AS DOUBLE) AS x
  FROM ({RUN_LINES_SQL}) r WHERE regexp_matches(line, '{SCORE}')
  QUALIFY row_number() OVER (PARTITION BY log_name, run_no, kind ORDER BY line_no DESC) = 1
),
runs AS (
  SELECT s.*, t.kind IS NOT NULL AND a.kind IS NOT NULL AS finished, t.x AS test_loss, a.x AS accuracy
  FROM ({RUN_SETTINGS_SQL}) s
  LEFT JOIN v t ON t.log_name = s.log_name AND t.run_no = s.run_no AND t.kind = 'Test loss'
  LEFT JOIN v a ON a.log_name = s.log_name AND a.run_no = s.run_no AND a.kind = 'Accuracy'
)
SELECT learning_rate, hidden_size, num_layers, count(*) AS n_runs, count(*) FILTER (WHERE finished) AS n_finished,
  avg(test_loss) FILTER (WHERE finished) AS mean_test_loss, avg(accuracy) FILTER (WHERE finished) AS mean_accuracy,
  max(accuracy) FILTER (WHERE finished) AS best_accuracy
FROM runs GROUP BY ALL
"""


def _part(pattern: str, group: int, kind: str) -> Column:
    """A number out of a line; null for other lines and for ``nan``."""
    found = F.regexp_extract("line", pattern, group)
    return F.when(found != "nan", found).try_cast(kind)


def run_lines(lines: DataFrame) -> DataFrame:
    """Start, epoch and score lines with their run: ``run_no`` and ``run`` (its settings).

    A log can be of any length, so it is numbered in blocks of lines; what the earlier blocks of
    a log hold is then added from one summary row per block. Lines above a log's first start are
    left out.
    """
    texts = lines.dropDuplicates(["log_name", "line_no"]).withColumn("line", F.btrim("line", F.lit(" \t\r")))
    settings = F.struct(*(_part(START, k + 1, t).alias(n) for k, (n, t) in enumerate(zip(SETTINGS, ("double", "int", "int")))))
    known = texts.where(F.rlike("line", F.lit(f"{START}|{EPOCH}|{SCORE}"))).select(
        "log_name", "line_no", "line", F.expr(f"line_no div {BLOCK_LINES}").alias("block"),
        F.when(F.col("line").startswith("Testing"), settings).alias("start"),
    )
    blocks = known.groupBy("log_name", "block").agg(F.count("start").alias("n"), F.max_by("start", F.when(F.col("start").isNotNull(), F.col("line_no"))).alias("last"))
    earlier = Window.partitionBy("log_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(
        "log_name", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.last("last", ignorenulls=True).over(earlier).alias("run_before"),
    )
    inside = Window.partitionBy("log_name", "block").orderBy("line_no")
    numbered = known.withColumn("n", F.count("start").over(inside)).withColumn("run", F.last("start", ignorenulls=True).over(inside))
    return numbered.join(before, ["log_name", "block"]).select(
        "log_name", "line_no", "line", (F.col("n") + F.col("n_before")).cast("int").alias("run_no"),
        F.coalesce("run", "run_before").alias("run"),
    ).where("run_no > 0")


def train_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss per run and epoch; an epoch printed twice keeps its later line."""
    epochs = run_lines(read_training_lines(spark, data_dir)).where(F.col("line").startswith("Epoch"))
    epochs = epochs.select("log_name", "run_no", "run.*", "line_no", _part(EPOCH, 1, "int").alias("epoch"), _part(EPOCH, 2, "double").alias("loss"))
    return epochs.groupBy("log_name", "run_no", *SETTINGS, "epoch").agg(F.max_by("loss", "line_no").alias("train_loss"))


def compare_logged_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, finished runs and their test scores per setting of the recurrent network.

    A run is finished once it has printed both a test loss and an accuracy; its last ones count.
    """
    lines = run_lines(read_training_lines(spark, data_dir))
    loss_at, accuracy_at = (F.when(F.col("line").startswith(k), F.col("line_no")) for k in ("Test loss", "Accuracy"))
    value = _part(SCORE, 2, "double")
    runs = lines.groupBy("log_name", "run_no", "run").agg(
        (F.count(loss_at) * F.count(accuracy_at) > 0).alias("finished"),
        F.max_by(value, loss_at).alias("test_loss"),
        F.max_by(value, accuracy_at).alias("accuracy"),
    )
    loss, accuracy = (F.when(F.col("finished"), F.col(c)) for c in ("test_loss", "accuracy"))
    return runs.select("run.*", "finished", "test_loss", "accuracy").groupBy(*SETTINGS).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if("finished").alias("n_finished"),
        F.avg(loss).alias("mean_test_loss"),
        F.avg(accuracy).alias("mean_accuracy"),
        F.max(accuracy).alias("best_accuracy"),
    )
