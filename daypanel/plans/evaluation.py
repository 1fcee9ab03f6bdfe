"""Jobs scoring logged model outputs: regression and class metrics, losses, the run metrics log.

Logged predictions can hold exact copies of a row (a run appended twice); a copy counts once.
Rows whose label or prediction is missing (a scoring failure) are left out of the metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.operators import metrics as m
from daypanel.session import table_folder
from daypanel.sources import sinks
from daypanel.sources.tables import read_predictions

GROUPS = ["run_id", "split"]

_PRED_SQL = """
SELECT DISTINCT run_id, model, task, split, id, date,
       CASE WHEN isnan(label) THEN NULL ELSE label END AS label,
       CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction,
       probabilities, logged_at
FROM predictions
"""

REGRESSION_METRICS_SQL = f"""
WITH p AS (SELECT * FROM ({_PRED_SQL}) x WHERE task = 'regression' AND label IS NOT NULL AND prediction IS NOT NULL),
s AS (SELECT run_id, split, count(*) AS n, sum(power(prediction - label, 2)) AS sse, avg(abs(prediction - label)) AS mae,
             avg(abs(label - prediction) / greatest(abs(label), 2.220446049250313e-16)) AS mape,
             var_pop(label) * count(*) AS sst
      FROM p GROUP BY run_id, split)
SELECT run_id, split, n, sse / n AS mse, sqrt(sse / n) AS rmse, mae,
       CASE WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2, mape
FROM s
"""

TOLERANCE_ACCURACY_SQL = f"""
SELECT run_id, split, count(*) AS n, count(*) FILTER (WHERE abs(prediction - label) < 0.1) AS n_within,
       (count(*) FILTER (WHERE abs(prediction - label) < 0.1)) / count(*) AS within_0_1
FROM ({_PRED_SQL}) x WHERE task = 'regression' AND label IS NOT NULL AND prediction IS NOT NULL
GROUP BY run_id, split
"""

CLASSIFICATION_ACCURACY_SQL = f"""
SELECT run_id, split, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS n_correct,
       (count(*) FILTER (WHERE prediction = label)) / count(*) AS accuracy
FROM ({_PRED_SQL}) x WHERE task = 'classification' AND label IS NOT NULL AND prediction IS NOT NULL
GROUP BY run_id, split
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS (SELECT run_id, split, CAST(label AS INTEGER) AS actual, CAST(prediction AS INTEGER) AS predicted
           FROM ({_PRED_SQL}) x WHERE task = 'classification' AND label IS NOT NULL AND prediction IS NOT NULL),
c AS (SELECT DISTINCT run_id, split, actual AS k FROM p UNION SELECT DISTINCT run_id, split, predicted FROM p),
n AS (SELECT run_id, split, actual, predicted, count(*) AS n FROM p GROUP BY ALL)
SELECT a.run_id, a.split, a.k AS actual, b.k AS predicted, coalesce(n.n, 0) AS n
FROM c a JOIN c b ON a.run_id = b.run_id AND a.split = b.split
LEFT JOIN n ON n.run_id = a.run_id AND n.split = a.split AND n.actual = a.k AND n.predicted = b.k
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH cm AS ({CONFUSION_MATRIX_SQL}),
k AS (SELECT run_id, split, actual AS c,
             sum(n) FILTER (WHERE actual = predicted) AS tp, sum(n) AS support FROM cm GROUP BY 1, 2, 3),
pr AS (SELECT run_id, split, predicted AS c, sum(n) AS pn FROM cm GROUP BY 1, 2, 3),
s AS (SELECT k.run_id, k.split, k.c, CASE WHEN pr.pn = 0 THEN 0.0 ELSE k.tp / pr.pn END AS precision,
             CASE WHEN k.support = 0 THEN 0.0 ELSE k.tp / k.support END AS recall, k.support
      FROM k JOIN pr ON pr.run_id = k.run_id AND pr.split = k.split AND pr.c = k.c),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM s)
SELECT run_id, split, CAST(c AS VARCHAR) AS row_name, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT run_id, split, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f GROUP BY 1, 2
UNION ALL
SELECT run_id, split, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f GROUP BY 1, 2
"""

MEAN_TEST_LOSS_SQL = f"""
WITH p AS ({_PRED_SQL}),
l AS (
  SELECT run_id, split, task, -ln(greatest(probabilities[CAST(label AS INTEGER)], 1e-15)) AS loss FROM p
  WHERE task = 'classification' AND label IS NOT NULL AND probabilities IS NOT NULL
  UNION ALL
  SELECT run_id, split, task, power(prediction - label, 2) FROM p
  WHERE task <> 'classification' AND label IS NOT NULL AND prediction IS NOT NULL)
SELECT l.run_id, l.split, t.task, count(*) AS n, avg(loss) AS loss
FROM l JOIN (
  SELECT run_id, split, task FROM (
    SELECT run_id, split, task, row_number() OVER (PARTITION BY run_id, split ORDER BY count(*) DESC, task) AS r
    FROM p GROUP BY run_id, split, task) x WHERE r = 1
) t ON t.run_id = l.run_id AND t.split = l.split
GROUP BY l.run_id, l.split, t.task
"""

RUN_METRICS_LOG_SQL = f"""
WITH reg AS ({REGRESSION_METRICS_SQL}),
tol AS ({TOLERANCE_ACCURACY_SQL}),
acc AS ({CLASSIFICATION_ACCURACY_SQL}),
rep AS ({CLASSIFICATION_REPORT_SQL}),
loss AS ({MEAN_TEST_LOSS_SQL}),
p AS ({_PRED_SQL}),
mm AS (SELECT run_id, split, model FROM (
         SELECT run_id, split, model, row_number() OVER (PARTITION BY run_id, split ORDER BY count(*) DESC, model) AS r
         FROM p GROUP BY run_id, split, model) x WHERE r = 1),
tt AS (SELECT run_id, split, task FROM (
         SELECT run_id, split, task, row_number() OVER (PARTITION BY run_id, split ORDER BY count(*) DESC, task) AS r
         FROM p GROUP BY run_id, split, task) x WHERE r = 1),
long AS (
  SELECT run_id, split, 'mse' AS metric, mse AS value FROM reg
  UNION ALL SELECT run_id, split, 'rmse', rmse FROM reg
  UNION ALL SELECT run_id, split, 'mae', mae FROM reg
  UNION ALL SELECT run_id, split, 'r2', r2 FROM reg
  UNION ALL SELECT run_id, split, 'mape', mape FROM reg
  UNION ALL SELECT run_id, split, 'within_0_1', within_0_1 FROM tol
  UNION ALL SELECT run_id, split, 'accuracy', accuracy FROM acc
  UNION ALL SELECT run_id, split, 'macro_f1', f1 FROM rep WHERE row_name = 'macro avg'
  UNION ALL SELECT run_id, split, 'weighted_f1', f1 FROM rep WHERE row_name = 'weighted avg'
  UNION ALL SELECT run_id, split, 'loss', loss FROM loss)
SELECT l.run_id, l.split, mm.model, tt.task, l.metric, CAST(l.value AS DOUBLE) AS value
FROM long l JOIN mm USING (run_id, split) JOIN tt USING (run_id, split)
WHERE l.value IS NOT NULL
"""


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_predictions(spark, data_dir).distinct()


def _scored(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    p = _predictions(spark, data_dir)
    return p.filter((F.col("task") == task) & F.col("label").isNotNull() & F.col("prediction").isNotNull())


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE, R² and MAPE per regression run and split."""
    return m.regression_summary(_scored(spark, data_dir, "regression"), groups=GROUPS)


def tolerance_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of regression predictions within 0.1 of the label, per run and split."""
    return m.tolerance_accuracy(_scored(spark, data_dir, "regression"), GROUPS, 0.1)


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of exact class matches per classification run and split."""
    return m.accuracy(_scored(spark, data_dir, "classification"), GROUPS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual-by-predicted counts per run and split over all pairs of its classes."""
    return m.confusion_counts(_scored(spark, data_dir, "classification"), GROUPS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted averages."""
    return m.classification_report(confusion_matrix(spark, data_dir), GROUPS)


def mean_test_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy (classification) or squared error (regression) per run and split."""
    return m.mean_loss(_predictions(spark, data_dir), GROUPS).select("run_id", "split", "task", "n", "loss")


def run_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's metrics in long form: (run_id, split, model, task, metric, value)."""
    p = _predictions(spark, data_dir)
    runs = m.most_common(p, GROUPS, "model").join(m.most_common(p, GROUPS, "task"), GROUPS)
    reg = regression_metrics(spark, data_dir).join(tolerance_accuracy(spark, data_dir).select(*GROUPS, "within_0_1"), GROUPS)
    reg_long = reg.unpivot(GROUPS, ["mse", "rmse", "mae", "r2", "mape", "within_0_1"], "metric", "value")
    acc = classification_accuracy(spark, data_dir).select(*GROUPS, "accuracy")
    rep = classification_report(spark, data_dir)
    f1s = rep.filter(F.col("row_name").isin("macro avg", "weighted avg")).groupBy(*GROUPS).agg(
        F.max(F.when(F.col("row_name") == "macro avg", F.col("f1"))).alias("macro_f1"),
        F.max(F.when(F.col("row_name") == "weighted avg", F.col("f1"))).alias("weighted_f1"),
    )
    cls_long = acc.join(f1s, GROUPS, "full").unpivot(GROUPS, ["accuracy", "macro_f1", "weighted_f1"], "metric", "value")
    loss = mean_test_loss(spark, data_dir).select(*GROUPS, F.lit("loss").alias("metric"), F.col("loss").alias("value"))
    long = reg_long.unionByName(cls_long).unionByName(loss).filter(F.col("value").isNotNull())
    return long.join(runs, GROUPS).select("run_id", "split", "model", "task", "metric", F.col("value").cast("double"))


def run_metrics_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append every run's metrics, with the time logged, to the run metrics table; return them."""
    path = log_dir or table_folder(spark, "run_metrics", data_dir)
    long = run_metrics_long(spark, data_dir)
    stamped = long.select(
        "run_id", "split", "model", "task", F.lit(None).cast("string").alias("params"), "metric", "value",
        F.localtimestamp().alias("logged_at"),
    )
    sinks.append_table(stamped, path)
    return long
