"""Session helpers: a local session for development, and the shared folders jobs write to.

On a cluster the folders come from the session: ``spark.checkpoint.dir`` names the shared
folder used to cut lineage, and ``spark.daypanel.outputDir`` (optional) names where jobs
write their side tables. Only a local session gets a private scratch folder when neither
is set; a cluster session without a checkpoint folder is an error, because a folder on
one machine is not visible to the executors.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.daypanel.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "daypanel") -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use.

    Reads ``spark.checkpoint.dir`` (or the folder already registered on the context).
    When neither is set and the session is local, a fresh scratch folder is created and
    registered; on a cluster that case raises, since executors cannot see a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not conf_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder shared by all executors"
            )
        conf_dir = tempfile.mkdtemp(prefix="daypanel-checkpoint-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their side tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/daypanel-output"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never write into each other's folders."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/run={stamp}-{uuid.uuid4().hex[:8]}"


def table_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """The lasting folder of the table that jobs over ``data_dir`` keep under ``name``; the same in every run."""
    data_dir = data_dir.rstrip("/")
    digest = hashlib.sha256(data_dir.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/tables/{name}/{data_dir.rsplit('/', 1)[-1]}-{digest}"
