"""Session settings and the shared work folder for saved tables.

Saved tables, stream progress and predictions live under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``).  It is read from the
session; a folder of our own is set only when the session has none and runs
in local mode, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: broadcast small sides once their size is known,
    # coalesce tiny shuffle partitions and split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "satscope", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder that the whole cluster shares, the same in every session.

    This is ``spark.checkpoint.dir`` itself, not the randomly named folder
    that Spark adds to it in each session, so a later session finds what an
    earlier one saved.  In local mode without that setting, a fresh temporary
    folder is used; on a cluster a missing setting is an error, because a
    machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="satscope-"))
    return sc.getCheckpointDir().rpartition("/")[0]


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A uniquely named folder in the shared root; Spark creates it on the first write."""
    return f"{shared_root(spark)}/satscope/{job}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared root and return a reader of it.

    Unlike a checkpoint, the saved copy has known sizes and lets later steps
    read only the columns they need.  Lost executors reread it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and return the saved copy.

    Used before a DataFrame is read by many jobs (model training), so task
    retries and lost executors recompute from the saved copy, not from the
    whole plan.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
