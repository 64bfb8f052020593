"""Where jobs keep their outputs and streaming checkpoints.

Jobs write sink folders and checkpoints under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  Nothing here falls back to a
machine-local temporary folder: on a cluster every executor and a restarted
driver must see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's settings."""
    value = None
    try:
        value = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    except Exception:
        value = None
    if not value:
        try:
            value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF)
        except Exception:
            value = None
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder that every "
            "executor and the driver share"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/keyflow/{job}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the exported table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
