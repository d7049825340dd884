"""Session helpers: the shared work folder and table loading.

Jobs that write (indexes, topic folders, checkpoints) place their output in a
fresh folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), never in a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session.

    Reads ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``).  When neither is set, a local-mode
    session gets a fresh folder of its own; a cluster session raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a remote (Connect) session exposes no SparkContext
    if not root and context is not None:
        jdir = context._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and context is not None and context.master.split("[")[0] == "local":
        # A local session has no cluster: its own machine is the shared storage.
        root = tempfile.mkdtemp(prefix="marketstream-")
        context.setCheckpointDir(root)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output and checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder path for one run of ``job`` under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/marketstream/{job}-{uuid.uuid4().hex[:12]}"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables: ``<tables_dir>/<name>.parquet``, a file or a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """The path from which a stream reads the table ``name``, whether it is one file or a folder.

    File streams take a single file only as a match of a pattern, so the last letter is one.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
