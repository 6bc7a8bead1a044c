"""Session helpers: building a session and locating the shared work folder.

Jobs that cut lineage or write intermediate tables do so under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster the library never picks a folder itself;
in local mode, where one machine does all the work, a session without one gets a
private temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


#: So many rows make a task of their own worthwhile, where a fit goes over them again and again.
ROWS_PER_TASK = 4_000


def build_session(app_name: str = "lendscope", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    ANSI mode stays on; every division in the library is written with
    ``try_divide`` so that a zero denominator yields null rather than an error.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def ensure_local_checkpoint_dir(spark: SparkSession) -> None:
    """In local mode only, give a session without a checkpoint folder a fresh private one.

    On a cluster nothing is set: the folder must be shared storage named by
    ``spark.checkpoint.dir``, and jobs that materialise state fail clearly if it is missing.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None):
        return
    if sc.master.startswith("local"):
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendscope-"))


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_root(spark)


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lendscope/{job}/{uuid.uuid4().hex}"


def side_by_side(spark: SparkSession, tasks: list[Callable]) -> list:
    """The tasks' results in order; their Spark jobs run at the same time."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        return [begun.result() for begun in [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def dealt_out(rows: DataFrame, key: str) -> DataFrame:
    """The rows, worked out once, in partitions enough for a fit's many passes to run side by side.

    Spark sizes partitions by bytes, which puts tens of thousands of applicants into one task. Rows are
    dealt and sorted by ``key``, so that seeded fits repeat; frames that have partitions enough stay as they are.
    """
    rows = rows.checkpoint()
    wanted = min(shuffle_partitions(rows.sparkSession), -(-rows.count() // ROWS_PER_TASK))
    if rows.rdd.getNumPartitions() >= wanted:
        return rows
    return rows.repartition(wanted, key).sortWithinPartitions(key).checkpoint()


def ship_package(spark: SparkSession, folder: str) -> str:
    """Zip this package into ``folder`` (a driver-side path) and add it to the workers' path.

    Needed when the package is not installed on the executors: the pandas UDFs
    and ``mapInPandas`` functions are pickled by module reference.
    """
    import os
    import zipfile

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = os.path.join(folder, "lendscope.zip")
    with zipfile.ZipFile(out, "w") as zf:
        for base, _, files in os.walk(os.path.join(root, "lendscope")):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(out)
    return out
