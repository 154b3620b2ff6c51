"""Session helpers: building a session, locating the shared work folder, size-checked joins."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a join side may hold before it is broadcast instead of shuffled. The side is
# counted first; anything larger takes a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def build_session(master: str = "local[*]", app_name: str = "sievekit", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings every job here relies on."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Small shuffles (distinct attribute sets, candidate prefixes) are coalesced
        # to partitions of at least this size; large ones keep the advisory 64 MB.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables and stream checkpoints under.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh scratch folder of its own, which is then set on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="sievekit-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    root = work_root(spark)
    path = f"{root}/runs/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a parquet table in the shared work folder and read it back.

    Used for tables that feed several later steps: they are computed once, a lost
    executor never forces a long recomputation, and the planner sees the real
    size of the written table when it chooses join strategies.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when a count proves it small.

    Otherwise both sides are shuffled. Left to its estimates, Spark would take rows that are
    generated from a small table for small as well and send all of them through the driver.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small.hint("merge"), on, how)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per session.

    Jobs that run Python inside tasks (``applyInPandasWithState``) need the package on
    every executor. A cluster deployment ships it with ``--py-files`` or installs it;
    when the work root is a local path, as in a local session started from any
    folder, a zip of the package is written under it and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_sievekit_shipped", False):
        return
    root = work_root(spark)
    if "://" in root and not root.startswith("file:"):
        return
    root = root.removeprefix("file://").removeprefix("file:")
    package = os.path.dirname(os.path.abspath(__file__))
    folder = f"{root}/pyfiles"
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/sievekit-{uuid.uuid4().hex[:12]}.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for here, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(here, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(path)
    sc._sievekit_shipped = True


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a parquet table, or None where ``path`` does not exist; any other fault is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
