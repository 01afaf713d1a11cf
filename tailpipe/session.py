"""Session settings and the shared work folder jobs write their tables to."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar days, adaptive execution for
# runtime re-planning (partition coalescing, skew splits, broadcast
# conversion from measured sizes) and Arrow for the pandas boundary.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tailpipe", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Calendar days and timestamp text are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Whether shuffle files go when a query ends, not when the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session without one gets a fresh
    temporary folder, which is then registered as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tailpipe-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared checkpoint root for one run of a job."""
    from tailpipe.sources.files import FileStore

    path = f"{checkpoint_root(spark)}/tailpipe/{job}/{uuid.uuid4().hex}"
    FileStore(spark).make_folder(path)
    return path


def _write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write a table into a new folder and read it from there.

    The shuffle files of the write are of no more use, so Spark removes them at once.
    """
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(f"{folder}/table")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(f"{folder}/table")


def write_once(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to a new shared folder and read it from there.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    return _write_table(df, job_folder(df.sparkSession, job))


@contextmanager
def passing_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like :func:`write_once` whose tables are removed at the end of the block.

    What outlives the block must be written before it ends.
    """
    from tailpipe.sources.files import FileStore

    made = []

    def write(df: DataFrame) -> DataFrame:
        made.append(job_folder(spark, job))
        return _write_table(df, made[-1])

    try:
        yield write
    finally:
        for folder in made:
            FileStore(spark).remove_folder(folder)


#: Bytes of the rows that a Python worker gets at a time.
ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context), and bound their batches.

    Batches are bounded by bytes unless the session says otherwise, as ten
    thousand long texts would not fit into a worker's memory.

    Steps that run Python inside tasks (``applyInPandas``, ``mapInPandas``)
    pickle functions by reference to their module, so the package is zipped
    in memory, written to the shared checkpoint folder and added with
    ``addPyFile``, which Spark copies to every executor -- the same as
    ``--py-files`` at submit time.
    """
    if spark.conf.get(ARROW_BATCH, None) is None:
        spark.conf.set(ARROW_BATCH, str(ARROW_BATCH_BYTES))
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    # The archive goes to the shared folder, from where Spark copies it to executors.
    archive = job_folder(spark, "pyfiles") + "/tailpipe.zip"
    from tailpipe.sources.files import FileStore

    out = FileStore(spark)
    out.write_bytes(archive, buffer.getvalue())
    sc.addPyFile(archive)
    _SHIPPED.add(key)
