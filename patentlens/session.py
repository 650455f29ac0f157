"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import pathlib
import uuid
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "patentlens",
                  shuffle_partitions: int | None = None, driver_memory: str = "16g",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; the session time zone is pinned to UTC so that hour windows
    and date casts do not depend on the machine.  Without ``shuffle_partitions``
    the cluster's own setting holds.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Streaming state (one row per app number) lives in RocksDB on local
        # disk and is checkpointed as a changelog, not held on the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables and lineage cuts go there, never to a machine-local
    temporary folder.  Raises when the setting is missing; callers that run
    locally (tests) set it before calling.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        configured = current
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/patentlens/{purpose}/{uuid.uuid4().hex}"


# Folders that ``materialize`` has written for the table being built.
_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


@contextmanager
def intermediates_removed(spark: SparkSession):
    """Delete what ``materialize`` writes inside the block when it ends, for
    blocks whose result is stored elsewhere by then."""
    written: list[str] = []
    token = _intermediates.set(written)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for path in written:
            fs, p, _ = _fs(spark, path)
            fs.delete(p, True)


def materialize(df, purpose: str):
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage at a point several later steps reuse, so an
    executor lost afterwards costs a re-read rather than a recomputation of
    everything upstream, and later readers prune to the columns they use.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    written = _intermediates.get()
    if written is not None:
        written.append(path)
    df.write.mode("errorifexists").parquet(path)
    from patentlens.sources.raw import spread
    return spread(spark.read.parquet(path))


@contextmanager
def unsorted_partitions(spark: SparkSession, folders: int):
    """Let a partitioned write inside the block keep one file open for each of
    up to ``folders`` folders, instead of sorting the rows by folder first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, folders)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, modification
    times), so a derived table can be reused exactly while its inputs are
    unchanged."""
    h = hashlib.sha256()
    for path in paths:
        fs, p, _ = _fs(spark, path)
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:24]


# Session setting naming the set of stored tables to use.  Jobs that share a
# namespace reuse each other's derived tables; a new namespace starts cold.
STORE_NAMESPACE_CONF = "patentlens.store.namespace"


def store_namespace(spark: SparkSession) -> str:
    return spark.conf.get(STORE_NAMESPACE_CONF, "default")


def output_dir(spark: SparkSession, job: str) -> str:
    """Where a job publishes its files unless it is given a folder."""
    return f"{shared_dir(spark)}/patentlens/output/{store_namespace(spark)}/{job}"


@cache
def definition_version() -> str:
    """A digest of this package's source, so a stored table is never read by
    a version of the code that would build it differently."""
    digest = hashlib.sha256()
    package = pathlib.Path(__file__).parent
    for part in ("functions", "operators", "plans", "sources"):
        for file in sorted((package / part).glob("*.py")):
            digest.update(file.read_bytes())
    return digest.hexdigest()[:12]


def stored_table(df_builder, spark: SparkSession, name: str, inputs: list[str]):
    """Read the committed copy of a derived table for these inputs, or build
    it with ``df_builder()``, write it under the shared folder and commit it.

    Each writer uses its own attempt folder and commits with a marker file
    written last, so concurrent or interrupted builds never expose a partial
    table.
    """
    from patentlens.sources.raw import spread
    base = f"{shared_dir(spark)}/patentlens/stored/{store_namespace(spark)}/{name}/{definition_version()}-{input_fingerprint(spark, inputs)}"
    fs, p, jvm = _fs(spark, base)
    if fs.exists(p):
        for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_COMMITTED")):
                return spread(spark.read.parquet(st.getPath().toString()))
    attempt = f"{base}/{uuid.uuid4().hex}"
    with intermediates_removed(spark):
        df_builder().write.mode("errorifexists").parquet(attempt)
    fs.create(jvm.org.apache.hadoop.fs.Path(attempt, "_COMMITTED"), True).close()
    return spread(spark.read.parquet(attempt))
