"""Spark session settings the jobs rely on.

Event times are epoch seconds and every date or hour is a UTC one, so the
session time zone must be UTC.  Adaptive query execution stays on so that
shuffle partition counts, join strategies and skewed partitions are decided
at run time from real sizes.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
    # Partners may repeat a member of a JSON object; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "clickwarden",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, replay sinks and lineage cuts live below it.  It must
    be set on a cluster; only local sessions without it get a private folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jsc = spark.sparkContext._jsc
        opt = jsc.sc().getCheckpointDir()
        path = opt.get() if opt.isDefined() else None
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="clickwarden-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


# Run folders this process made, by application; ``release_runs`` removes them.
_RUNS: dict[str, list[str]] = {}


def _path_and_fs(spark: SparkSession, path: str):
    """A Hadoop path with its file system, so that shared folders of any kind work alike."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    target, fs = _path_and_fs(spark, path)
    fs.mkdirs(target)
    _RUNS.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def release_runs(spark: SparkSession) -> None:
    """Remove every run folder that this process made for the session's application.

    Call it when no result that reads intermediate tables is needed any more.
    """
    for path in _RUNS.pop(spark.sparkContext.applicationId, []):
        target, fs = _path_and_fs(spark, path)
        fs.delete(target, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (like ``--py-files``), once per application.

    The package is zipped into the shared checkpoint folder and added with
    ``addPyFile``; jobs that run Python on executors call this before starting.
    """
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = f"{new_run_dir(spark, 'pyfiles')}/clickwarden.zip"
    path, fs = _path_and_fs(spark, target)
    out = fs.create(path, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it back.

    Used where an intermediate result feeds more than one branch of a plan (for
    example clicks that are both aggregated and joined back): the expensive
    part runs once and lineage is cut at a table that survives executor loss.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/data"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
