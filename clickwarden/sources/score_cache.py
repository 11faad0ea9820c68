"""The score cache: per-address bucket scores read before and written after each batch.

Each write goes to a new snapshot folder; a snapshot becomes current only when
its commit marker is written, and commit markers are never rewritten.  Readers
take the newest committed snapshot, so a failed or retried batch never exposes
a half-written cache and the previous snapshot stays intact until the commit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CACHE_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("bucket_start", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("expires_at", T.LongType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm


def _commit_name(version: int) -> str:
    return f"{version:020d}.commit"


class ScoreCacheStore:
    """Versioned snapshots of the score cache below ``root``.

    ``retain`` > 0 makes the store delete snapshot folders it wrote itself in
    this run once they are more than ``retain`` versions old; snapshots of
    other runs are never touched.
    """

    def __init__(self, spark: SparkSession, root: str, retain: int = 0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.retain = retain
        self._written: list[tuple[int, str]] = []

    def _versions(self) -> list[int]:
        fs, p, _ = _fs(self.spark, f"{self.root}/_commits")
        if not fs.exists(p):
            return []
        return sorted(int(st.getPath().getName().split(".")[0]) for st in fs.listStatus(p)
                      if st.getPath().getName().endswith(".commit"))

    def _target(self, version: int) -> str:
        fs, p, jvm = _fs(self.spark, f"{self.root}/_commits/{_commit_name(version)}")
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
        target = reader.readLine()
        reader.close()
        return target

    def _commits(self) -> list[tuple[int, str]]:
        return [(v, self._target(v)) for v in self._versions()]

    def latest_version(self, before: int | None = None) -> int | None:
        """The newest committed version, or the newest below ``before``."""
        v = [x for x in self._versions() if before is None or x < before]
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        """The committed snapshot ``version`` (default: the newest); empty when none exists."""
        versions = self._versions()
        if version is None and versions:
            version = versions[-1]
        if version is None or version not in versions:
            return self.spark.createDataFrame([], CACHE_SCHEMA)
        return self.spark.read.schema(CACHE_SCHEMA).parquet(self._target(version))

    def _prune(self) -> None:
        if self.retain <= 0:
            return
        newest = max(v for v, _ in self._written)
        old = [(v, f) for v, f in self._written if v <= newest - self.retain]
        for v, folder in old:
            fs, p, _ = _fs(self.spark, folder)
            fs.delete(p, True)
        self._written = [(v, f) for v, f in self._written if v > newest - self.retain]

    def write(self, scores: DataFrame, version: int) -> str:
        """Write ``scores`` as snapshot ``version`` and commit it; returns the snapshot folder.

        A retry of the same version writes a fresh folder and commits it in place
        of the earlier attempt only if that attempt never committed.
        """
        if version in self._versions():
            return self._target(version)
        folder = f"{self.root}/snapshots/v{version:020d}-{uuid.uuid4().hex}"
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in CACHE_SCHEMA.fields if f.name in scores.columns]
        scores.select(*cols).write.mode("errorifexists").parquet(folder)
        fs, _, jvm = _fs(self.spark, self.root)
        commit_dir = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        fs.mkdirs(commit_dir)
        tmp = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        out.write(bytearray(folder.encode("utf-8")))
        out.close()
        final = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/{_commit_name(version)}")
        if not fs.rename(tmp, final):
            fs.delete(tmp, False)
            return self._target(version)
        self._written.append((version, folder))
        self._prune()
        return folder
