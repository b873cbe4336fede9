"""Session helpers: the shared work folder and small file-system operations.

Every job writes under the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage visible to all executors. Each run takes a fresh sub-folder, so no job ever
deletes or overwrites a path it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Adaptive execution re-plans joins at run time: small sides become broadcasts once their
    # real size is known, skewed partitions are split, and small shuffle partitions coalesce.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

#: Codec of the tables that jobs write. Hashed keys take about half the space that they take with Spark's default.
COMPRESSION = "zstd"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when it is not set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job, under the shared work folder."""
    return f"{work_root(spark)}/tidyload/{label}-{uuid.uuid4().hex[:12]}"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text_atomic(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text`` by writing a hidden temporary file and renaming it.

    Returns False, leaving the existing file untouched, when ``path`` already exists, so two
    writers racing for the same name cannot both win.
    """
    fs, p = _path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(tmp, False)
        return False
    ok = bool(fs.rename(tmp, p))
    if not ok:
        fs.delete(tmp, False)
    return ok


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    fs, p = _path(spark, path)
    fs.setTimes(p, int(millis), -1)
