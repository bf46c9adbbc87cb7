"""Small file-system operations through Hadoop's FileSystem, so they work on local disks, HDFS and
object stores alike: pointer files, listings and removal of folders a job created itself."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it; used for marks and cursors.

    The new text is written in full to ``<path>.tmp`` first, then moved over the old file; a crash
    between removing the old file and the move leaves the complete ``.tmp``, which
    :func:`read_text` falls back to.
    """
    fs, p = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p):
        fs.delete(p, False)
    fs.rename(tmp, p)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + ".tmp")
        if not fs.exists(tmp):
            return None
        p = tmp
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def latest_complete_version(spark: SparkSession, root: str, prefix: str = "v") -> str | None:
    """Name of the highest ``<prefix><digits>`` folder under ``root`` whose write completed (it holds
    Spark's ``_SUCCESS`` marker); None when there is none. Half-written folders are ignored."""
    names = [n for n in list_children(spark, root) if n.startswith(prefix) and n[len(prefix):].isdigit()]
    for name in sorted(names, key=lambda n: int(n[len(prefix):]), reverse=True):
        if exists(spark, f"{root}/{name}/_SUCCESS"):
            return name
    return None


def new_version(spark: SparkSession, root: str, prefix: str = "v") -> str:
    """Folder for the next version under ``root``: after all others, half-written ones included."""
    numbers = [int(n[len(prefix):]) for n in list_children(spark, root) if n.startswith(prefix) and n[len(prefix):].isdigit()]
    return f"{root}/{prefix}{max(numbers, default=0) + 1:06d}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
