"""Small file-system operations through Hadoop's FileSystem API (local, HDFS or object stores)."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one that exists)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs_path(spark, src)
    return bool(fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)))


def list_files(spark: SparkSession, root: str, recursive: bool = True) -> list[str]:
    """Fully qualified paths of the files under ``root``."""
    fs, p = _fs_path(spark, root)
    it = fs.listFiles(p, recursive)
    out = []
    while it.hasNext():
        out.append(str(it.next().getPath().toString()))
    return out


def fingerprint(spark: SparkSession, root: str) -> str:
    """A text that changes when a file below ``root`` is added, removed or written again."""
    fs, p = _fs_path(spark, root)
    it, found = fs.listFiles(p, True), []
    while it.hasNext():
        status = it.next()
        found.append(f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    fs, p = _fs_path(spark, root)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as file listings report it."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toString())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def move_into(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` (creating the parent folder); an atomic publish on most file systems."""
    mkdirs(spark, dst.rsplit("/", 1)[0])
    if not rename(spark, src, dst):
        raise OSError(f"could not move {src} to {dst}")
