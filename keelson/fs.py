"""Small file-system helpers over the Hadoop FileSystem API of the session.

They work on any store Spark can write to (HDFS, object stores, local disks) and only touch
metadata: existence checks, listings of one folder, renames and deletes of paths a job made.
Data never flows through these helpers.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileStatus:
    path: str
    size: int
    modified_ms: int
    is_dir: bool


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    fs, jpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(jpath).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[FileStatus]:
    """Entries directly inside ``path``; empty when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        out.append(
            FileStatus(
                path=str(st.getPath().toString()),
                size=int(st.getLen()),
                modified_ms=int(st.getModificationTime()),
                is_dir=bool(st.isDirectory()),
            )
        )
    return out


def is_empty_or_absent(spark: SparkSession, path: str) -> bool:
    return len(list_dir(spark, path)) == 0


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename where the store offers it (HDFS, local disks)."""
    fs, jsrc = _fs_and_path(spark, src)
    _, jdst = _fs_and_path(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(jsrc, jdst))


def delete(spark: SparkSession, path: str, recursive: bool = False) -> bool:
    """Delete one path.  Callers pass only paths their own job created or listed as its own."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.delete(jpath, recursive))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file (a schema or a marker), overwriting it."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Put a new text in the place of a small metadata file; readers see the old or the new one."""
    temporary = f"{path}.{uuid.uuid4().hex}.tmp"
    write_text(spark, temporary, text)
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        jvm.java.net.URI(path), spark.sparkContext._jsc.hadoopConfiguration())
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files.rename(jvm.org.apache.hadoop.fs.Path(temporary), jvm.org.apache.hadoop.fs.Path(path), overwrite)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file written by :func:`write_text`."""
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
