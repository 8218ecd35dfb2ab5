"""Files and folders on any Hadoop file system, through the session's own client."""

from __future__ import annotations

from pyspark.sql import SparkSession


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, hpath = fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder, or an empty list if it is missing."""
    fs, hpath = fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table path holds any visible file (``_`` and ``.`` names are hidden)."""
    fs, hpath = fs_path(spark, path)
    if not fs.exists(hpath):
        return False
    if fs.getFileStatus(hpath).isFile():
        return True
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        p = files.next().getPath()
        rel = p.toString()[len(hpath.toString()) :]
        if not any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            return True
    return False


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path, however it was written."""
    fs, hpath = fs_path(spark, path)
    return fs.makeQualified(hpath).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of one small file."""
    fs, hpath = fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small file that readers see either whole or not at all; an existing file is an error."""
    fs, hpath = fs_path(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    draft = hpath.suffix(".draft")
    stream = fs.create(draft, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(draft, hpath):
        raise FileExistsError(path)
