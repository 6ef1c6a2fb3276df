"""Line sources and text sinks.

A *line table* is the columnar form of a directory of text files: one row per
line with ``path``, ``byte_offset`` and ``line`` (stream tables also carry
``received_at``).  Jobs read line tables from Parquet so that scans prune
columns, or read raw text directories with Spark's text source.

Results are written as plain text: fields joined by TAB, no quoting, no
header, one line per row, which is what the line jobs have always produced.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_TABLE_COLUMNS = ("path", "byte_offset", "line")


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, a table of lines."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, uri: str, separator: str | None = None) -> DataFrame:
    """Read one text file or folder as ``line`` rows; blank lines are kept.

    Lines end at LF, CR or CR LF, or only at ``separator`` if one is given, so that lines
    which hold a carriage return come back whole.
    """
    reader = spark.read.option("lineSep", separator) if separator else spark.read
    return reader.text(uri).withColumnRenamed("value", "line")


def read_directory(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """Read every file under ``path`` as one bag of lines (a UNION ALL).

    Sub-directories are searched recursively and folder names are never
    turned into columns.  With ``with_path`` the source file is kept as
    ``path``.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path)
    df = df.withColumnRenamed("value", "line")
    if with_path:
        df = df.select(F.input_file_name().alias("path"), "line")
    return df


def tsv_lines(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """One ``line`` per row: the columns as text joined by TAB; NULL becomes ''."""
    fields = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
        for c in cols
    ]
    return df.select(F.concat_ws("\t", *fields).alias("line"))


def _qualified(spark: SparkSession, path: str):
    """A path's file system, and the path with scheme and folder written out, whatever form it came in."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    given = jvm.org.apache.hadoop.fs.Path(path)
    files = given.getFileSystem(conf)
    return files, jvm.org.apache.hadoop.fs.Path(files.makeQualified(given).toUri().normalize())


def holds_input(spark: SparkSession, path: str, inputs: Sequence[str]) -> str | None:
    """The first of ``inputs`` that ``path`` is or contains, if any."""
    target = _qualified(spark, path)[1].toString().rstrip("/") + "/"
    return next((i for i in inputs if (_qualified(spark, i)[1].toString().rstrip("/") + "/").startswith(target)), None)


def replace_output(df: DataFrame, path: str, kind: str, inputs: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as files of ``kind`` (``text`` or ``parquet``) in place of earlier output at ``path``.

    ``partition_by`` has columns whose values become folders.

    Everything is written to a new folder beside ``path`` first, so a job that fails leaves
    earlier output as it was.  Earlier output is not deleted but renamed, to ``path``
    followed by ``.replaced-`` and a unique suffix.  Refuses a ``path`` that holds one of ``inputs``.
    """
    spark = df.sparkSession
    if found := holds_input(spark, path, inputs):
        raise ValueError(f"output path {path} holds input of this job: {found}")
    files, target = _qualified(spark, path)
    mark = uuid.uuid4().hex
    fresh, old = target.suffix(f".new-{mark}"), target.suffix(f".replaced-{mark}")
    df.write.format(kind).partitionBy(*partition_by).save(fresh.toString())
    if files.exists(target) and not files.rename(target, old):
        raise OSError(f"can't move earlier output {path} aside; the new output is in {fresh}")
    if not files.rename(fresh, target):
        raise OSError(f"can't move the new output {fresh} to {path}")


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists", inputs: Sequence[str] = ()) -> None:
    """Write a single string column as text files.

    ``mode`` is ``errorifexists`` (the default: fail, write nothing and leave
    the existing output alone when ``path`` exists) or ``overwrite`` (see
    ``replace_output``; ``inputs`` are the folders the job reads).  Part files are named
    in partition order, so an ordered DataFrame reads back in order when its files are
    read by name.
    """
    if mode == "overwrite":
        replace_output(df, path, "text", inputs)
    elif mode == "errorifexists":
        df.write.mode(mode).text(path)
    else:
        raise ValueError(f"unsupported write mode: {mode}")


def write_tsv(
    df: DataFrame, path: str, cols: Sequence[str | Column], mode: str = "errorifexists", inputs: Sequence[str] = ()
) -> None:
    """Write ``cols`` as TAB-separated text lines (see ``write_lines``)."""
    write_lines(tsv_lines(df, cols), path, mode, inputs)
