"""Document lengths from flat files of token ids without an index.

A file is a plain sequence of fixed-width little-endian ids in which one id ends each
document.  Files are read in blocks of a few megabytes, each by whatever task is free, and
a block is searched for the end id in one vectorised comparison.  A document may begin
blocks before it ends; a prefix scan over the blocks' counts and last ends, which are two
numbers a block, tells each block how many documents came before and where the open one began.

What follows a file's last end id is a document that has not ended.  A file that is
empty has no documents, and bytes at its end that don't fill an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linewise.session import checkpointed

#: Ids in a block.
BLOCK_IDS = 2 << 20


def open_path(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI, also of one like ``file:/folder``."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(uri, safe="/:@%"))


def _ends(blocks: DataFrame, end: int, kind: str) -> DataFrame:
    """``blocks`` (path, low, high in ids) with ends, the places just after each end id."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.dtype(kind).itemsize
        for batch in batches:
            found = []
            for path, low, high in zip(*(batch[k].to_pylist() for k in ("path", "low", "high"))):
                system, name = open_path(path)
                with system.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at((high - low) * width, low * width), kind)
                found.append(np.flatnonzero(ids == end) + low + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], [*batch.schema.names, "ends"])

    return blocks.mapInArrow(search, "path string, low long, high long, ends array<long>")


def document_lengths(spark: SparkSession, folder: str, end: int, kind: str = "<u2", block_ids: int = BLOCK_IDS) -> DataFrame:
    """path, document (from 0 in each file), start, n_tokens (with the end id) and ended, of every document.

    ``kind`` is the numpy type of the ids, ``start`` the number of ids before the document.
    """
    width = np.dtype(kind).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", F.floor(F.col("length") / width).alias("ids")).where("ids > 0")
    low = F.explode(F.sequence(F.lit(0).cast("long"), F.col("ids") - 1, F.lit(block_ids).cast("long"))).alias("low")
    blocks = files.select("path", "ids", low).select("path", "low", F.least(F.col("low") + block_ids, "ids").alias("high"))
    scanned = checkpointed(_ends(blocks.repartition("path", "low"), end, kind))

    before = Window.partitionBy("path").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    carried = scanned.select("path", "low", F.size("ends").alias("count"), last.alias("last"), (F.lead("low").over(Window.partitionBy("path").orderBy("low")).isNull()).alias("final")).select(
        "path", "low", "final", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("document"), F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(0)).alias("open"))
    rows = scanned.join(carried, ["path", "low"])
    rest = F.when(F.col("final") & (F.coalesce(last, "open") < F.col("high")), F.array("high")).otherwise(F.array().cast("array<long>"))
    stops = rows.select("path", "document", F.size("ends").alias("count"), F.concat(F.array("open"), "ends", rest).alias("cuts"))
    found = stops.select("path", "document", "count", "cuts", F.explode(F.sequence(F.lit(1), F.size("cuts") - 1)).alias("k")).where("k > 0 and k < size(cuts)")
    start, stop = F.element_at("cuts", F.col("k")), F.element_at("cuts", F.col("k") + 1)
    return found.select("path", (F.col("document") + F.col("k") - 1).alias("document"), start.alias("start"), (stop - start).alias("n_tokens"), (F.col("k") <= F.col("count")).alias("ended"))
