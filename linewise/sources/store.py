"""A stored table that jobs update run by run, with all-or-nothing commits.

Each run writes its new state into a fresh folder under ``<root>/data/`` and only then
publishes a marker file ``<root>/_commits/<version>``, which lists the folders that make up
each part of the store.  The marker is written under another name and renamed, so it appears
whole or not at all, and a run that stops at any point leaves the store as it was and the next
run free to go on.  Of two runs that started from the same version only one can publish the
next; the other fails, and can be run again.  That rests on a rename that doesn't replace
existing files, as on HDFS; on a local disk the check before it leaves a moment in which both
could pass.

A run replaces a part, adds rows to it, or replaces only the rows with certain values of one
column.  Rows that many runs added are merged as they grow, so a run opens a number of folders
that grows with the logarithm of the number of runs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Added pieces of one size that are merged into one of the next.
MERGED_PIECES = 8

_NOTHING: Mapping = MappingProxyType({})


@dataclass(frozen=True)
class Piece:
    """A folder with rows of a part: those that ``runs`` runs added, or those with one ``value`` of a column."""

    part: str
    folder: str
    runs: int = 1
    value: str | None = None


@dataclass(frozen=True)
class Commit:
    version: int
    pieces: tuple[Piece, ...]

    def of(self, part: str) -> list[Piece]:
        return [piece for piece in self.pieces if piece.part == part]


def _folder(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def publish(spark: SparkSession, root: str, commit: Commit) -> None:
    """Make ``commit`` the next version; fails if another run was faster."""
    files, folder = _folder(spark, f"{root}/_commits")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    draft, marker = path(folder, f".{uuid.uuid4().hex}"), path(folder, f"{commit.version:012d}")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps([asdict(piece) for piece in commit.pieces]).encode()))
    stream.close()
    if files.exists(marker) or not files.rename(draft, marker):
        raise RuntimeError(f"another run has published version {commit.version} of {root}; run this one again")


def latest_commit(spark: SparkSession, root: str) -> Commit | None:
    """The highest committed version, or None for an empty store; opens that one's marker only."""
    files, folder = _folder(spark, f"{root}/_commits")
    if not files.exists(folder):
        return None
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    last = max((name for name in names if name.isdigit()), default=None)
    if last is None:
        return None
    stream = files.open(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, last))
    try:
        content = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Commit(int(last), tuple(Piece(**piece) for piece in json.loads(content)))


def _read(spark: SparkSession, root: str, pieces: list[Piece], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{root}/data/{piece.folder}/{piece.part}" for piece in pieces])


def read_part(spark: SparkSession, root: str, commit: Commit | None, part: str, schema: str) -> DataFrame:
    """A part of the committed state, or an empty frame of ``schema``."""
    pieces = commit.of(part) if commit else []
    return _read(spark, root, pieces, schema) if pieces else spark.createDataFrame([], schema)


def read_values(spark: SparkSession, root: str, commit: Commit | None, part: str, schema: str, column: str, values: Collection[str] | None = None) -> DataFrame:
    """The rows of a part laid out by ``column``, all or those with one of ``values``; reads only their files."""
    found = spark.createDataFrame([], schema)
    pieces = [p for p in (commit.of(part) if commit else []) if values is None or p.value in values]
    for folder in sorted({piece.folder for piece in pieces}):
        own = [piece for piece in pieces if piece.folder == folder]
        found = found.unionByName(_read(spark, root, own[:1], schema).where(F.col(column).isin([piece.value for piece in own])))
    return found


def commit_parts(
    spark: SparkSession, root: str, previous: Commit | None, replaced: Mapping[str, DataFrame] = _NOTHING,
    added: Mapping[str, DataFrame] = _NOTHING, by_value: Mapping[str, tuple[DataFrame, str, Collection[str]]] = _NOTHING,
) -> Commit:
    """Write a fresh folder, then publish it as part of the next version.

    ``replaced`` parts are given whole, ``added`` ones by their new rows.  ``by_value`` has rows, a text
    column and the values whose rows they replace; rows with other values stay where they are.
    """
    folder, pieces = uuid.uuid4().hex, list(previous.pieces) if previous else []
    write = lambda df, part: df.write.mode("errorifexists").parquet(f"{root}/data/{folder}/{part}")
    for part, df in replaced.items():
        write(df, part)
        pieces = [p for p in pieces if p.part != part] + [Piece(part, folder)]
    for part, df in added.items():
        runs, merged = 1, []
        while len(same := [p for p in pieces if p.part == part and p.runs == runs]) >= MERGED_PIECES - 1:
            merged += same
            runs *= MERGED_PIECES
            pieces = [p for p in pieces if p not in same]
        write(df.unionByName(_read(spark, root, merged, df.schema)) if merged else df, part)
        pieces.append(Piece(part, folder, runs))
    for part, (df, column, values) in by_value.items():
        # files of a good size, several for a value with very many rows
        df.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(f"{root}/data/{folder}/{part}")
        pieces = [p for p in pieces if p.part != part or p.value not in values] + [Piece(part, folder, value=value) for value in sorted(values)]
    commit = Commit(previous.version + 1 if previous else 0, tuple(pieces))
    publish(spark, root, commit)
    return commit
