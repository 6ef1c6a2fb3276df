"""Keyed aggregates.

All of these are plain ``groupBy`` aggregates, so Spark combines map-side
(partial aggregation) before the shuffle: a hot key costs one row per task,
not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by_key(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """``*keys, n``: occurrences per key, as a 64-bit count."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "total") -> DataFrame:
    """``*keys, total``: 64-bit sum of an integer column per key."""
    return df.groupBy(*_keys(keys)).agg(F.sum(F.col(value).cast("long")).alias(name))


def max_by_key(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "max_value") -> DataFrame:
    """``*keys, max_value``: the largest value per key."""
    return df.groupBy(*_keys(keys)).agg(F.max(value).alias(name))


def distinct_records(df: DataFrame) -> DataFrame:
    """Exact whole-record DISTINCT (no trimming or case folding)."""
    return df.distinct()


def one_per_key(df: DataFrame, key: str | Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """One value per key, deterministically the smallest in byte order."""
    return df.groupBy(*_keys(key)).agg(F.min(value).alias(name or value))


def frequent(df: DataFrame, keys: str | Sequence[str], min_count: int = 2, name: str = "n") -> DataFrame:
    """Keys held by at least ``min_count`` rows, with their counts."""
    return count_by_key(df, keys, name).where(F.col(name) >= min_count)
