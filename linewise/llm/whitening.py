"""Whitened embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation.

Vectors are first put on a whole-number grid, so that their sums, and how far each lies from
the mean, are exact whatever the order of rows.  The centred rows X are written once, in
blocks.  Each step then multiplies X by a direction and X transposed by the result, block by
block in parallel; only vectors as long as one embedding reach the driver.  The driver keeps
every direction at right angles to all before it, on both sides: a left direction is X times
a short vector, so its inner products follow from what the blocks return.  The components are
the singular vectors of the small bidiagonal matrix, turned back.

A start can't reach all directions when some spread equally, so when it has found all it
can, a new one begins at right angles to them.  The steps end when the components wanted have
settled and what is left of the total spread is too little to hold another like them.

Rows with a null or non-finite entry, or no vector, take no part; rows without id do, and so
does each of repeated rows.  Shorter vectors count as ending in zeros.  Directions in which the
vectors don't differ are no components, so there may be fewer than asked for, and none for
a single vector or an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.session import fresh_folder

COMPONENTS = 8
#: Grid steps in 1, and the number that 0 is on the grid.
GRID = 1024
GRID_ZERO = 100_000
#: Numbers in a block of rows.
BLOCK_NUMBERS = 1 << 18
#: Grid numbers are kept within this, so that they are whole in double precision.
_LARGEST = 2.0**52
_SETTLED = 1e-14


class Whitening(NamedTuple):
    """Unit components in the columns of ``directions``, the variance along each, and the total variance."""

    directions: np.ndarray
    variances: np.ndarray
    total: float


def on_grid(vectors: DataFrame) -> DataFrame:
    """vec_id and x, whole numbers, of the rows that take part."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(finite)
    place = lambda c: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), c * GRID)).cast("double")
    return rows.select("vec_id", F.transform("embedding", lambda c: F.floor(place(c)) + GRID_ZERO).alias("x"))


def _sums(rows: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""
    entries = rows.select(F.posexplode("x").alias("dimension", "x"))
    found = entries.groupBy("dimension").agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("sum"), F.count(F.lit(1)).alias("held")).orderBy("dimension").collect()
    count = rows.count()
    return count, [int(r["sum"]) + (count - r["held"]) * GRID_ZERO for r in found]


def _centred(rows: DataFrame, count: int, sums: list[int]) -> DataFrame:
    """Blocks of rows (ids, deviations, centred), the centred vectors as bytes of doubles; written once."""
    width = len(sums)
    # x and its sum as multiples of the count, less a whole number near the mean, stay small and exact
    near = np.array([s // max(count, 1) for s in sums], np.int64)
    rest = np.array([s - count * int(m) for s, m in zip(sums, near)], np.int64)
    taken = max(1, BLOCK_NUMBERS // max(width, 1))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), taken):
                batch = whole.slice(low, taken)
                x = np.full((len(batch), width), GRID_ZERO, np.int64)
                lengths = pa.compute.list_value_length(batch["x"]).to_numpy(zero_copy_only=False)
                x[np.arange(width) < lengths[:, None]] = batch["x"].flatten().to_numpy()
                x -= near
                scaled = count * x.astype(float) - rest
                exact = (scaled**2).sum(axis=1) < 2.0**62
                deviation = ((count * x[exact] - rest) ** 2).sum(axis=1)
                known = np.zeros(len(batch), np.int64)
                known[exact] = deviation
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch["vec_id"].to_pylist()], pa.list_(pa.int64())),
                    pa.array([[d if e else None for d, e in zip(known.tolist(), exact)]], pa.list_(pa.int64())),
                    pa.array([(x - rest / count).tobytes()], pa.binary())], ["ids", "deviations", "centred"])

    path = fresh_folder(rows.sparkSession, "centred")
    rows.mapInArrow(work, "ids array<long>, deviations array<long>, centred binary").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _over_blocks(blocks: DataFrame, width: int, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of what ``product`` makes of a block's centred rows, a short vector."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch["centred"]:
                part = product(np.frombuffer(block.as_buffer()).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = blocks.select("centred").mapInArrow(work, "at long, value double").groupBy("at").agg(F.sum("value")).orderBy("at").toPandas()
    return sums.iloc[:, 1].to_numpy(float)


def _across(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its parts along ``others``, which are unit vectors; taken out twice, against rounding."""
    for _ in range(2 if others else 0):
        basis = np.array(others)
        vector = vector - basis.T @ (basis @ vector)
    return vector


def components(blocks: DataFrame, count: int, width: int, wanted: int) -> Whitening:
    """The ``wanted`` directions in which the centred rows spread most."""
    energy = float(_over_blocks(blocks, width, lambda x: np.array([(x**2).sum()]))[0]) if count and width else 0.0
    if energy == 0:
        return Whitening(np.zeros((width, 0)), np.zeros(0), 0.0)
    rng, scale = np.random.default_rng(0), energy**0.5
    right: list[np.ndarray] = []  # right directions
    short: list[np.ndarray] = []  # X times one of these is a left direction
    back: list[np.ndarray] = []  # X transposed times a left direction
    diagonal, above = [], []
    onward = None
    while True:
        if onward is None:
            onward = _across(rng.normal(size=width), right)
            onward /= np.linalg.norm(onward)
        right.append(onward)
        ahead = onward - (above[-1] * short[-1] if above else 0)

        def both(x: np.ndarray, ahead: np.ndarray = ahead) -> np.ndarray:
            left = x @ ahead
            return np.append(x.T @ left, left @ left)

        *turned, square = _over_blocks(blocks, width, both)
        turned = np.array(turned)
        for own, own_back in zip(short, back):
            along = own @ turned
            ahead, turned, square = ahead - along * own, turned - along * own_back, square - along**2
        size = max(square, 0.0) ** 0.5
        size = size if size > _SETTLED * scale else 0.0
        diagonal.append(size)
        short.append(ahead / size if size else np.zeros(width))
        back.append(turned / size if size else np.zeros(width))
        rest = _across(back[-1], right)
        step = float(np.linalg.norm(rest))
        step = step if step > _SETTLED * scale and len(right) < width else 0.0
        left, values, turn = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        least = values[min(wanted, len(values)) - 1]
        settled = len(values) >= wanted and (step * np.abs(left[-1, :wanted]) <= _SETTLED * scale).all()
        if len(right) == width or (settled and energy - (values**2).sum() < least**2):
            break
        above.append(step)
        onward = rest / step if step else None
    found = values[:wanted] > 1e-9 * scale
    directions = (np.array(right).T @ turn.T)[:, :wanted][:, found]
    return Whitening(directions, values[:wanted][found] ** 2 / count, energy / count)


def whitened(vectors: DataFrame, wanted: int = COMPONENTS) -> DataFrame:
    """A row for each vector of ``vectors`` (vec_id, embedding) that takes part and each component.

    vec_id, component (from 1, by falling variance), n (vectors), deviation (the squared distance
    from the mean on the grid, times n squared; null if that is no 64-bit integer), whitened (the
    place along the component in standard deviations), explained (the component's share of the variance)
    and identity_error (how far the whitened columns' covariance is from the identity, at most).
    """
    rows = on_grid(vectors)
    count, sums = _sums(rows)
    width = len(sums)
    blocks = _centred(rows, count, sums)
    fit = components(blocks, count, width, wanted)
    scaled, kept = fit.directions / np.sqrt(fit.variances), len(fit.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        placed = x @ scaled
        return np.concatenate([(placed.T @ placed).ravel(), placed.sum(axis=0)])

    error = 0.0
    if kept:
        found = _over_blocks(blocks, width, moments) / count
        mean = found[kept * kept:]
        error = float(np.abs(found[:kept * kept].reshape(kept, kept) - np.outer(mean, mean) - np.eye(kept)).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, deviations, block in zip(batch["ids"], batch["deviations"], batch["centred"]):
                placed = np.frombuffer(block.as_buffer()).reshape(len(ids), width) @ scaled
                each = np.repeat(np.arange(len(ids)), kept)
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(ids))),
                    deviations.values.take(pa.array(each)), pa.array(placed.ravel())], ["vec_id", "component", "deviation", "whitened"])

    result = blocks.mapInArrow(place, "vec_id long, component int, deviation long, whitened double")
    shares = F.array(*[F.lit(float(v / fit.total)) for v in fit.variances]) if kept else F.array().cast("array<double>")
    explained: Column = F.get(shares, F.col("component") - 1)
    return result.select("vec_id", "component", F.lit(count).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight main components."""
    return whitened(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
