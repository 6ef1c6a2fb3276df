"""Quality rules: text statistics, two fixed rules and boosted trees learnt from labelled documents.

Statistics come from whole texts.  The trees are fitted on the driver from the
statistics of at most ``MAX_LABELLED`` labelled documents (a fixed choice by hashed
id) and scored inside the tasks, so the text is never shuffled.

Null texts count as empty: no words, so the length rule rejects them.  Without usable
labels only the fixed rules decide.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import boosting
from linewise.llm.arrow_text import BYTE_CODES, Fingerprints, chunks, covered, scramble, texts, windows, word_codes, words

#: Labelled documents that the trees are fitted on, at most.
MAX_LABELLED = 20_000
#: Documents whose probability of good quality is lower are rejected.
LEAST_PROBABILITY = 0.5
REPEAT_WORDS = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MORE_COUNTS = ("n_lines", "n_capitals", "n_digits", "n_marks", "n_stops", "n_distinct_words")
#: Statistics the trees see, and whether more of it may only lower the probability (-1) or either way (0).
_DIRECTIONS = {"length": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1, "line_length": 0, "capitals": 0, "digits": 0, "marks": 0, "sentence_ends": 0, "distinct_words": 0}


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL = _members(b"#*$%&|<>")
_CAPITAL = _members(bytes(range(65, 91)))
_DIGIT = _members(b"0123456789")
_MARK = _members(b"!?\"'()[]{}:;,-_/\\=+~^@`")
_STOP = _members(b".")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    n = len(offsets) - 1
    found = words(data, offsets)
    codes = word_codes(data, found)
    text = found.text
    salt = scramble(np.arange(1, n + 1, dtype=np.uint64))

    def per_text(at: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(at, offsets))

    inside = np.zeros(len(data) + 1, np.int64)
    for start_or_end, step in ((found.start, 1), (found.end, -1)):
        inside[start_or_end] += step
    character = (data & 0xC0) != 0x80
    chars = np.append(0, np.cumsum(character & (np.cumsum(inside)[:-1] > 0)))

    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([offsets[1:], breaks]))
    line_text = np.searchsorted(offsets[1:-1], line_start, side="right") if n > 1 else np.zeros(len(line_start), np.int64)
    full = np.searchsorted(found.start, line_end) > np.searchsorted(found.start, line_start)
    line_text, line_start, line_end = line_text[full], line_start[full], line_end[full]
    lines = Fingerprints(BYTE_CODES[data]).of(line_start, line_end) ^ salt[line_text]
    distinct = np.unique(lines, return_index=True)[1]
    n_lines = np.bincount(line_text, minlength=n)

    first = windows(found.bounds, REPEAT_WORDS)
    spans = Fingerprints(codes).of(first, first + REPEAT_WORDS) ^ salt[text[first]]
    repeats = covered(first[_repeated(spans)], REPEAT_WORDS, len(codes))
    return {
        "n_words": np.diff(found.bounds),
        "word_chars": np.diff(chars[offsets]),
        "n_symbols": per_text(np.flatnonzero(_SYMBOL[data])),
        "n_dup_lines": n_lines - np.bincount(line_text[distinct], minlength=n),
        "n_repeat_words": np.bincount(text[repeats], minlength=n),
        "n_lines": n_lines,
        "n_capitals": per_text(np.flatnonzero(_CAPITAL[data])),
        "n_digits": per_text(np.flatnonzero(_DIGIT[data])),
        "n_marks": per_text(np.flatnonzero(_MARK[data])),
        "n_stops": per_text(np.flatnonzero(_STOP[data])),
        "n_distinct_words": np.bincount(text[np.unique(codes ^ salt[text], return_index=True)[1]], minlength=n),
    }


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts in ``COUNTS`` and those the trees use besides, one value per text."""
    data, offsets = texts(column)
    parts = [_counts(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]) for i, j in chunks(offsets)]
    return {name: np.concatenate([p[name] for p in parts]) if parts else np.zeros(0, np.int64) for name in COUNTS + _MORE_COUNTS}


def _features(c: dict[str, np.ndarray]) -> np.ndarray:
    word, char, line = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([
        np.log1p(c["n_words"]), c["word_chars"] / word, c["n_symbols"] / char, c["n_dup_lines"] / line,
        c["n_repeat_words"] / word, np.log1p(c["n_words"] / line), c["n_capitals"] / char, c["n_digits"] / char,
        c["n_marks"] / char, c["n_stops"] / word, c["n_distinct_words"] / word,
    ], axis=1)


def _map_texts(documents: DataFrame, answer: Callable[[pa.RecordBatch, dict[str, np.ndarray]], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield answer(batch, text_counts(batch["text"]))

    return documents.mapInArrow(run, schema)


def fit_quality_model(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> boosting.Trees | None:
    """Trees for the probability that ``quality`` is 1, or None if the labels don't hold both classes.

    ``labels`` has doc_id and quality; nulls are left out, and of several labels of one
    document the largest counts.
    """
    sample = (labels.where("doc_id is not null and quality in (0, 1)")
              .groupBy("doc_id").agg(F.max("quality").cast("long").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    names = COUNTS + _MORE_COUNTS
    counted = _map_texts(
        labelled.select("doc_id", "quality", "text"),
        lambda batch, c: pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], *(pa.array(c[k]) for k in names)], ["doc_id", "quality", *names]),
        ", ".join(f"{k} long" for k in ("doc_id", "quality", *names)),
    )
    # an id may have very many rows, but only one of them leaves Spark
    measured = counted.groupBy("doc_id", "quality").agg(F.min(F.struct(*names)).alias("least")).select("doc_id", "quality", "least.*").toPandas().sort_values("doc_id")
    if measured["quality"].nunique() < 2:
        return None
    rows = _features({k: measured[k].to_numpy() for k in names})
    return boosting.fit(rows, measured["quality"].to_numpy(float), np.array(list(_DIRECTIONS.values())))


def _judge(c: dict[str, np.ndarray], model: boosting.Trees | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    failed = (c["n_words"] < 10) | (100 * c["n_repeat_words"] > 20 * c["n_words"])
    score = model.probability(_features(c)) if model else np.ones(len(failed))
    return failed, score, ~failed & (score >= LEAST_PROBABILITY)


def judge_documents(documents: DataFrame, model: boosting.Trees | None) -> DataFrame:
    """Counts and verdict per document: doc_id, the counts, base_failed, quality_score and kept."""
    def answer(batch: pa.RecordBatch, c: dict[str, np.ndarray]) -> pa.RecordBatch:
        failed, score, kept = _judge(c, model)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c[k]) for k in COUNTS), pa.array(failed), pa.array(score), pa.array(kept)],
            ["doc_id", *COUNTS, "base_failed", "quality_score", "kept"])

    schema = "doc_id long, " + ", ".join(f"{k} long" for k in COUNTS) + ", base_failed boolean, quality_score double, kept boolean"
    return _map_texts(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), answer, schema)


def keep_good_documents(documents: DataFrame, model: boosting.Trees | None) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns unchanged."""
    names = ["text" if name == "text" else f"column_{i}" for i, name in enumerate(documents.columns)]  # any name passes the tasks so
    plain = documents.toDF(*names)
    return _map_texts(plain, lambda batch, c: batch.filter(pa.array(_judge(c, model)[2])), plain.schema).toDF(*documents.columns)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with trees learnt from the ``labels`` table."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_documents(documents, fit_quality_model(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
