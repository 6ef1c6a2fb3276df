import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents():
    """Documents made up for the tests: nulls, empty and long texts, repeats, runs, near copies and shared passages."""
    rng = random.Random(7)
    words = [a + b for a in ("ka", "lo", "mi", "né", "RU", "s#") for b in ("", "ta", "vo", "x.", "ß")]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    base, passage = prose(120), prose(40)
    texts = [None, "", "   \n\t ", "one two", "One TWO", "a" * 5000, "a b " * 300, " ".join(prose(9000)), " ".join(base), " ".join(base)]
    for k in range(60):
        copy = list(base)
        for _ in range(k % 9):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
        texts.append(rng.choice([" ", "\n", "  "]).join(prose(k) + passage[: k % 41] + prose(5)))
    rows = [(k, text, "xx", f"s{k % 5}" if k % 11 else None, None if text is None else len(text)) for k, text in enumerate(texts)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def documents(spark, odd_documents):
    return spark.createDataFrame(odd_documents, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def small_blocks(monkeypatch):
    """Deal documents into many blocks although there are few."""
    from linewise.llm import blocks

    monkeypatch.setattr(blocks, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(blocks, "BUCKET_KEYS", 1000)


@pytest.fixture(scope="session")
def clashing(documents):
    """The documents with more columns, named like some that the operators use themselves."""
    from pyspark.sql import functions as F

    extra = {name: F.lit(1) for name in ("block", "rest", "size", "part", "copies", "node", "a.b")}
    return documents.withColumns(extra)
