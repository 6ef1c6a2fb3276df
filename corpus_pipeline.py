"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it kept.
All but the last return documents with their columns; ``run`` writes each result as
Parquet to the shared checkpoint folder and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import mixing, ngram_join, packing, quality_rules, substring_dedup
from linewise.llm.tokenizing import vocabulary
from linewise.session import fresh_folder


def reject_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a fixed rule or that trees learnt from the labels reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality_rules.keep_good_documents(docs, quality_rules.fit_quality_model(docs, labels))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each component of similar ones."""
    return ngram_join.without_similar(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take strings of 100 bytes that occurred before out of the texts, and count their characters again."""
    cut = substring_dedup.drop_repeats(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(cut.schema["n_chars"].dataType)) if "n_chars" in cut.columns else cut


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents as often as their source's target asks for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of one length."""
    return packing.packed_sequences(docs, vocabulary())


STAGES = [
    ("quality rules", reject_poor_quality),
    ("n-gram similarity join", keep_one_of_similar),
    ("repeated strings", cut_repeated_strings),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result of the last one."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
