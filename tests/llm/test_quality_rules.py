import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from linewise.llm import boosting, quality_rules


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    found = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if found[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_of_odd_documents(documents, odd_documents):
    judged = quality_rules.judge_documents(documents, None).select("doc_id", *quality_rules.COUNTS, "base_failed", "kept").collect()
    assert {r[0]: tuple(r[1:6]) for r in judged} == {row[0]: counts(row[1]) for row in odd_documents}
    assert all(r.kept is not r.base_failed for r in judged)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in judged)


def test_trees_keep_their_direction():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 3))
    label = (rows[:, 0] - 0.5 * rows[:, 1] + 0.1 * np.sin(40 * rows[:, 1]) > 0.25).astype(float)  # falls with the second one, but not everywhere
    trees = boosting.fit(rows, label, np.array([0, -1, 0]))
    assert ((trees.probability(rows) > 0.5) == (label == 1)).mean() > 0.9
    more = rows.copy()
    more[:, 1] += rng.random(3000)
    assert (trees.probability(more) <= trees.probability(rows) + 1e-12).all()


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    documents, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    model = quality_rules.fit_quality_model(documents, labels.where("doc_id % 2 = 0"))
    judged = quality_rules.judge_documents(documents, model).where("not base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = judged.groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).collect()
    assert all(share > 0.97 for _, share in right)


def test_no_labels_and_no_documents(spark, no_documents, clashing):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert quality_rules.fit_quality_model(clashing, labels) is None
    assert quality_rules.keep_good_documents(clashing, None).columns == clashing.columns
    assert quality_rules.judge_documents(no_documents, None).count() == 0
