"""Packing, mixing, sharding, page texts, token files and nearest vectors."""

import os
import re
import time
from html import unescape
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linewise.llm import html_text, mixing, nearest, packing, sharding, token_files
from linewise.llm.tokenizing import token_ids, vocabulary

PROSE = "A long paragraph of text that tells its reader something, and then goes on for a while."


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=80), st.integers(1, 9))
def test_bins_hold_their_items(lengths, most_open):
    bins, offsets = packing.best_fit(lengths, 50, most_open)
    for number in set(bins.tolist()):
        own = sorted((o, length) for b, o, length in zip(bins.tolist(), offsets.tolist(), lengths) if b == number)
        assert [o for o, _ in own] == [sum(length for _, length in own[:k]) for k in range(len(own))]
        assert sum(length for _, length in own) <= 50


def test_packed_pieces_round_trip(documents, odd_documents):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.packed_sequences(documents, vocabulary()).toPandas()
    for doc_id, text, *_ in odd_documents:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN], "<u4")
        own = rows[rows.doc_id == doc_id].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == packing.SEQUENCE_TOKENS).all()
        assert [crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    filled = rows.groupby("sequence_id").length.sum()
    assert filled.max() <= packing.SEQUENCE_TOKENS
    assert len(filled) <= 1.02 * filled.sum() / packing.SEQUENCE_TOKENS + 1


def test_added_tokens_in_texts():
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>\n", "x  <|endoftext|", "<|endoftext|>"):
        assert token_ids(text, vocabulary(), packing.END_TOKEN, added=True).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_TOKEN]
        assert 50256 not in token_ids(text, vocabulary(), packing.END_TOKEN)


def test_long_white_space_and_words():
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    million = 1_000_000
    for text in (" " * million, "a" + "\n" * million + "b", "x." + "\u3000 " * 60_000 + "<|endoftext|>" + "\t" * million + " y", "\r\n" * 70_000 + "'s", "\x1c" * 120_000 + " z", "q" * million):
        assert token_ids(text, vocabulary(), packing.END_TOKEN, added=True).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_TOKEN]


def test_packing_knows_added_tokens(spark):
    rows = spark.createDataFrame([(1, "a <|endoftext|> b")], "doc_id long, text string")
    assert packing.token_pieces(rows, vocabulary()).first().length == 5


def test_shares_stop_at_their_limits():
    shares = mixing.share_out(15, np.array([3.0, 1, 2]), np.array([4.0, 20, 6]))
    assert shares.tolist() == [4, 5, 6]
    assert mixing.share_out(0, np.array([1.0]), np.array([0.0])).tolist() == [0]


def test_mix_meets_its_targets(spark, sf001, documents):
    for rows in (spark.read.parquet(f"{sf001}/documents.parquet"), documents):
        sizes = rows.select("doc_id", "source", mixing.word_count("text").alias("size"))
        rates = mixing.balanced_rates(sizes, mixing.source_targets(sizes))
        taken = mixing.with_copies(sizes, rates).toPandas()
        assert len(taken) == rows.count() and taken.copies.max() <= mixing.MOST_COPIES
        taken["words"] = taken.copies * taken["size"]
        by = taken.groupby("source", dropna=False).agg(words=("words", "sum"), target=("target", "first"), size=("source_size", "first"), least=("size", "median"))
        assert abs(by.target.sum() - 1.5 * taken["size"].sum()) < 1e-6 * by.target.sum()
        assert (abs(by.words - by.target) <= by.least + 0.01 * by.target).all()


def test_mixed_rows_keep_their_columns(clashing, no_documents):
    mixed = mixing.mixed_documents(clashing)
    assert mixed.columns == clashing.columns
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
    assert mixing.mixed_documents(no_documents).count() == 0


def test_tightest_shards(spark, documents, no_documents):
    rows = sharding.sharded(documents.unionByName(documents.limit(9)), 4).toPandas()
    assert len(rows) == documents.count() + 9
    assert rows.groupby(["text_crc32", "size"]).shard.nunique().max() == 1
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == [*range(len(own))]
    assert sharding.sharded(no_documents).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=200), st.integers(1, 8))
def test_shards_are_enough(sizes, shards):
    sizes = np.array(sizes)
    dealt = sharding.into_shards(sizes, shards)
    assert dealt.max() < shards
    assert np.bincount(dealt, sizes).max() <= 2 * max(sizes.max(), -(-sizes.sum() // shards))


@pytest.mark.parametrize("html, expected", [
    (None, ""), ("", ""), ("plain &amp; text", "plain & text"), ("<p>a&nbsp; b\n c<script>if (1 < 2) x('</p>')</script></p>", "a b c"),
    (f"<div id=menu><a href=/>Home</a></div><header>Site</header><div><p>{PROSE}<p>Short.</div><div class='comments'><p>{PROSE}</div><footer>c", f"{PROSE} Short."),
    (f"<ul><li><a href=x>One</a><li><a href=y>Two</a></ul><h1>Head</h1><p>{PROSE}</p><div class=ad>buy</div><p>End &lt;b&gt; a<b>b</b>c", f"Head {PROSE} End <b> abc"),
    ("<article><header><h1>T</h1></header><p class=x>Hi<p>there<footer>by me</footer></article><aside>other</aside>", "T Hi there"),
    ("<main>a < b<img alt='x>y' src=q>c</main>", "a < bc"), ("<nav>only a menu</nav>", ""),
    (f'<div class="content has-sidebar"><article><p>{PROSE}</article></div>', PROSE), (f'<article class="post category-social"><p>{PROSE}</article>', PROSE),
    (f"<form><div class=widget><main>{PROSE}</main></div></form><div class=sidebar>other</div>", PROSE), (f"<main><p>x<b class=ad>buy</b>{PROSE}</main>", f"x {PROSE}"),
    (f"<div><p>{PROSE}</p></div><ul><li><a>1</a><li><a>2</a><li><a>3</a></ul><article><h2>A teaser that is short</h2></article>", f"{PROSE} A teaser that is short"),
    (f"<div><h1>Title</h1></div><div><p>{PROSE}</p></div><div><h2>Short</h2></div><div><p>Yes.</p></div><div><div><p>{PROSE}</div></div>", f"Title {PROSE} Short Yes. {PROSE}"),
    # reader comments and teasers that are articles themselves
    (f"<article><p>{PROSE}</article><div id=comments><article class=comment-body><p>{PROSE}</article></div>", PROSE),
    (f"<div><p>{PROSE}</div><aside><article><h2>Teaser</h2><p>{PROSE}</article></aside>", PROSE),
    (f"<div><p>{PROSE}</div><ol class=post-comments><li><p>{PROSE}</ol><div class=user-comment>{PROSE}</div><div class=cookie-bar>{PROSE}</div>", PROSE),
    (f"<div class='page has-comments comments-open'><p>{PROSE}</div>", PROSE),
    # pages that lie in one form or in a part whose name also marks asides
    (f"<form><p>{PROSE}<p>{PROSE}</form>", f"{PROSE} {PROSE}"), (f'<div class="search results-page"><p>{PROSE}</div>', PROSE), (f"<div class=social><p>{PROSE}</div><div>x</div>", f"{PROSE} x"),
    (f"<div><p>{PROSE}<form>Your mail <button>Send</button></form><div class=social>Follow us</div><p>{PROSE}</div>", f"{PROSE} {PROSE}"), ("<nav>a</nav><form>Sign in</form>", ""),
    # anchors that are no links or never end, and linked paragraphs within a text
    (f"<a name=top><p>{PROSE}<p>{PROSE}", f"{PROSE} {PROSE}"), (f"<div><div><a href=x>more</div><p>{PROSE}</div>", PROSE),
    (f"<p>{PROSE}" + f"<p><a href=x>{PROSE}</a>" * 3 + f"<p>{PROSE}", " ".join([PROSE] * 5)),
    (f"<h1><a href=x>Title</a></h1><ul><li><a>1</a><li><a>2</a><li><a>3</a></ul><p>{PROSE}", f"Title {PROSE}"),
])
def test_main_text(html, expected):
    assert html_text.main_text(html) == expected


def test_deeply_nested_pages():
    start = time.perf_counter()
    assert html_text.main_text("<div><b class=x><span>" * 60_000 + PROSE + "</span></b></div>" * 60_000) == PROSE
    assert time.perf_counter() - start < 5


def test_articles_of_shipped_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    texts = {r.page_id: r.text for r in html_text.extracted(pages).collect()}
    for page_id, html in pages.select("page_id", "html").collect():
        article = re.search(r"<article>(.*?)</article>", html, re.S)[1]
        plain = re.sub(r"<[^>]*>", "", re.sub(r"</?(p|h1|br)\b[^>]*>", " ", article))
        assert texts[page_id] == " ".join(unescape(plain).split())


@pytest.mark.parametrize("block_ids", [7, 64, 10**6])
def test_document_lengths(spark, tmp_path, block_ids):
    rng, expected = np.random.default_rng(0), []
    for name, count in enumerate((0, 1, 700, 3000, 100, 50)):
        ids = rng.integers(0, 9 if name < 5 else 2, count).astype("<u2")
        if name == 4:
            ids[:] = 3  # a document that doesn't end
        (tmp_path / f"{name} a.bin").write_bytes(ids.tobytes() + b"\1" * (name % 2))
        cuts = [0, *np.flatnonzero(ids == 1) + 1]
        cuts += [len(ids)] if cuts[-1] < len(ids) else []
        expected += [(name, k, a, b - a, bool(ids[b - 1] == 1)) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    found = token_files.document_lengths(spark, str(tmp_path), 1, block_ids=block_ids).collect()
    assert sorted((int(re.search(r"(\d)[^/]*$", r.path)[1]), *r[1:]) for r in found) == sorted(expected)


def test_nearest_vectors(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    rows += [(1000 + k, rows[3][1]) for k in range(30)]  # equal vectors: the smallest ids win
    odd = [(2000, None), (None, rows[0][1]), (2020, [0.0] * 64), (2040, [float("nan")] * 64), (2060, [None] * 64), (2080, [1.0])]
    vectors = nearest.usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    assert vectors.count() == len(rows) + 1  # the one with a single component is searched apart
    found = nearest.nearest(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    hits, wanted = 0, 0
    for query in ids[ids % 20 == 0]:
        score = matrix @ matrix[ids == query][0]
        order = [i for i in np.lexsort((ids, -np.round(score, 12))) if ids[i] != query][:20]
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == [*range(1, 21)]
        hits += len({*own.vec_id} & {*ids[order]})
        wanted += 20
    assert hits >= 0.98 * wanted
    nothing = vectors.limit(0)
    assert nearest.nearest(nothing, nothing).count() == 0


def recall(spark, matrix, step=20):
    """The share of the true 20 nearest that are found for every ``step``-th vector."""
    vectors = spark.createDataFrame([(k, row) for k, row in enumerate(matrix.tolist())], "vec_id long, embedding array<double>")
    found = nearest.nearest(vectors, vectors.where(f"vec_id % {step} = 0")).toPandas().groupby("query_id").vec_id.agg(set)
    hits = 0
    for query in range(0, len(matrix), step):
        order = [i for i in np.argsort(-(matrix @ matrix[query])) if i != query][:20]
        hits += len(found[query] & {*order})
    return hits / (20 * len(range(0, len(matrix), step)))


@pytest.mark.parametrize("lengths", ["one long", "normal", "log-normal", "huge", "tiny"])
def test_recall_whatever_the_lengths(spark, lengths):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4000, 64))
    if lengths == "one long":
        matrix /= np.linalg.norm(matrix, axis=1)[:, None]
        matrix[1234] *= 10_000
    if lengths == "log-normal":
        matrix *= rng.lognormal(size=4000)[:, None]
    assert recall(spark, matrix * {"huge": 1e20, "tiny": 1e-25}.get(lengths, 1)) >= 0.95


def test_recall_in_a_full_shard(spark):
    matrix = np.random.default_rng(2).normal(size=(nearest.SHARD_ROWS, 64))
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    assert recall(spark, matrix, 100) >= 0.9


def test_vectors_of_different_widths(spark):
    vectors = spark.createDataFrame([(20, [1.0]), (2, [2.0]), (40, [1.0, 1.0]), (4, [1e200, 3.0]), (60, [5.0] * 3)], "vec_id long, embedding array<double>")
    found = nearest.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect()
    assert sorted((r.query_id, r.vec_id, r.score) for r in found) == [(20, 2, 2.0), (40, 4, 1e200)]
