"""Corpus operators on small made-up rows, against brute force, exact round trips and the tokenizer library."""

from __future__ import annotations

import base64
import os
import random
import re
import time
from collections import Counter
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from orderloom.llm import embeddings, jaccard
from orderloom.llm.bpe import encode_texts
from orderloom.llm.contamination import drop_contaminated, find_contamination
from orderloom.llm.embeddings import near_duplicate_vectors
from orderloom.llm.groups import compare_in_groups
from orderloom.llm.html_text import extract_main_text, main_text
from orderloom.llm.jaccard import near_duplicate_groups
from orderloom.llm.language import count_runs, predict_language
from orderloom.llm.quality import fit_quality, score_texts, with_statistics
from orderloom.llm.queries import training_sequences
from orderloom.llm.repeats import BlindTrie, remove_repeats
from orderloom.llm.sharding import assign_shards
from orderloom.llm.training_order import PATTERN, in_training_order, pack_sequences, permute, record_type, write_shards
from orderloom.session import ensure_checkpoint_dir

DOCS = "doc_id long, text string, extra string"


def sentence(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, edited copies, a shared passage, periodic text, and odd rows."""
    r = random.Random(1)
    base, passage = sentence(r, 120), sentence(r, 60)
    texts = [base, base, base.upper(), base + " one two three", " ".join(base.split()[:100]), None, "", " \n ", "one two"]
    texts += ["Ab " * 300, "é" * 150 + passage + "日本", sentence(r, 30) + passage + sentence(r, 30), passage]
    texts += [sentence(r, r.randint(1, 80)) for _ in range(30)]
    return [(i, t) for i, t in enumerate(texts)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS).repartition(3)


def word_sets(text):
    words = re.findall(r"[^\x20\t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicate_groups_match_all_pairs(spark, docs):
    sets = {i: word_sets(t) for i, t in docs}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = components(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(table(spark, docs)).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_near_duplicates_are_compared_in_small_blocks(spark, monkeypatch):
    r = random.Random(7)
    base = sentence(r, 200)
    rows = [(i, f"{base} {sentence(r, 6)}") for i in range(60)]
    sizes = []

    def noted(df, column, compare, schema):
        sizes.append(df.groupBy(column).count().agg(F.max("count")).first()[0])
        return compare_in_groups(df, column, compare, schema)

    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 10)
    monkeypatch.setattr(jaccard, "compare_in_groups", noted)
    assert {q.component_id for q in near_duplicate_groups(table(spark, rows)).collect()} == {0}
    assert len(sizes) == 2 and max(sizes) < 45


def test_repeats_match_all_substrings(spark, docs):
    raw = {i: (t or "").encode() for i, t in docs}
    seen = Counter(b[i : i + 200] for b in raw.values() for i in range(len(b) - 199))
    for row in remove_repeats(table(spark, docs)).collect():
        b = raw[row.doc_id]
        gone = {k for i in range(len(b) - 199) if seen[b[i : i + 200]] > 1 for k in range(i, i + 200)}
        assert bytes(row.kept) == bytes(x for k, x in enumerate(b) if k not in gone), row.doc_id
        assert {k for s in row.removed for k in range(s.start, s.stop)} == gone
        assert row.extra == "x"


def test_blind_trie_sorts():
    r = random.Random(2)
    strings = [bytes(r.choices(b"ab", k=12)) for _ in range(300)]
    assert [strings[i] for leaf in BlindTrie(strings).leaves() for i in leaf] == sorted(strings)


def test_tokens_equal_the_library(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["ΣΑΣ İx", "a\x1fb<|endoftext|>C", "#" * 300 + "x" * 200, "don't ½ ² 😀", "é ́"]
    rows = docs + [(100 + i, t) for i, t in enumerate(odd)]
    texts = dict(rows)
    for row in encode_texts(table(spark, rows), path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False)


def test_leaks_match_all_sets(spark, docs):
    items = [(1, docs[12][1]), (2, "one two"), (3, None), (4, "not in any of them at all"), (5, "")]
    want = set()
    for i, item in items:
        for d, text in docs:
            n = min(5, len((item or "").split()))
            words = (text or "").lower().split()
            own = word_sets(text) if n == 5 else {tuple(words[k : k + n]) for k in range(len(words))}
            if n and len(word_sets(item) & own) >= 0.75 * len(word_sets(item)):
                want.add((d, i))
    bench = spark.createDataFrame(items, "item_id long, text string")
    df = table(spark, docs)
    assert {(r.doc_id, r.item_id) for r in find_contamination(df, bench).collect()} == want
    kept = {r.doc_id for r in drop_contaminated(df, bench).collect()}
    assert kept == {d for d, _ in docs} - {d for d, _ in want}


def test_vectors_match_all_pairs(spark):
    r = np.random.default_rng(3)
    x = r.normal(size=(200, 16))
    x[50:80] = x[50] + r.normal(size=(30, 16)) * 0.12
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = components(range(200), np.argwhere(near).tolist())
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {q.vec_id: q for q in near_duplicate_vectors(df).collect()}
    found = sum(got[i].n_links for i in range(200))
    assert len(got) == 204 and found >= 0.9 * (near.sum() - 200)
    assert sum(got[i].component_id == want[i] for i in range(200)) >= 195
    assert all(got[i].n_links == 0 and got[i].kept for i in (200, 201, 202, 203))


def test_vectors_of_each_length_are_linked(spark):
    r = np.random.default_rng(6)
    rows = [(i, r.normal(size=16).tolist()) for i in range(40)] + [(40 + i, r.normal(size=8).tolist()) for i in range(10)]
    rows += [(50, rows[3][1]), (51, rows[44][1]), (52, rows[44][1])]
    got = {q.vec_id: (q.n_links, q.component_id) for q in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got[3] == got[50] == (1, 3)
    assert got[44] == got[51] == got[52] == (2, 44)


def test_only_vectors_with_a_likely_neighbour_are_sent_to_lists(spark, monkeypatch):
    x = np.random.default_rng(8).normal(size=(3000, 32))
    x[100:130] = x[7] + np.random.default_rng(9).normal(size=(30, 32)) * 0.05
    x[200:1200] = x[8]  # copies are one vector with a count
    sent = []

    def noted(df, column, compare, schema):
        sent.append(df.count())
        return compare_in_groups(df, column, compare, schema)

    monkeypatch.setattr(embeddings, "compare_in_groups", noted)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {q.vec_id: (q.n_links, q.component_id) for q in near_duplicate_vectors(df).collect()}
    assert {got[i] for i in (7, *range(100, 130))} == {(30, 7)} and {got[i] for i in (8, *range(200, 1200))} == {(1000, 8)}
    assert sent[-1] < 300


def test_vector_rows_that_repeat_stay_as_many(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((q.vec_id, q.n_links, q.component_id) for q in got) == [(1, 4, 1), (1, 4, 1), (2, 2, 1), (3, 0, 3)]


def test_shards_are_stable_and_gapless(spark):
    df = spark.range(5000).select(F.col("id").alias("doc_id")).union(spark.createDataFrame([(None,), (7,)], "doc_id long"))
    rows = assign_shards(df, "doc_id").collect()
    by_shard: dict[int, list[int]] = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values()) and len(by_shard) == 16
    assert 200 < sum(r.grown_shard == 16 for r in rows) < 400


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_one_to_one(size):
    assert sorted(permute(np.arange(size), size, 5).tolist()) == list(range(size))


def test_shards_hold_every_token_in_order(spark, docs, tmp_path):
    packed = pack_sequences(table(spark, docs), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), length=64)
    ordered = in_training_order(packed, key=9, per_shard=10)
    rows = sorted(ordered.collect())
    assert [r.slot for r in rows] == list(range(len(rows)))
    assert {d for r in rows for d in r.doc_ids} == {d for d, _ in docs}
    write_shards(ordered, str(tmp_path / "shards"))
    read = []
    for shard in range(rows[-1].shard + 1):
        (part,) = (tmp_path / "shards" / f"shard={shard}").glob("part-*")
        read += [x.tobytes() for x in np.fromfile(part, record_type(64))["ids"]]
    assert read == [bytes(r.tokens) for r in rows]
    # Joined in the order in which they were packed, the sequences hold every document's tokens and an end mark each.
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    vocab = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=vocab, special_tokens={})
    marked = sorted(tuple(encoding.encode(t or "", disallowed_special=())) for _, t in docs)
    ids = np.frombuffer(b"".join(r.tokens for r in sorted(packed.collect())), "<u2")
    ends = np.flatnonzero(ids == len(vocab))
    parts = [tuple(part[part != len(vocab)].tolist()) for part in np.split(ids, ends + 1)]
    assert sorted(p for p in parts if p) == [m for m in marked if m]


def test_training_sequences_are_written_to_shards(spark, docs, tables):
    root = tables("documents", [{"doc_id": i, "text": t} for i, t in docs])
    shards = Path(urlparse(ensure_checkpoint_dir(spark)).path)
    before = set(shards.glob("training-shards-*"))
    rows = training_sequences(spark, root).collect()
    (written,) = set(shards.glob("training-shards-*")) - before
    assert rows
    for r in rows:
        (part,) = (written / f"shard={r.shard}").glob("part-*")
        assert np.fromfile(part, record_type(1024))["ids"][r.record].tobytes() == bytes(r.tokens)


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header><h2>Site</h2></header>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="ad">Buy &amp; go</div><article><h1>Big&nbsp; news</h1>
<p>First <b>long</b>\n paragraph &lt;here&gt;<br>with more words in it.<p>Of.</p><aside>Also read</aside>
<div class="comments"><p>Nice!</p></div></article><form>Name</form><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    want = "Big news\nFirst long paragraph <here> with more words in it.\nOf."
    assert main_text(PAGE) == want
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("<p>Plain</p><p>page") == "Plain\npage"
    df = spark.createDataFrame([(1, PAGE, "old"), (2, None, None)], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in extract_main_text(df).collect()} == {1: want, 2: ""}


# A made-up page without an article and without telling class names.
PLAIN_PAGE = """<body><div class="x1"><ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Shop</a></ul></div>
<div class="x2">We have moved.</div><div class="x3"><h1>Rivers</h1><p>{0}</p><p>So it was.</p><ul><li>One</ul><p>{0}</p><p>End.</p></div>
<div class="x4"><h3>More</h3><a href=/1>First of the other stories</a> <a href=/2>Second of the other stories</a></div>
<div class="x5">All rights reserved.</div></body>""".format("The river rose over its banks again and the bridge was closed. " * 4)


def test_main_text_without_article():
    long = ("The river rose over its banks again and the bridge was closed. " * 4).strip()
    assert main_text(PLAIN_PAGE).split("\n") == ["Rivers", long, "So it was.", "One", long, "End."]


@pytest.mark.parametrize("page", [
    '<div class="content with-sidebar"><article><h1>A</h1><p>{0}</p></article><div class="sidebar">Also</div></div>',
    '<div class="sidebar-layout"><article><h1>A</h1><p>{0}</p></article><div class="sidebar">Also</div></div>',
    '<article class="post no-comments"><h1>A</h1><p>{0}</p></article><div class="comments"><article>Nice!</article></div>',
    '<form action="/"><div class="menu"><a href="/">Home</a></div><div><h1>A</h1><p>{0}</p></div></form>',
    '<main><div class="text-widget"><h1>A</h1><p>{0}</p></div><div class="widget">Also</div></main>',
])
def test_main_text_inside_marked_elements(page):
    text = "The river rose over its banks again and the bridge was closed."
    assert main_text(f"<body>{page.format(text)}</body>") == f"A\n{text}"


PROSE = "The river rose over its banks again and the bridge was closed."


@pytest.mark.parametrize("page, want", [
    ('<main><h1>A</h1><p>{0}</p><section class="related-work"><h2>Others</h2><p>{0}</p></section></main>', ["A", PROSE, "Others", PROSE]),
    ('<article><p>{0}</p><p class="hidden-gem">{0}</p><div class="related-posts"><p>{0}</p></div></article>', [PROSE, PROSE]),
    ('<article><p><a href="/k">Kim</a></p><p><a href="/s">Rivers, part 2</a></p><p>{0}</p></article>', ["Kim", "Rivers, part 2", PROSE]),
    ('<article><p>{0}</p><h2>Sources</h2><ul><li><a href="/1">One</a><li><a href="/2">Two</a></ul></article>', [PROSE, "Sources", "One", "Two"]),
])
def test_main_text_keeps_all_of_an_article(page, want):
    assert main_text(f"<body>{page.format(PROSE)}</body>").split("\n") == want


@pytest.mark.parametrize("tag", ["<i>", "<div>", '<div class="menu">', "<b></i>", "<p>", '<span class="ad">'])
def test_time_grows_with_the_page_where_nothing_is_closed(tag):
    def seconds(times: int) -> float:
        began = time.process_time()
        main_text(f"<p>{PROSE}</p>" + f"{tag}word " * times)
        return time.process_time() - began

    seconds(100)
    assert seconds(16_000) < 40 * max(seconds(1_000), 0.01)


def test_main_text_in_many_marked_elements():
    texts = [f"The river rose over its banks on day {i} and the bridge was closed." for i in range(5)]
    page = "".join(f'<div class="text-widget"><p>{t}</p></div>' for t in texts)
    assert main_text(f"<body>{page}</body>").split("\n") == texts


def test_main_text_of_several_articles():
    texts = [f"The river rose over its banks on day {i} and the bridge was closed." for i in range(4)]
    articles = "".join(f'<article class="post"><h2>Day {i}</h2><p>{t}</p></article>' for i, t in enumerate(texts))
    want = [x for i, t in enumerate(texts) for x in (f"Day {i}", t)]
    assert main_text(f"<body><p>Diary</p>{articles}</body>").split("\n") == want


def test_quality_on_unseen_texts(spark):
    r = random.Random(4)
    rows = [(i, sentence(r, 60) + "." if i % 2 else sentence(r, 60).replace(" ", " ### ").upper()) for i in range(400)]
    df = table(spark, rows)
    model = fit_quality(with_statistics(df.where("doc_id < 300")).withColumn("label", F.col("doc_id") % 2))
    scores = {q.doc_id: q.score for q in score_texts(table(spark, rows + [(900, None), (901, "")]), model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 402
    assert sum((scores[i] > 0.5) == bool(i % 2) for i in range(300, 400)) >= 98


def test_language_of_unseen_texts(spark):
    r = random.Random(5)
    words = {"aa": ["thing", "other", "with"], "bb": ["nicht", "schon", "über"]}
    rows = [(i, " ".join(r.choices(words[lang], k=9)), lang) for i in range(60) for lang in words]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    counts = count_runs(df.where("doc_id < 40"))
    got = predict_language(df.where("doc_id >= 40"), counts).collect()
    assert all(q.lang_pred == q.lang and 0 <= q.score <= 1 for q in got)
    odd = predict_language(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), counts).collect()
    assert {(q.lang_pred, q.score) for q in odd} == {("und", 0.0)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicate_groups(none).count() == remove_repeats(none).count() == 0
    assert find_contamination(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert predict_language(none, count_runs(none.withColumn("lang", F.lit("x")))).count() == 0
