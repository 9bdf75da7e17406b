"""Corpus operators on small rows against brute force, exact round trips and held-out rows."""

import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tempest.llm import (benchmark_overlap, fingerprints, near_duplicates, sharding, source_mix, token_counts, token_files,
                         toxicity, url_filter)
from tempest.llm.components import connected_components
from tempest.llm.main_text import main_text
from tempest.llm.queries import tokenizer_path
from tempest.llm.tables import WordHashes

DOCS = "doc_id long, text string, source string, id string"
ODD_TEXTS = [None, "", " \n ", "one", "one", "Été à la plage, 3 fois!", "word " * 3000, "a\tb\r\nc", "it's <b>I'll</b>\u3000漢字 e\u0301", "ΑΣ Σ"]


def corpus(spark, texts):
    """Documents with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)], DOCS)


def sentence(rng, words=40):
    return " ".join(rng.choice(["river", "stone", "light", "moves", "under", "green", "hills", "and", "the", "of"]) + str(rng.randrange(60)) for _ in range(words))


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = sentence(rng, 90).split()
        for _ in range(8):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r["id"]: r for r in near_duplicates.near_duplicates(spark, corpus(spark, texts)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_signature_estimates_similarity():
    words = WordHashes()
    text = sentence(random.Random(1), 800).encode()
    a, b = near_duplicates.shingle_set(text, words), near_duplicates.shingle_set(text[:len(text) * 4 // 5], words)
    pack = lambda s: np.frombuffer(near_duplicates.pack_signature(near_duplicates.minima(s)), np.uint64)
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs(near_duplicates.estimate_similarity(pack(a), pack(b)[None])[0] - true) < 0.15


def test_connected_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (101, 100)]
    found = dict(connected_components(spark, spark.createDataFrame(edges, "u long, v long")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(5)
    texts = [sentence(rng, rng.randrange(1, 60)) for _ in range(600)] + ["copy of one text"] * 90 + [None, "", ""]
    rows = sharding.shard_documents(spark, corpus(spark, texts), 4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == len(texts) and sizes.max() - sizes.min() < 0.02 * sizes.sum()
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])


def test_water_filling_reshares_the_excess():
    assert source_mix.water_fill([10, 100, 100], [3, 1, 2], 120, 2) == pytest.approx([20, 100 / 3, 200 / 3])
    assert source_mix.water_fill([10, 10], [1, 1], 100, 2) == [20, 20]
    assert source_mix.water_fill([], [], 0, 2) == []


def test_mix_meets_each_target_to_the_word(spark):
    rng = random.Random(2)
    docs = corpus(spark, [None, "", *(sentence(rng, rng.randrange(1, 80)) for _ in range(300))])
    rows = source_mix.mix_sources(spark, docs, lambda names: [3, 1, 2, 3][:len(names)])
    frame = rows.toPandas().fillna({"source": "-"})
    by = frame.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (by["taken"] - by["target"]).abs().max() <= 0.5 and (frame["taken"] <= 2 * frame["size"]).all()
    assert sorted(rows.collect(), key=str) == sorted(source_mix.mix_sources(spark, docs, lambda names: [3, 1, 2, 3][:len(names)]).collect(), key=str)
    repeated = source_mix.repeat_documents(docs, rows)
    assert repeated.columns == docs.columns and repeated.where("doc_id = 0").count() == 1


def test_token_files_round_trip(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = token_files.encode_and_read_back(spark, corpus(spark, ODD_TEXTS), tokenizer_path()).orderBy("doc_id").collect()
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in ODD_TEXTS]
    assert [r["n_tokens"] for r in rows] == [len(w) for w in want]
    assert [r["ids_crc32"] for r in rows] == [zlib.crc32(np.array(w, "<u4").tobytes()) for w in want]
    assert [r["start"] for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]


def test_piece_counter_equals_greedy_matching():
    rng = random.Random(4)
    pieces = {"a", "b", "c"} | {"".join(rng.choices("abc", k=rng.randrange(2, 7))) for _ in range(40)}
    counter = token_counts.PieceCounter(pieces)
    for _ in range(500):
        word = rest = "".join(rng.choices("abc", k=rng.randrange(1, 25)))
        steps = 0
        while rest:
            rest = rest[max(len(p) for p in pieces if rest.startswith(p)):]
            steps += 1
        assert counter.count(word) == steps
    assert counter.count("abx") is None and counter.count("") == 0


def test_fingerprints_add_up():
    words = WordHashes()
    of = lambda text: fingerprints.fingerprint(text, words)
    assert str(of("a b\nc d\ne")) == str(of("e\nc d\na b")) != str(of("a b c d\ne"))
    assert str(of("first one\nsecond") + of("third")) == str(of("third\nfirst one\nsecond"))
    assert str(of("first\nsecond") - of("second")) == str(of("first"))
    text = sentence(random.Random(6), 400)
    assert of(text).likeness(of(text)) == 1 and of("").likeness(of("")) == 1 and of("").likeness(of("a b")) == 0
    assert 0.3 < of(text).likeness(of(fingerprints.replace_second_half(text, sentence(random.Random(7), 400)))) < 0.7


def test_next_document_is_found_across_chunks(spark):
    texts = [f"text {i}" for i in range(50)]
    rows = fingerprints.compare_with_edits(spark, corpus(spark, texts)).orderBy("doc_id").collect()
    after = [fingerprints.fingerprint(t, WordHashes()) for t in texts[1:] + texts[:1]]
    assert [r["doc_id"] for r in rows] == list(range(50))
    assert [str(f) for f in after] == [r["fingerprint"] for r in rows[1:] + rows[:1]]


def test_likeness_of_a_text_that_repeats_one_word():
    words = ["again"] * 65_537
    a = fingerprints.fingerprint(" ".join(words), WordHashes())
    b = fingerprints.fingerprint(" ".join(words[100:] + [f"other{i}" for i in range(100)]), WordHashes())
    assert a.likeness(b) > 0.99


def test_one_odd_url_hardly_moves_the_threshold():
    scores, accepted = np.array([-4.0, -3.5, -3.0] * 20 + [3.0, 3.5, 4.0] * 20), np.repeat([0, 1], 60)
    usual = url_filter.even_threshold(scores, accepted, np.ones(120))
    odd = url_filter.even_threshold(np.append(scores, -3.9), np.append(accepted, 1), np.ones(121))
    assert abs(usual) < 0.1 and abs(odd) < 1
    assert url_filter.even_threshold(scores[:60], accepted[:60], np.ones(60)) == 0


def test_url_rules_and_models(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "bad.org", "/en/")]
    urls = [None, "no scheme", "http://A.bad.ORG/en/1?q", "http://notbad.org/en/1", "http://bad.org", "x://y.net/p#f"]
    urls += [f"http://site{i}.org/good/{i}" for i in range(80)] + [f"http://w{i}.bad.org/en/pills-{i}" for i in range(80)]
    urls += ["http://new.net/good/7", "http://new.net/en/pills-5"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(spark, pages, rules).orderBy("id").collect()]
    assert [g[:3] for g in got[:6]] == [("", "", None), ("", "", None), ("a.bad.org", "/en/1", "bad.org/en/"), ("notbad.org", "/en/1", "org/"),
                                        ("bad.org", "", None), ("y.net", "/p", None)]
    assert got[2][3] == "block" and got[3][3] == "allow" and [g[3] for g in got[-2:]] == ["allow", "block"]


def test_url_scores_come_from_exact_counts(spark):
    rng = random.Random(4)
    # Made-up URLs with 1.3 million different runs of characters.
    urls = [("".join(chr(rng.randrange(33, 127)) for _ in range(600)), i % 2) for i in range(600)] + [("new/" + "ab" * 9, None)]
    gains = url_filter.pair_gains(spark, spark.createDataFrame(urls, "url string, accepted int"))
    counts = [Counter(), Counter()]
    for url, label in urls[:-1]:
        raw = b"\xfe" * 5 + url.encode() + b"\xff"
        for i in range(5, len(raw)):
            for k in range(6):
                counts[label].update([(raw[i - k:i], None), (raw[i - k:i], raw[i])])

    def chance(count, pair):
        value = 1 / 256
        for k in range(6):
            context = pair[5 - k:5]
            value = (count[context, pair[5]] + url_filter.SMOOTHING * value) / (count[context, None] + url_filter.SMOOTHING)
        return value

    found = gains.toPandas()
    assert found["pair"].is_unique and len(found) > 300_000
    for pair, gain in found.sample(3000, random_state=1).itertuples(index=False):
        raw = pair.to_bytes(6)
        assert gain / url_filter.UNIT == pytest.approx(np.log(chance(counts[1], raw) / chance(counts[0], raw)), abs=1e-6)


def test_benchmark_items_are_found_despite_edits(spark):
    rng = random.Random(8)
    items = [sentence(rng, 25) for _ in range(20)]
    index = benchmark_overlap.BenchmarkIndex(items)
    for k, item in enumerate(items):
        edited = list(item)
        for _ in range(benchmark_overlap.edit_budget(len(item))):
            edited[rng.randrange(len(edited))] = rng.choice(["", "x", "yz"[:1]])
        before = sentence(rng, 60) + "\n"
        places = list(index.search(before + "".join(edited).upper() + " " + sentence(rng, 60)))
        assert [p.item for p in places] == [k] and abs(places[0].start - len(before)) <= places[0].edits
    assert not list(index.search(sentence(rng, 500)))
    benchmark = spark.createDataFrame([(7, items[0]), (8, None), (9, "short")], "item_id long, text string")
    found = benchmark_overlap.find_benchmark_overlaps(spark, corpus(spark, [None, "", items[0], "shorts, a Short"]), benchmark).collect()
    assert sorted((r["id"], r["item_id"], r["start"], r["end"], r["edits"]) for r in found) == [(2, 7, 0, len(items[0]), 0), (3, 9, 10, 15, 0)]


def fewest_edits(item, text):
    """Edits between ``item`` and the part of ``text`` most like it, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        before, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(before[j - 1] + (c != d), before[j] + 1, row[-1] + 1))
    return min(row)


def test_benchmark_search_equals_full_alignment():
    rng = random.Random(10)
    stem = "which of the following statements about the "
    items = [stem + sentence(rng, 9) for _ in range(12)]
    texts = []
    for k in range(60):
        item = list(items[k % 12])
        for _ in range(rng.randrange(2 * benchmark_overlap.edit_budget(len(item)))):
            item[rng.randrange(len(item))] = rng.choice(["", "x", "yz"])
        texts.append(sentence(rng, 5) + " " + "".join(item) + " " + sentence(rng, 5))
    index = benchmark_overlap.BenchmarkIndex(items)
    want = [{i for i, item in enumerate(items) if fewest_edits(item, t) <= benchmark_overlap.edit_budget(len(item))} for t in texts]
    assert [{o.item for o in index.search(t)} for t in texts] == want and 20 < sum(map(len, want)) < 60


def test_items_that_share_a_phrase_are_rarely_aligned(monkeypatch):
    rng = random.Random(11)
    # Made-up words of random letters, so that unrelated texts share few pieces.
    words = lambda n: " ".join("".join(rng.choices("aeiourstlnmdp", k=rng.randrange(2, 9))) for _ in range(n))
    stem = words(16)
    index = benchmark_overlap.BenchmarkIndex([stem + " " + words(30) for _ in range(300)])
    aligned = []
    monkeypatch.setattr(benchmark_overlap, "align", lambda *a: aligned.append(a))
    assert not list(index.search(words(40) + " " + stem + " " + words(40))) and len(aligned) < 15


@pytest.mark.parametrize(("page", "text"), [
    ("", ""), ("plain &amp; simple", "plain & simple"), ("<script>var a='<p>x</p>'", ""), ("<p>a<p>b", "a\nb"),
    ("<nav><a href=x>menu</a></nav><article><h1>Title</h1><p>One <b>two<br>three.</p></article><footer>end</footer>", "Title\nOne two three."),
    ("<div><h2>Head</h2><div><p>A long first paragraph of text here.</p><p>And a second one that is as long.</p></div></div>"
     "<div class='reader-comments'><p>A comment that is longer than any paragraph of the page itself.</p></div>",
     "Head\nA long first paragraph of text here.\nAnd a second one that is as long."),
    ("<article><p>cut off in the mid", "cut off in the mid"),
    ("<div class='content-with-sidebar'><article><p>The text of the page.</p></article><div class='sidebar'><p>Other pages.</p></div></div>",
     "The text of the page."),
    ("<form><h1>Title</h1><p>All of this page stands in a form.</p><div class='ad'><p>Buy this.</p></div></form>", "Title\nAll of this page stands in a form."),
    ("<article><p>First.</p><h2 id='related-work'>Related work</h2><section id='social-history'><p>Second.</p></section>"
     "<form><p>Your name</p></form></article>", "First.\nRelated work\nSecond."),
    ("<div class='ad'><p>An advertisement far longer than the text of this page.</p></div><article><h1>Title</h1><p>Short.</p></article>", "Title\nShort."),
    ("<div><p>A short text of the page.</p></div><div id='comments'>" + "<p>One of many comments on it.</p>" * 30 + "</div>", "A short text of the page."),
    ("<article><p>One of the first.</p><p>Two of the first article.</p><p>Three.</p></article>"
     "<div><article><p>One of the second.</p><p>Two.</p><p>Three, and a bit more.</p></article></div><div><article><a href=x>Another page</a></article></div>",
     "One of the first.\nTwo of the first article.\nThree.\nOne of the second.\nTwo.\nThree, and a bit more."),
    ("<header><h1>Site</h1></header><article><header class='entry-header'><h1>Title</h1></header><p>Text.</p></article>", "Title\nText."),
    ("<article><p class='share price'>Shares rose.</p><p class='alert'>Sirens were heard.</p><p class='ad'>Buy this.</p></article>",
     "Shares rose.\nSirens were heard."),
    ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", "So x=2 holds."),
    ("<article><p>Text.</p><section id='comments'><p>A reader's comment.</p></section><article class='comment'><p>Another.</p></article></article>", "Text."),
    ("<article><p>One <script>f()</script>two <svg><path d='x'/></svg>three <picture><source src=a><img src=b></picture>four.</p></article>",
     "One two three four."),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_toxicity_on_held_out_texts():
    rng = random.Random(9)
    # Made-up labels: a text is "toxic" if it holds one of three invented words.
    label = [i % 2 for i in range(500)]
    texts = [sentence(rng, 50) + (" " + rng.choice(["grumbel", "snarkov", "blighter"]) if y else "") + " " + sentence(rng, 50) for y in label]
    model, words = toxicity.train(texts[:400], label[:400]), toxicity.WordRows()
    right = [(model.score(t, words) >= 0.5) == bool(y) for t, y in zip(texts[400:], label[400:])]
    assert sum(right) >= 95
    assert all(0 <= model.score(t, words) <= 1 for t in ODD_TEXTS)


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARE_BYTES", 200_000)  # several copies of the network
    rng = random.Random(10)
    # Made-up labels: "grumbel" and "snarkov" are invented words that only toxic texts hold, "snarkov" one text in six.
    ids = [r["id"] for r in spark.range(6000).orderBy(F.xxhash64("id")).collect()]
    toxic = [(i, sentence(rng, 8) + (" grumbel" if n < 5000 else " snarkov"), 1) for n, i in enumerate(ids)]
    rows = spark.createDataFrame(toxic + [(i + 6000, sentence(rng, 9), 0) for i in ids], "doc_id long, text string, toxic int")
    model, words = toxicity.learn(rows.drop("toxic"), rows.drop("text")), toxicity.WordRows()
    judged = [[model.score(f"{sentence(rng, 8)} {word}", words) >= 0.5 for _ in range(50)] for word in ("grumbel", "snarkov", "")]
    assert [sum(j) >= 48 for j in judged] == [True, True, False] and sum(judged[2]) <= 2


def test_empty_table(spark):
    docs = corpus(spark, ["x"]).where("doc_id < 0")
    assert near_duplicates.near_duplicates(spark, docs).count() == 0
    assert sharding.shard_documents(spark, docs).count() == 0
    assert source_mix.mix_sources(spark, docs, lambda names: [1] * len(names)).count() == 0
    assert fingerprints.compare_with_edits(spark, docs).count() == 0
    assert token_files.encode_and_read_back(spark, docs, tokenizer_path()).count() == 0
    assert token_counts.count_pieces(spark, docs, tokenizer_path()).count() == 0
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(spark, docs, model).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.filter_urls(spark, pages, [url_filter.Rule("allow", "org", "/")]).count() == 0
    assert benchmark_overlap.find_benchmark_overlaps(spark, docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_pipeline_over_odd_rows(spark):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    kept = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert kept.count() > 0 and kept.select("doc_id").subtract(docs.select("doc_id")).count() == 0


def test_stages_keep_columns_with_names_of_their_own(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(13)
    rows = [(i, sentence(rng), "web", f"id{i}", f"row{i}", f"copies{i}", f"tox{i}") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id string, _row string, _copies string, toxicity string")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, sentence(rng))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == set(rows)


def test_stages_tell_rows_apart_without_ids(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(12)
    item, copied, shared = (sentence(rng) for _ in range(3))
    texts = [(None, copied)] * 3 + [(5, shared)] * 3 + [(None, item + " " + sentence(rng))] + [(i % 2 or None, sentence(rng)) for i in range(12)]
    docs = spark.createDataFrame([(i, t, "web") for i, t in texts], "doc_id long, text string, source string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    single = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(r["text"] for r in single.collect()) == sorted({t for _, t in texts})
    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, str(tmp_path))
    assert clean.count() == 14 and clean.where(F.col("text").startswith(item)).isEmpty()
    mixed = corpus_pipeline.mix_to_weights(spark, clean, str(tmp_path))
    assert mixed.columns == docs.columns and 20 <= mixed.count() <= 22 and mixed.groupBy("text").count().agg(F.max("count")).first()[0] == 2
