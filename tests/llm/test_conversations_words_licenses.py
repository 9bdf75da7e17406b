"""Prefix trie, spelling variants and license scans on small rows against brute force."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tempest.llm import license_scan, prefix_trie, spelling

TURNS = "conv_id long, turn long, role string, text string, id string, depth long"


def brute_trie(conversations):
    members, children, rows = {}, {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    for node in members:
        children.setdefault(node[:-1], []).append(node) if node else None
    for node in sorted(members, key=len, reverse=True):
        below, n = [rows[c] for c in children.get(node, [])], len(members[node])
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        rows[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, n, len(below), sum(b[5] for b in below) or 1,
                      sum(b[6] for b in below) + (n - 1) * (len(node[-1][1].encode()) if node else 0), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=str)


def test_trie_equals_brute_force(spark):
    rng = random.Random(4)
    # Made-up chat turns: few distinct ones, so that beginnings are shared.
    turns = [("user", "hello"), ("assistant", "Été"), ("", ""), ("user", "x" * 5000)]
    conversations = {i: [rng.choice(turns) for _ in range(rng.randrange(6))] for i in range(60)}
    conversations |= {100 + i: [("user", "same")] * 3 for i in range(70)} | {70000: [("user", "same")] * 3}
    rows = [(c, None if at == 0 else at, role or None, text or None, "x", 1) for c, v in conversations.items() for at, (role, text) in enumerate(v)]
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    got = prefix_trie.prefix_trie(spark, spark.createDataFrame(rows + [(None, 1, "user", "no id", "x", 1)], TURNS), ids=ids)
    assert sorted(map(tuple, got.collect()), key=str) == brute_trie(conversations)
    assert prefix_trie.prefix_trie(spark, spark.createDataFrame([], TURNS)).isEmpty()


def test_sketch_never_calls_a_repeated_value_single(spark):
    values = [(i,) for i in range(3000)] + [(i,) for i in range(0, 3000, 3)]
    table = spark.createDataFrame(values, "a long").repartition(5)
    for log_width in (8, 16):
        single = prefix_trie.proven_single(spark, table, log_width)
        proven = {r[0] for r in table.where(single("a")).collect()}
        assert all(v % 3 for v in proven) and (log_width == 8 or len(proven) > 1500)


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(9)
    words = {"".join(rng.choice("abcéö") for _ in range(rng.randrange(6, 9))): rng.choice([5, 6, 30, 200, 5000]) for _ in range(900)}
    monkeypatch.setattr(spelling, "CELL", 40)
    monkeypatch.setattr(spelling, "BLOCK", 25)
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if words[b] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, near string")
    got = {tuple(r) for r in spelling.spelling_variants(spark, table).collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert spelling.spelling_variants(spark, table.where("n < 0")).isEmpty()


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straße STRASSE straße", None, "", "naïve-naïve " * 5000, "été×÷éÉ 漢字abcdefg1abcdefg"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = dict(spelling.count_words(spark, docs, min_count=1).collect())
    assert got == {"straße": 2, "strasse": 1, "été×÷éÉ": 1, "abcdefg": 2}
    assert dict(spelling.count_words(spark, docs, min_length=5).collect()) == {"naïve": 10000}


def test_license_names_equal_a_plain_search(spark):
    rng = random.Random(2)
    parts = ["MIT", "license", "general", "Public", "apache", "été", "\n", "9", "_", "-"]
    texts = [None, "", "MIT  LICENSE " * 2000] + [" ".join(rng.choice(parts) for _ in range(60)) for _ in range(80)]
    docs = spark.createDataFrame([(i // 2 or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")

    def plain(text):
        words, found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()), []
        for label, phrase in (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")):
            size = len(phrase.split())
            found += [(label, i, i + size) for i in range(len(words)) if words[i:i + size] == phrase.split()]
        return len(words), sorted(found)

    got = license_scan.find_licenses(spark, docs, license_scan.NAMES).collect()
    assert sorted((r["id"] or 0, r["n_words"], sorted((s["label"], s["start"], s["end"]) for s in r["spans"])) for r in got) == sorted(
        (i // 2 or 0, *plain(t)) for i, t in enumerate(texts))


def test_notices_are_found_with_edits(spark):
    notice = next(t for t in license_scan.NOTICES if t.label == "isc").text
    edited = notice.replace("and/or modify,", "").replace("any purpose", "any good purpose")
    docs = spark.createDataFrame([(1, "before " * 9 + edited + " after"), (2, notice[:120]), (3, "permission to use this text")], "doc_id long, text string")
    rows = {r["id"]: r for r in license_scan.find_licenses(spark, docs).collect()}
    assert [(s["label"], s["start"]) for s in rows[1]["spans"]] == [("isc", 9)] and rows[1]["likeness"] > 0.8
    assert not rows[2]["spans"] and 0 < rows[2]["likeness"] < 0.7 and not rows[3]["spans"]
    assert license_scan.find_licenses(spark, docs.where(F.lit(False))).isEmpty()
