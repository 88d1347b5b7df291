"""Text operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import mixing, near_groups, neighbours, pieces, quality_model, quality_rules, queries, warc
from salesmart.llm.substring_dedup import remove_repeated_passages
from salesmart.llm.suffix_dedup import remove_repeated_bytes
from salesmart.llm.url_filter import filter_urls

SCHEMA = "doc_id long, text string, source string, doc string"


def corpus():
    """Random words with shared passages, near copies, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(60)]
    texts = [None, "", "  \n\t ", "one two", "One  TWO", "a " * 400, "\u2581 x\n\ny", "😀 " * 30]
    for i in range(24):
        words = [word() for _ in range(rng.randint(5, 150))]
        if i % 3 == 0:
            words[3:3] = passage[rng.randint(0, 20):rng.randint(30, 60)]
        texts.append(" ".join(words))
    for i in range(12):
        words = texts[10 + i % 3].split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    rows = [(100 - i, t, "ab"[i % 2] if i % 7 else None, "clash") for i, t in enumerate(texts)]
    return rows + [(None, texts[10], "a", "clash"), rows[9]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


def _cut(units, starts, length):
    gone = set()
    for i in starts:
        gone.update(range(i, i + length))
    return [u for i, u in enumerate(units) if i not in gone]


def test_repeated_bytes(docs):
    rows, n = corpus(), 40
    texts = [(r[1] or "").encode() for r in rows]
    count = {}
    for t in texts:
        for i in range(len(t) - n + 1):
            count[t[i:i + n]] = count.get(t[i:i + n], 0) + 1
    want = sorted((str(r[0]), len(t), bytes(_cut(t, [i for i in range(len(t) - n + 1) if count[t[i:i + n]] > 1], n)))
                  for r, t in zip(rows, texts))
    got = remove_repeated_bytes(docs, length=n).collect()
    assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in got) == want
    assert all(r.n_removed == r.n_bytes - len(r.kept) for r in got)


def test_repeated_passages(docs):
    rows, n = corpus(), 13
    last = 2**63
    first = {}
    for r in rows:
        w = tuple((r[1] or "").encode().split())
        for i in range(len(w) - n + 1):
            first[w[i:i + n]] = min(first.get(w[i:i + n], last), last if r[0] is None else r[0])
    want = []
    for r in rows:
        w = tuple((r[1] or "").encode().split())
        starts = [i for i in range(len(w) - n + 1) if first[w[i:i + n]] < (last if r[0] is None else r[0])]
        want.append((str(r[0]), len(w), b" ".join(_cut(w, starts, n)).decode()))
    got = remove_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, b" ".join(r.kept.encode().split()).decode()) for r in got) == sorted(want)


def test_cut_passages_leave_the_layout(spark):
    passage = "\n".join(f"w{i}" for i in range(13))
    texts = [passage, f" a\tb\n\n{passage}\n\nc  d\n{passage}", f"\n{passage}\n", "e\n f"]
    got = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [(r.n_removed, r.kept) for r in got.orderBy("doc_id").collect()] == [
        (0, passage), (26, " a\tb\n\n\n\nc  d\n"), (13, "\n\n"), (0, "e\n f")]


def test_family_keys_join_only_sets_of_like_size(spark):
    """Sets with the same rare shingle share a key if their sizes allow similarity, and none if they are far apart."""
    sizes = [*range(1, 200), 3 ** 12, 4 * 3 ** 11, 4 ** 12]
    sets = spark.createDataFrame([(n, [5]) for n in sizes], "n long, prefix array<long>")
    keys = {r.n: set(r["keys"]) for r in sets.select("n", near_groups._family_keys(75).alias("keys")).collect()}
    for a in sizes:
        for b in sizes:
            if a <= b and 100 * a >= 75 * b:
                assert keys[a] & keys[b]
            elif b >= 2 * a:
                assert not keys[a] & keys[b]


@pytest.mark.parametrize("task_shingles", [4_000_000, 300])
def test_near_groups(docs, monkeypatch, task_shingles):
    monkeypatch.setattr(near_groups, "TASK_SHINGLES", task_shingles)
    sets = {}
    for i, text, *_ in corpus():
        w = [x.lower() for x in (text or "").encode().split()]
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = near_groups.near_groups(docs).collect()
    assert len(got) == len(corpus())
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {
        (i, len(s), group.get(i)) for i, s in sets.items()}


def test_similar_labels_match_all_pairs():
    rng = np.random.default_rng(1)
    base = np.arange(60, dtype=np.uint64)
    sets = sorted((np.unique(np.r_[rng.choice(base, rng.integers(30, 60), False),
                                   rng.integers(100, 200, rng.integers(0, 20)).astype(np.uint64)])
                   for _ in range(80)), key=len)
    label = near_groups.similar_labels(sets, 75)
    want = np.arange(len(sets))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(np.intersect1d(x, y)) >= 75 * len(np.union1d(x, y)):
                    want[a] = want[b] = min(want[a], want[b])
    assert len(set(zip(label, want))) == len(set(label)) == len(set(want))


def test_url_rules(spark):
    urls = [("HTTP://A.Example.ORG/es/x?y",), (None,), ("none",), ("x://org#/",), ("a://example.org/ES/",),
            ("a://b.com/de/1",), ("a://notcom/de/",), ("a://example.org/en/12",)]
    got = filter_urls(spark.createDataFrame(urls, "url string"), queries.URL_RULES).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("a.example.org", "/es/x", "example.org/es/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("org", "", None, "allow"), ("example.org", "/ES/", "org/", "allow"), ("b.com", "/de/1", "com/de/", "block"),
        ("notcom", "/de/", None, "allow"), ("example.org", "/en/12", "example.org/en/1", "block")]


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 6)).round(3)
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 6), (902, [1.0, None] + [0.0] * 4), (903, [float("nan")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, F.col("vec_id") % 10 == 0).collect()
    hits = 0
    for q in range(0, 400, 10):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(400), d)) if i != q][:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r[0] for r in mine] == list(range(1, 11))
        assert all(abs(s - d[i]) < 1e-9 for _, i, s in mine)
        hits += len({r[1] for r in mine} & set(want))
    assert hits >= 0.9 * 400
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def _vocabulary():
    own = ["\u2581", "a", "b", "c", "\u2581a", "ab", "\u2581ab", "bc", "abc", "ca", "\u2581c"]
    raw = [f"<0x{b:02X}>" for b in range(256)]
    scores = [-(i * 7 % 11) / 3 - 1 for i in range(len(own))]
    return pieces.Vocabulary(("<unk>", *own, *raw), (0.0, *scores, *[0.0] * 256),
                             (False, *[True] * len(own), *[False] * 256), tuple(range(12, 268)), 0)


def test_pieces_match_all_segmentations():
    v = _vocabulary()
    score = {p: s for p, s, u in zip(v.pieces, v.scores, v.usable) if u}

    def best(text):
        if not text:
            return 0.0
        return max((score[text[:n]] + best(text[n:]) for n in range(1, 5) if text[:n] in score), default=-1e9)

    rng = random.Random(4)
    for _ in range(200):
        text = "".join(rng.choice("abc\u2581") for _ in range(rng.randint(1, 9)))
        assert sum(v.scores[i] for i in v.best_pieces(text)) == pytest.approx(best(text))


def test_pieces_round_trip(docs):
    for v in (_vocabulary(), queries.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))):
        got = pieces.decode(pieces.encode(docs, v), v).collect()
        assert all(r.decoded == (r.text or "") for r in got)


def test_archives(spark, tmp_path):
    rows = [(3, "http://a/ü\n", "same"), (1, None, "same"), (2, "http://b", None), (4, "http://c", "WARC/1.0\r\n\r\nü"),
            (None, "http://d", "same")]
    files = warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path))
    got = {r.page: r for r in warc.read_warc(files).withColumn("page", warc.page_of("record_id"))
           .withColumn("first", warc.page_of("refers_to")).collect()}
    assert {k: (r.record_type, r.first, r.payload_bytes) for k, r in got.items()} == {
        1: ("response", None, 4), 3: ("revisit", 1, 4), None: ("revisit", 1, 4), 2: ("response", None, 0),
        4: ("response", None, 14)}
    assert got[4].payload.decode() == rows[3][2]
    assert got[3].payload_digest == warc.payload_digest(b"same")


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archive(packed):
    """The archive is damaged on purpose: one record loses bytes, the end is cut off."""
    records = []
    for i in range(5):
        body = f"text {i} ".encode() * 50
        one = (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\nWARC-Payload-Digest: "
               f"sha1:{warc.payload_digest(body)}\r\nContent-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"
        packer = zlib.compressobj(wbits=31)
        records.append(packer.compress(one) + packer.flush() if packed else one)
    middle = len(records[1]) // 2
    records[1] = records[1][:middle] + b"??" + records[1][middle + 9:]
    data = b"".join(records)[:-9]
    got = list(warc.salvage(data))
    assert [r["record_id"] for r in got if "record_id" in r] == ["urn:page:0", "urn:page:2", "urn:page:3"]
    gaps = [(r["offset"], r["length"]) for r in got if "problem" in r]
    assert gaps == [(len(records[0]), len(records[1])), (sum(map(len, records[:4])), len(records[4]) - 9)]


def test_quality_model_on_held_out_labels(spark, sf):
    docs, labels = spark.read.parquet(f"{sf}/documents.parquet"), spark.read.parquet(f"{sf}/labels.parquet")
    rows = queries.quality_scores(spark, sf).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert queries.quality_scores(spark, sf).count() == docs.count()


def test_quality_model_learns_from_every_label(spark):
    """The few bad documents are a small part of many labels, and a model that missed any of them would differ."""
    # Made up for the test: good texts of plain words, bad ones full of symbols.
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "CASE WHEN id % 10000 = 7 THEN repeat('#$ ', 20) ELSE concat('plain words ', id) END AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 10000 != 7) AS quality")
    model = quality_model.train(docs, labels)
    strength = np.array([quality_model.features(r.text.encode()) @ model.weights for r in docs.collect()])
    threshold = np.log(quality_model.CUT / (1 - quality_model.CUT)) - model.offset
    assert threshold == pytest.approx(np.quantile(strength, 3 / 30_000))
    assert [r.doc_id for r in quality_model.score(docs, model).where("score < 0.3").orderBy("doc_id").collect()] == [7, 10_007, 20_007]


def test_quality_model_takes_odd_input(docs, spark):
    model = quality_model.train(docs, spark.createDataFrame([(91, 1), (90, None)], "doc_id long, quality int"))
    assert all(0 <= r.score <= 1 for r in quality_model.score(docs, model).collect())


def test_mix(docs):
    got = mixing.mix(docs, queries.source_weights()).collect()
    again = mixing.mix(docs, queries.source_weights()).collect()
    assert len(got) == len(corpus()) and sorted(map(str, got)) == sorted(map(str, again))
    assert all(r.taken <= 3 * r["size"] for r in got)
    for source in ("a", "b", None):
        rows = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= mixing.BLOCK
    assert mixing.mix(docs.limit(0), queries.source_weights()).count() == 0


def test_text_measures(docs):
    blank = "[\x20\x09-\x0d]+"
    for r in quality_rules.judge(quality_rules.text_measures(docs)).collect():
        text = r.text or ""
        words = [w for w in re.split(blank, text) if w]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {k for i, x in enumerate(runs) if runs.count(x) > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.sub(blank, "", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (remove_repeated_bytes(none), remove_repeated_passages(none), near_groups.near_groups(none),
                   quality_rules.judge(quality_rules.text_measures(none)), pieces.encode(none, _vocabulary())):
        assert result.count() == 0
