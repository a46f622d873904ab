"""Quality rules, URL filter and source mix against direct computations."""

import re
from collections import Counter

import pytest

from tunelens.llm.mixing import in_mixed_order, mix_sources
from tunelens.llm.quality import judge_quality, keep_good
from tunelens.llm.urls import classify_urls


def expected_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= {*range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered), failed)


def test_statistics_and_common_lines(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(25)) for i in range(30)]
    texts = [f"{t}\nShared  LINE of the host" for t in own[:28]]
    texts += ["shared line of the host\n" + " ".join(f"v{k}" for k in range(18)), None, "", " \n\t ", "é# |x\x0by\xa0z", "a b c d e f g h " * 5, "x " * 9 + "\n" + "x " * 9 + "\nq", own[0] + "\n" + own[0]]
    docs = spark.createDataFrame([(i, t, "host", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, line int")
    got = {r["doc_id"]: r for r in judge_quality(docs, least=5).collect()}
    for i, t in enumerate(texts):
        assert tuple(got[i])[1:7] == expected_statistics(t), (i, t)
    assert got[0]["kept"] and got[0]["n_removed_words"] == 5
    assert not got[28]["base_failed"] and not got[28]["kept"]  # 18 words of its own are left
    kept = keep_good(docs, least=5)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["kept"]}
    assert judge_quality(docs.limit(0)).count() == 0


def test_equal_shares_count_alike_in_small_and_large_sources(spark):
    rows, shells = [], set()
    for source, size in (("small", 40), ("large", 2400)):
        for i in range(size):
            own = " ".join(f"{source}{i}x{k}" for k in range(15 if i % 40 == 0 else 30))
            shells |= {len(rows)} if i % 40 == 0 else set()
            rows.append((len(rows), own + ("\nsubscribe to our letter for more news" if i % 10 == 0 else ""), source))
    copied = [f"copied{k}" for k in range(30)]
    rows += [(len(rows) + i, " ".join([*copied, "\n", *copied[::-1], "\n", f"edit{i}"]), "tiny") for i in range(2)]
    got = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i, r in got.items() if r["n_removed_words"]} == {i for i, t, _ in rows if "subscribe" in t}
    assert {i for i, r in got.items() if not r["kept"]} == shells and not any(r["base_failed"] for r in got.values())


def test_url_rules_and_classifier(spark):
    urls = ["HTTP://A.Example.NET/en/1?x", "http://example.net/de/", "http://xexample.com/de/1", "http://b.example.com/de/1#", "http://y.org/fr/", "http://net", "no scheme", None, "ftp://casino-9.biz/win"]
    labelled = [(f"http://casino-{i}.biz/win", 1) for i in range(20)] + [(f"http://school-{i}.edu/read", 0) for i in range(20)] + [(None, 1)]
    labelled = spark.createDataFrame(labelled, "url string, blocked int")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, features string")
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in classify_urls(pages, labelled).orderBy("page_id").collect()]
    assert got[:2] == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block")]
    assert [g[2] for g in got[2:]] == [None, "example.com/de/", "org/fr/", None, None, None, None]
    assert got[5][:2] == ("net", "") and got[6][:2] == got[7][:2] == ("", "")
    assert got[8][3] == "block"
    assert {r["verdict"] for r in classify_urls(pages, labelled.limit(0)).where("rule is null").collect()} == {"allow"}


@pytest.mark.parametrize("sizes", [{"a": 600, "b": 90, "c": 31, "d": 1}])
def test_every_source_stays_within_one_block_of_its_share(spark, sizes):
    docs = spark.createDataFrame([(n * 1000 + i, s, 0) for n, (s, k) in enumerate(sizes.items()) for i in range(k)], "doc_id long, source string, slot int")
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 2.0)], "source string, weight double")
    rows = mix_sources(docs, weights, block_docs=4, resolution=10).collect()
    assert len(rows) == sum(sizes.values())
    slots = {}
    for r in rows:
        assert slots.setdefault(r["slot"], (r["source"], r["block"])) == (r["source"], r["block"])
    order = [slots[k][0] for k in sorted(slots)]
    assert len(order) == sum(-(-k // 4) for k in sizes.values())
    shares = {"a": 5 / 11, "b": 3 / 11, "c": 2 / 11}  # d has no weight and so the least share
    mixed = in_mixed_order(docs, weights=weights, block_docs=4, resolution=10)
    assert mixed.columns == docs.columns and mixed.count() == docs.count()
    for t in range(1, 12):
        done = Counter(order[:t])
        assert all(abs(done[s] - w * t) < 1 for s, w in shares.items())
    assert mix_sources(docs.limit(0)).count() == 0
