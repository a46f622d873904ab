"""Near-duplicate join, components and nearest neighbours against brute force."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tunelens.llm.components import connected_components
from tunelens.llm.neighbours import nearest_neighbours
from tunelens.llm.ngram_join import ORDERS, SHARED_FIRST, first_grams, join_similar, keep_one_of_each, links_within

SCHEMA = "doc_id long, text string, n int, grams string, component string"  # the last three clash with names used inside


def brute_components(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i]) for i, s in sets.items()}


def family(seed, size, words, edits):
    """Invented texts: copies of one text, each with a few words replaced."""
    random = np.random.default_rng(seed)
    base = [f"w{seed}x{random.integers(1000)}" for _ in range(words)]
    texts = []
    for k in range(size):
        own = list(base)
        for at in random.integers(0, words, random.integers(0, edits + 1)):
            own[at] = f"e{seed}x{k}x{at}"
        texts.append(" ".join(own))
    return texts


def test_components_equal_brute_force_on_borderline_families(spark):
    passage = " ".join(f"shared{i}" for i in range(40))
    texts = family(1, 14, 90, 4) + family(2, 10, 60, 3) + [f"{passage} own{i} a{i} b{i} c{i} d{i}" for i in range(6)]
    texts += ["same words here", "SAME\twords here", "same words", None, "", " \n ", "one two three four five", "ONE two three four five", "É x", "é x"]
    rows = list(enumerate(texts, 3))
    got = join_similar(spark.createDataFrame([(i, t, 0, "x", "y") for i, t in rows], SCHEMA).repartition(5))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got.collect()} == brute_components(rows)


def test_close_copies_make_fewer_links_than_sets():
    """A block of sets that are all similar to each other."""
    grams = [np.append(np.arange(100), 1000 + i) for i in range(80)]
    rows = pd.DataFrame({"fp": range(80), "n": 101, "component": range(80), "grams": grams, **{f"prefix_{s}": grams for s in ORDERS}})
    links = links_within(rows, rows, 75)
    reached = {0}
    for _ in links:
        reached |= {x for link in links if {*link} & reached for x in link}
    assert len(links) == 79 and reached == {*range(80)}


def test_one_document_of_each_group_stays(spark):
    long = family(3, 1, 50, 0)[0]
    rows = [(5, long), (2, long + " more"), (2, long + " more"), (9, "alone it stands in the table"), (None, "no key"), (7, None)]
    docs = spark.createDataFrame([(i, t, 0, "x", "y") for i, t in rows], SCHEMA)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 7, 9]
    assert join_similar(docs.limit(0)).count() == 0


def test_a_text_without_a_key_links_others(spark):
    words = [f"w{i}" for i in range(60)]
    middle = [f"a{i}" for i in range(4)] + words[4:]
    last = middle[:54] + [f"b{i}" for i in range(6)]  # similar to the middle text only
    rows = [(4, words), (None, middle), (None, middle), (9, last), (None, [f"c{i}" for i in range(60)])]
    docs = spark.createDataFrame([(i, " ".join(t), 0, "x", "y") for i, t in rows], SCHEMA)
    got = join_similar(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 4), (0, 4), (4, 4), (9, 4)]


def test_long_path_is_one_component(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("blocks", [10_000, 150])
def test_nearest_neighbours_recall_and_exact_scores(spark, blocks):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(600, 16)).astype(np.float32)
    vectors[11] = vectors[400]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, "x"), (1001, [0.0] * 16, "x"), (1002, [float("nan")] * 16, "x"), (1003, [1.0] * 3, "x"), (None, [1.0] * 16, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = nearest_neighbours(table, F.col("vec_id") % 100 == 0, block_rows=blocks).collect()
    hits, exact = 0, vectors.astype(np.float64)
    for q in range(0, 600, 100):
        far = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        own = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [r["score"] for r in own] == pytest.approx([far[r["vec_id"]] for r in own], abs=1e-12)
        hits += len({r["vec_id"] for r in own} & set(np.lexsort((np.arange(600), far))[:10].tolist()))
    assert hits >= 0.9 * 60
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_similar_sets_share_enough_of_their_first_ngrams():
    draw = np.random.default_rng(8)
    for _ in range(3000):
        n, m, percent = int(draw.integers(1, 120)), int(draw.integers(1, 120)), int(draw.choice([50, 75, 90]))
        common = -(-percent * (n + m) // (100 + percent))  # the fewest that make the sets similar
        if common <= min(n, m):
            grams = draw.permutation(n + m - common).astype(np.uint64)
            one, other = np.sort(grams[:n]), np.sort(np.append(grams[:common], grams[n:]))
            shared = len(np.intersect1d(first_grams(one, percent), first_grams(other, percent)))
            assert all(shared > -(-percent * size // 100) * SHARED_FIRST // 100 for size in (n, m))
