"""Groups of near duplicates from MinHash signatures against brute force."""

import re

import numpy as np

from tunelens.llm.minhash import BANDS, ROWS, group_near_duplicates, signatures

SCHEMA = "doc_id long, text string, n int, fp string, bucket string"  # the last three clash with names used inside


def brute_groups(rows):
    """(size of the set, smallest linked number) of each text, every pair of sets compared."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 3]) for k in range(len(words) - 2)} if len(words) >= 3 else {tuple(words)} if words else set())
    root = list(range(len(rows)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: (len(sets[i]), rows[find(i)][0]) for i, (key, _) in enumerate(rows)}


def family(seed, size, words, edits):
    """Invented texts: copies of one text, each with a few words replaced."""
    random = np.random.default_rng(seed)
    base = [f"w{seed}x{random.integers(1000)}" for _ in range(words)]
    texts = []
    for k in range(size):
        own = list(base)
        for at in random.integers(0, words, random.integers(0, edits + 1)):
            own[at] = f"e{seed}x{k % 7}x{at}"
        texts.append(" ".join(own))
    return texts


def test_groups_equal_brute_force_on_borderline_families(spark):
    passage = " ".join(f"shared{i}" for i in range(40))
    texts = family(1, 60, 90, 4) + family(2, 30, 60, 5) + family(3, 20, 9, 1) + [f"{passage} own{i} a{i} b{i} c{i} d{i}" for i in range(12)]
    texts += ["same words here", "SAME\twords here", "same words", None, "", " \n ", "É x", "é x", " ".join(family(4, 1, 30_000, 0)) + " end"]
    texts += texts[:10]
    rows = list(enumerate(texts, 3))
    got = group_near_duplicates(spark.createDataFrame([(i, t, 0, "x", "y") for i, t in rows], SCHEMA).repartition(5)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_groups(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_repeated_and_missing_keys_and_an_empty_table(spark):
    words = [f"w{i}" for i in range(80)]
    middle, last = words[3:] + ["a", "b"], words[6:] + ["a", "b", "c", "d", "e"]  # the last text is similar to the middle one only
    rows = [(4, words), (None, middle), (None, middle), (9, last), (9, last), (None, ["alone", "without", "key"]), (9, ["other", "text"])]
    docs = spark.createDataFrame([(i, " ".join(t), 0, "x", "y") for i, t in rows], SCHEMA)
    got = group_near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, False), (0, 4, False), (0, 4, False), (4, 4, True), (9, 4, False), (9, 4, False), (9, 9, True)]
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    random = np.random.default_rng(3)
    agreed = []
    for _ in range(200):
        grams = random.integers(0, 2**64, 115, dtype=np.uint64)
        a, b = signatures([np.sort(grams[:100]), np.sort(grams[15:])])  # similarity 85 / 115
        agreed.append((a == b).mean())
    assert a.shape == (BANDS * ROWS,)
    assert abs(np.mean(agreed) - 85 / 115) < 0.02
