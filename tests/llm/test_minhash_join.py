"""Near-duplicate groups by signatures against all pairs of small invented texts."""

import random
import re

import numpy as np
import pytest

from skyledger.llm import cluster_links, minhash_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def near_copies(seed: int) -> list[str | None]:
    """Made up for the test: families of edited copies, a shared line, short and odd texts."""
    rnd = random.Random(seed)
    words = lambda n: [f"{rnd.choice('aBcdé')}{rnd.randint(0, 400)}" for _ in range(n)]
    line = words(12)
    texts: list[str | None] = []
    for size, copies in ((150, 60), (60, 30), (30, 12), (12, 12), (400, 5), (6, 10), (90, 2)):
        base = words(size)
        for _ in range(copies):
            w = list(base)
            for _ in range(rnd.randint(0, max(1, size // 40))):
                w[rnd.randrange(size)] = rnd.choice("xyz") + str(rnd.randint(0, 99))
            texts.append(" ".join(w + (line if rnd.random() < 0.3 else [])))
    texts += [" ".join(words(rnd.randint(1, 60)) + line) for _ in range(60)]
    return [*texts, None, "", " \n", None, "one", "ONE", "one two", "a b", "A  b", texts[0], texts[0].upper()]


def shingles(text: str | None) -> frozenset:
    w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i : i + 3]) for i in range(max(len(w) - 2, min(1, len(w)))))


def groups(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 85 * len(x | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [(len(s), find(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize(("seed", "block"), [(1, None), (2, 20)])
def test_groups_match_all_pairs(spark, seed, block, monkeypatch):
    if block:  # clusters so large that they are split
        monkeypatch.setattr(minhash_join, "BLOCK_SETS", block)
        monkeypatch.setattr(minhash_join, "BLOCK_SIGNATURES", block)
        monkeypatch.setattr(cluster_links, "REPRESENTATIVES", 3)
    texts = near_copies(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash_join.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == groups(texts)


def test_every_pair_within_the_distance_shares_an_entry():
    rnd = np.random.default_rng(1)
    signed = rnd.integers(0, 2**16, (400, minhash_join.POSITIONS), dtype=np.uint16)
    other = signed.copy()
    for row in other:
        wrong = rnd.choice(minhash_join.POSITIONS, minhash_join.MOST_ERRORS, replace=False)
        row[wrong] += np.uint16(1)
    assert (minhash_join.index_entries(signed) == minhash_join.index_entries(other)).any(axis=1).all()


def test_positions_differ_as_often_as_shingles_do():
    rnd = np.random.default_rng(2)
    hashes = rnd.integers(0, 2**64, (300, 230), dtype=np.uint64)
    sign = lambda part: minhash_join.signatures(part.ravel(), np.arange(301) * part.shape[1])
    differ = (sign(hashes[:, :200]) != sign(hashes[:, 30:])).mean()  # 170 of 230 are shared
    assert abs(differ - 60 / 230) < 0.01


def test_first_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(4, text, "a"), (2, text + " end", "b"), (None, text + " last", "c"), (9, None, "d"), (None, None, "e"), (8, "other", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string")
    kept = minhash_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.root for r in kept.collect()} == {"b", "d", "e", None}


def test_empty_table(spark):
    assert minhash_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_large_cluster_of_two_groups(spark, monkeypatch):
    """Numbers linked when next to each other: far more than a task compares, in blocks that cut every chain."""
    monkeypatch.setattr(cluster_links, "REPRESENTATIVES", 2)
    nodes = [n for n in range(300) if n != 170]
    placed = spark.createDataFrame([(7, n) for n in nodes], "root long, node long")
    near = lambda t: np.abs(np.asarray(t.column("node"))[:, None] - np.asarray(t.column("node"))) <= 1
    from pyspark.sql import functions as F

    found = {r.node: r.root for r in cluster_links.linked_groups(placed, F.lit(1 / 40), near).collect()}
    assert found == {n: 171 if n > 170 else 0 for n in nodes if n not in (0, 171)}
