"""Vector codes against a plain search of every codebook entry."""

import math
import random

import numpy as np
import pytest

from skyledger.llm import queries, vector_codes as vc


def plain(rows, parts=vc.PARTS, entries=vc.ENTRIES, rounds=vc.ROUNDS):
    """id: (code, error) and the codebooks, by trying every entry with whole numbers."""
    usable = [(i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    points = {i: [math.floor(x * 4096) for x in v] for i, v in usable}
    width = len(usable[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in points.items()}
    books = [[list(cut[i][p]) for i in sorted(points)[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = [[] for _ in book]
            for v in cut.values():
                chosen[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(own) for c in zip(*own)] if own else e for e, own in zip(book, chosen)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def vectors(seed, n, dims=16):
    """Made up for the test: clustered and repeated vectors, with ties, nulls and values that are not numbers."""
    rnd = random.Random(seed)
    centres = [[rnd.uniform(-1, 1) for _ in range(dims)] for _ in range(7)]
    rows = [[c + rnd.gauss(0, 0.05) for c in rnd.choice(centres)] for _ in range(n)]
    rows += [[rnd.choice([-0.5, 0.0, 0.5]) for _ in range(dims)] for _ in range(n)] + rows[:5]
    rows += [None, [None] + [0.1] * (dims - 1), [math.nan] * dims, [0.0] * (dims - 1) + [math.inf], []]
    rnd.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("seed", "n"), [(1, 150), (2, 60), (3, 4)])
def test_codes_match_plain_search(spark, seed, n):
    rows = vectors(seed, n)
    table = spark.createDataFrame([(i, v, i % 3 or None, "x") for i, v in rows], "vec_id long, embedding array<double>, label int, row string")
    coded, books = vc.compress_vectors(table)
    expected, expected_books = plain(rows)
    assert books.tolist() == expected_books
    assert {r.row.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected


def test_nearest_of_equally_near_entries_is_the_first():
    rnd = np.random.default_rng(4)
    points, entries = rnd.integers(-3, 4, (2000, 3)), rnd.integers(-3, 4, (16, 3))
    entries[9] = entries[2]
    every = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    index, distance = vc.nearest_entries(points, entries)
    assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    coded, books = vc.compress_vectors(spark.createDataFrame([], schema))
    assert coded.collect() == [] and books.size == 0
    # a length that no eight parts divide, one vector of another length, one beyond exact numbers
    rows = [(1, [1.0] * 9, None), (2, [3e38] * 9, 1), (3, [1.0] * 8, 1), (3, [0.5] * 9, 1), (3, [0.5] * 9, 1)]
    coded = vc.compress_vectors(spark.createDataFrame(rows, schema))[0].collect()
    assert sorted((r.row.vec_id, r.error) for r in coded) == [(1, 0), (2, 0), (3, 0), (3, 0)]


def test_errors_are_summed_by_label(spark, sf0001):
    rows = queries.compressed_vectors(spark, sf0001).collect()
    labels = {r.vec_id: r.label for r in queries.read(spark, sf0001, "embeddings").collect()}
    totals = {}
    for r in rows:
        totals[labels[r.vec_id]] = totals.get(labels[r.vec_id], 0) + r.error
    assert rows and all(r.label_error == totals[labels[r.vec_id]] for r in rows)
