"""Groups of equal texts against plain Python."""

import hashlib
import random
import re
from collections import defaultdict

from skyledger.llm import exact_dedup


def rows_with_copies() -> list[tuple[int | None, str | None, str]]:
    """Made up for the test: copies that differ in white space, one very common text, odd rows."""
    rnd = random.Random(1)
    texts = [" ".join(rnd.choice("ab cé d e".split(" ")) for _ in range(rnd.randint(0, 4))) for _ in range(300)]
    texts += [rnd.choice(["common text", "commontext ", "common\ttext"]) for _ in range(900)]
    rnd.shuffle(texts)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return [*rows, (5000, None, "x"), (5001, "", "x"), (5002, " \n", "x"), (None, "solo", "x"), (7, texts[7], "x"), (7, texts[7], "x")]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    return groups


def test_groups_match_brute_force(spark):
    rows = rows_with_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string, task string").repartition(7)
    got = exact_dedup.equal_texts(docs).collect()
    assert len(got) == len(rows)
    by_text = {hashlib.sha256(k.encode()).hexdigest(): (min(v)[2], len(v)) for k, v in expected(rows).items()}
    assert all((r.keep_id, r.group_size) == by_text[r.text_sha256] for r in got)
    assert sorted(r.text_sha256 for r in got if r.kept) == sorted(by_text)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_kept_rows_keep_their_columns(spark):
    rows = rows_with_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string, task string").repartition(7)
    got = exact_dedup.drop_equal_texts(docs)
    assert got.columns == docs.columns
    best = {(min(v)[2], k) for k, v in expected(rows).items()}
    assert {(r.doc_id, re.sub(r"[\x20\x09-\x0D]", "", r.text or "")) for r in got.collect()} == best
    assert got.count() == len(best)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.equal_texts(docs).collect() == []
    assert exact_dedup.drop_equal_texts(docs).collect() == []
