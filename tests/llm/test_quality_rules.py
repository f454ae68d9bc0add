"""Text statistics against plain Python, and the guarantee of the cutoffs."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from skyledger.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    w = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    repeated = {i + k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(5)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_plain_python(spark):
    rnd = random.Random(3)
    pick = lambda n, s: " ".join(rnd.choice(s) for _ in range(n))
    texts = [pick(rnd.randint(0, 60), ["a", "b", "é#", "d\n", "\n", "x|y", "\t"]) for _ in range(150)]
    texts += [None, "", " \n ", "a b c d e", "a " * 6, "same line\nsame line\n\n\nsame line", "x" * 5000 + " y" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality_rules.text_statistics(docs, "text", F.col("doc_id")).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert [got[i] for i in range(len(texts))] == [statistics(t) for t in texts]


def test_binomial_tail(spark):
    cases = [(0, 10), (1, 100), (5, 300), (30, 2000), (0, 3000), (900, 60000), (9, 10)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p")).collect()
    for k, n, p in rows:
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.02) + (n - i) * math.log(0.98)) for i in range(k + 1))
        assert math.isclose(p, exact, rel_tol=1e-6) if k < 0.02 * n else p == 1.0


def test_rules_spare_good_documents_and_reject_junk(spark):
    """Made up for the test: plain prose, some with a symbol or two, and symbol soup."""
    rnd = random.Random(4)
    rows, labels = [], []
    for i in range(3000):
        junk = i % 10 == 0
        words = [f"word{rnd.randint(0, 10**6)}" + ("***" if junk else "#" if rnd.random() < 0.01 else "") for _ in range(30)]
        rows.append((i, " ".join(words), rnd.choice(["en", None]), "x"))
        labels.append((i, 0 if junk else 1))
    rows += [(9000, "*** few words", "en", "x"), (9001, None, "en", "x"), (9002, " ".join(f"%%%{i}" for i in range(40)), "unseen", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, rule string")
    got = {r.doc_id: r for r in quality_rules.judge(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert len(got) == len(rows)
    good = [got[i].kept for i, q in labels if q]
    assert sum(good) >= 0.98 * len(good)
    assert not any(got[i].kept for i, q in labels if not q)
    assert got[9000].base_failed and got[9001].base_failed and got[9002].kept


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.judge(docs, labels).collect() == []
    one = spark.createDataFrame([(1, "a b c d e f g h i j k", "en")], "doc_id long, text string, lang string")
    assert [r.kept for r in quality_rules.judge(one, labels).collect()] == [True]
