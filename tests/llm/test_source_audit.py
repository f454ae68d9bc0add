"""The source audit against plain counting in whole numbers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from skyledger.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, k):
    """Every row of the result, from counters of all terms."""
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        sources = sorted(s for g, s in groups if g == lang)
        total = Counter()
        for s in sources:
            total.update({t: counts[lang, s][t] for t in kept})

        def shares(count):
            n = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (n + len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(total)
        gap = lambda a, b: (a - b) * (a - b) // b
        for s in sources:
            pairs = [(o, sum(gap(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, gap(p[s][t], q[t])) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, k)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, r + 1) for r, (item, value) in enumerate(found[:most])]
    return sorted(out)


def corpus(seed, n):
    """Made up for the test: words of uneven use, odd letters, nulls and repeated rows."""
    rnd = random.Random(seed)
    words = [rnd.choice(["Ab", "é", "ß", "x", "日本", "😀", "É", "Z"]) + "abcdefgh"[i % 8] * (i // 8) for i in range(120)]
    rows = []
    for _ in range(n):
        shift = rnd.randrange(40)
        text = rnd.choice([" ", "-", "1", "\n"]).join(words[min(119, int(rnd.expovariate(0.05)) + shift)] for _ in range(rnd.randrange(60)))
        rows.append((text, rnd.choice(["en", "de", "en", None]), rnd.choice(["a", "b", "c", "é", "B", None, ""])))
    return rows + rows[:5] + [(None, "xx", "only"), ("", "yy", "a"), ("1 2", "yy", None), ("once", "yy", "b")]


@pytest.mark.parametrize(("seed", "k", "small"), [(1, 200, False), (2, 5, False), (3, 4, True)])
def test_matches_plain_counting(spark, monkeypatch, seed, k, small):
    if small:  # several blocks of sources, shards of terms and reductions in a task
        for name, value in (("BLOCK_SOURCES", 3), ("BLOCK_COUNTS", 50), ("STEP_TERMS", 7), ("COUNT_BYTES", 500), ("HELD_ROWS", 10)):
            monkeypatch.setattr(source_audit, name, value)
    rows = corpus(seed, 250)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    got = source_audit.audit_sources(docs, k)
    assert sorted(map(tuple, got.collect())) == plain(rows, k)


def test_skyband_holds_all_that_few_dominate():
    rnd = np.random.default_rng(3)
    count, total, term = rnd.integers(1, 12, 3000), rnd.integers(3, 30, 3000), rnd.permutation(3000)
    beats = (count[:, None] >= count) & (total[:, None] <= total) & (term[:, None] < term)
    band = source_audit.skyband_rows(count, total, term, 20)
    assert sorted(band) == np.flatnonzero(beats.sum(axis=0) < 20).tolist()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_audit.audit_sources(docs).collect() == []
