"""Known forms against the plain patterns, and random strings against words.

All credentials here are made up for the test.
"""

import random
import time
import re
import string

import numpy as np
from pyspark.sql import functions as F

from skyledger.llm import secret_scan

BASE = (
    ("assign", re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 6),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"([0-9a-f]+)"), 24),
)


def listed(text: str | None) -> str:
    spans = [(m.start(), k, m.end()) for k, (_, p, least) in enumerate(BASE) for m in p.finditer(text or "") if len(m[1]) >= least]
    return ",".join(f"{BASE[k][0]}:{a}:{b}" for a, k, b in sorted(spans))


def test_known_forms_and_random_strings(spark):
    rnd = random.Random(7)
    draw = lambda s, n: "".join(rnd.choice(s) for _ in range(n))
    syllables = ["tion", "ment", "er", "the", "an", "ing", "de", "re", "est", "ou"]
    texts = [" ".join("".join(rnd.choice(syllables) for _ in range(rnd.choice([1, 2, 3, 9]))) for _ in range(60)) for _ in range(400)]
    hidden = {}
    for i in range(0, 400, 8):
        key = draw(string.ascii_letters + string.digits, 40)
        texts[i] = f"é {texts[i]} {key} end"
        hidden[i] = f"random:{texts[i].index(key)}:{texts[i].index(key) + 40}"
    for i in range(1, 400, 8):
        form = rnd.choice(["ünd token = \"{h}\"", "API_KEY:'{s}'", "Password= {s}", "AKIA{u}", "{h}{h}", "secret:abc", "AKIA12", "passwd={s} token={h}"])
        texts[i] += " " + form.format(h=draw("0123456789abcdef", 32), s=draw(string.ascii_letters, 12), u=draw(string.ascii_uppercase, 16))
    texts += [None, "", "a" * 100, "ab" * 50, string.ascii_letters * 3, "ſecret=abcdefgh", "0" * 30]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, base string").repartition(3)
    rows = secret_scan.find_secrets(docs).select("doc_id", secret_scan.listed("base").alias("base"), secret_scan.listed("spans").alias("spans")).collect()
    got = {r.doc_id: r for r in rows}
    assert [got[i].base for i in range(len(texts))] == [listed(t) for t in texts]
    assert all(set(filter(None, r.base.split(","))) <= set(r.spans.split(",")) for r in rows)
    extra = {i: r.spans for i, r in got.items() if "random" in r.spans}
    assert sum(extra.get(i) == s for i, s in hidden.items()) >= 0.9 * len(hidden)
    assert len(extra.keys() - hidden.keys()) <= 2


def test_tokens_do_not_influence_each_other():
    """Made up for the test: random, patterned and single-character tokens of several alphabets."""
    rnd = random.Random(5)
    tokens = ["".join(rnd.choices(rnd.choice(["0", "ab", string.digits, string.ascii_letters, "abcdef0123", "etaoin_-"]), k=rnd.randint(20, 90))) for _ in range(500)]
    tokens += ["0123456789" * 4, string.ascii_letters]
    raw = [np.frombuffer(t.encode(), np.uint8) for t in tokens]
    shares = np.bincount(np.concatenate(raw), minlength=256) / sum(map(len, raw))
    together = secret_scan.chances_of_text(np.concatenate(raw), np.cumsum([0, *map(len, raw)]), shares)
    alone = [secret_scan.chances_of_text(r, np.array([0, len(r)]), shares)[0] for r in raw]
    assert np.allclose(together, alone, rtol=1e-9, atol=0)
    assert all(c == 1 for c, t in zip(together, tokens) if len(set(t)) == 1) and together[-2] == together[-1] == 1


def test_text_is_rarely_taken_for_random(spark):
    """Made up for the test: strings drawn from the letter frequencies of the corpus itself, in five classes of lengths."""
    rnd = random.Random(3)
    letters, weights = "etaoinshrdlucmfwypvbgkjqxzETAS017-", [1 / (k + 2) for k in range(34)]
    draw = lambda low: "".join(rnd.choices(letters, weights, k=rnd.randrange(max(low, 20), 2 * low)))
    texts = [(i, " ".join(draw(low) for _ in range(4))) for i, low in enumerate([16, 32, 64, 128, 256] * 100)]
    spans = secret_scan.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"), false_share=0.01).select("doc_id", "spans").collect()
    for size in range(5):
        assert sum(s.kind == secret_scan.KINDS.index("random") for r in spans if r.doc_id % 5 == size for s in r.spans) <= 0.01 * 400


def test_long_text_full_of_tokens(spark):
    """Made up for the test: each of two texts has 5 MB of long tokens, the second after an é."""
    rnd = random.Random(4)
    tokens = ["".join(rnd.choices("abcdefghijklmnop_", k=24)) if k % 4 else f"token = s3cr3t{k:08d}" for k in range(200_000)]
    text = " ".join(tokens)
    began = time.time()
    docs = spark.createDataFrame([(1, text), (2, "é" + text), (2, "é" + text)], "doc_id long, text string").repartition(3)
    rows = secret_scan.find_secrets(docs).select("doc_id", F.size("base").alias("n"), F.get("base", F.lit(49_999))["start"].alias("last")).collect()
    at = text.index(tokens[-4])
    assert sorted(map(tuple, rows)) == [(1, 50_000, at), (2, 50_000, at + 1), (2, 50_000, at + 1)]
    assert time.time() - began < 90


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secret_scan.find_secrets(docs).collect() == []
