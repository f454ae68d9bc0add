"""Secrets in texts: known forms, and strings too random to be language.

Known forms are found by pattern. Any other run of token characters is put to a
battery of tests. Its encoding is inferred from its characters; the chi-squared
statistic against a uniform alphabet is compared with what text with the
corpus's own letter frequencies would give; and a runs test and a serial
correlation test must find no order in it. Which strings count as found is decided
for each class of lengths over the whole corpus, so that an expected part of
them, and no more, is ordinary text (Benjamini and Hochberg).
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from statistics import NormalDist
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import text_arrays as ta
from skyledger.session import cut_lineage

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HINTS = ("passw", "secret", "token", "api")
SHORTEST = {"assign": 6, "access": 20, "hex": 24, "random": 20}

#: Alphabets from the narrowest to the widest; the first that holds all characters is taken.
ALPHABETS = tuple(a.encode() for a in (digits, digits + "abcdef", digits + "ABCDEF", ascii_lowercase, ascii_uppercase + "234567", ascii_letters, ascii_letters + digits, ascii_letters + digits + "+/-_"))
HEX, TOKEN = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
HEX[list(ALPHABETS[1])] = True
TOKEN[list(ALPHABETS[-1])] = True

#: A bit for each alphabet that holds a byte, and the place in each alphabet of every byte.
MEMBERS = np.array([sum((b in a) << k for k, a in enumerate(ALPHABETS)) for b in range(256)], np.uint8)
PLACES = np.array([[a.find(b) for b in range(256)] for a in ALPHABETS])
SIZES = np.array([len(a) for a in ALPHABETS])

#: Below this chance of their order under randomness, strings are patterned.
PATTERNED = 0.001
MOST_DEVIATION = NormalDist().inv_cdf(1 - PATTERNED / 2)
FOUND = "doc_id long, base array<struct<start:int,kind:int,`end`:int>>, tested array<struct<start:int,`end`:int,size_class:int,level:int>>"


def chances_of_text(data: np.ndarray, bounds: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """How likely text with these byte ``frequencies`` looks as random as each token; 1 for patterned ones.

    The tokens lie end to end in ``data``; ``bounds`` has their first bytes and the length.
    """
    heads, n = bounds[:-1], np.diff(bounds)
    total = lambda values: np.add.reduceat(values, heads, dtype=np.float64)
    fitting = np.bitwise_and.reduceat(MEMBERS[data], heads)
    narrowest = np.argmax(fitting[:, None] >> np.arange(len(ALPHABETS)) & 1, axis=1)
    k, token = SIZES[narrowest], np.repeat(np.arange(len(n)), n)
    values = PLACES[narrowest[token], data]
    counts = np.bincount(token * SIZES.max() + values, minlength=len(n) * SIZES.max()).reshape(len(n), -1)
    uniform = (counts.astype(np.float64) ** 2).sum(axis=1) * k / n - n
    # order: runs above and below the middle, and correlation with the next character
    inner = np.ones(len(data), bool)
    inner[heads] = False
    high = values >= k[token] / 2
    ups = total(high)
    runs, expected = 1 + total(inner & (high != np.roll(high, 1))), 1 + 2 * ups * (n - ups) / n
    spread = np.sqrt(np.maximum((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    centred = values - (total(values) / n)[token]
    serial = total(inner * centred * np.roll(centred, 1)) / np.maximum(total(centred**2), 1e-9) * np.sqrt(n)
    ordered = (ups == 0) | (ups == n) | (np.abs(runs - expected) > MOST_DEVIATION * spread) | (np.abs(serial) > MOST_DEVIATION)

    shares = [frequencies[list(a)] + 1e-9 for a in ALPHABETS]
    pair, triple = (np.array([((p / p.sum()) ** power).sum() for p in shares])[narrowest] for power in (2, 3))
    # the statistic is k / n times the number of ordered pairs of equal characters, and a constant
    mean = k - n + (n - 1) * k * pair
    variance = (k / n) ** 2 * 2 * n * (n - 1) * (pair - pair**2 + 2 * (n - 2) * (triple - pair**2))
    # a cube root makes the skewed statistic nearly normal (Wilson and Hilferty)
    spread = variance / (9 * mean**2) + 1e-9
    deviation = (1 - spread - (np.maximum(uniform, 0) / mean) ** (1 / 3)) / np.sqrt(2 * spread)
    return np.where(ordered, 1.0, [0.5 * math.erfc(z) for z in deviation.tolist()])


def byte_counts(texts: DataFrame) -> np.ndarray:
    """How often each byte occurs in the whole corpus."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            total += np.bincount(ta.byte_view(batch.column("text"))[0], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], ["byte", "n"])

    out = np.zeros(256)
    for r in texts.select("text").mapInArrow(counted, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        out[r.byte] = r.n
    return out


def _scan(frequencies: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.byte_view(batch.column("text"))
            base: list[list] = [[] for _ in range(len(batch))]
            tested: list[list] = [[] for _ in range(len(batch))]
            texts: dict[int, str] = {}

            def text(k: int) -> str:
                if k not in texts:
                    texts[k] = batch.column("text")[k].as_py()
                return texts[k]

            for a, b in ta.chunks(offsets):
                for k in range(a, b):
                    own = text(k)
                    low = own.lower()
                    if any(h in low for h in HINTS):
                        base[k] += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(own) if len(m[2]) >= SHORTEST["assign"]]
                    if "AKIA" in own:
                        base[k] += [(m.start(), 1, m.end()) for m in ACCESS.finditer(own) if len(m[0]) >= SHORTEST["access"]]
                part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                characters = np.cumsum((part & 0xC0) != 0x80, dtype=np.int64)  # up to each byte, over all of the stretch
                before = lambda at: int(characters[at - 1]) if at else 0
                known: dict[int, tuple[list[int], list[int]]] = {}
                tokens: list[tuple[int, int, int, int]] = []
                for kind, members in (("hex", HEX), ("random", TOKEN)):
                    for k, start, end in _runs(part, bounds, members, SHORTEST[kind]):
                        shift = before(start) - before(bounds[k])
                        if kind == "hex":
                            base[a + k].append((shift, 2, shift + end - start))
                            continue
                        if k not in known:  # all base spans of the text are there by now
                            known[k] = _reach(base[a + k])
                        if not _overlaps(known[k], shift, shift + end - start):
                            tokens.append((start, end, a + k, shift))
                for k, *span in _tested(part, tokens, frequencies):
                    tested[k].append(tuple(span))
                texts.clear()
            named = lambda rows, names: [[dict(zip(names, s, strict=True)) for s in sorted(r)] for r in rows]
            columns = [batch.column("doc_id"), pa.array(named(base, ("start", "kind", "end")), _list("start", "kind", "end")), pa.array(named(tested, ("start", "end", "size_class", "level")), _list("start", "end", "size_class", "level"))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "base", "tested"])

    return rows


def _tested(data: np.ndarray, tokens: list[tuple[int, int, int, int]], frequencies: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Row, start and end in characters, size class and level of each token (start, end, row and place in characters)."""
    start, end, row, place = np.array(tokens, np.int64).reshape(-1, 4).T
    size = end - start
    bounds = np.concatenate(([0], np.cumsum(size)))
    for a, b in ta.chunks(bounds):
        own = bounds[a : b + 1] - bounds[a]
        chance = chances_of_text(data[np.repeat(start[a:b] - own[:-1], size[a:b]) + np.arange(own[-1])], own, frequencies)
        level = np.minimum(-10 * np.log10(np.maximum(chance, 1e-60)), 600).astype(np.int64)
        size_class = np.frexp(size[a:b])[1] - 1
        yield from zip(*(x.tolist() for x in (row[a:b], place[a:b], place[a:b] + size[a:b], size_class, level)), strict=True)


def _reach(spans: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """Starts of the spans in order, and how far those up to each one reach."""
    ordered = sorted((s, e) for s, _, e in spans)
    return [s for s, _ in ordered], list(accumulate((e for _, e in ordered), max))


def _overlaps(known: tuple[list[int], list[int]], start: int, end: int) -> bool:
    starts, reach = known
    at = bisect_left(starts, end)
    return at > 0 and reach[at - 1] > start


def _list(*names: str) -> pa.DataType:
    return pa.list_(pa.struct([(n, pa.int32()) for n in names]))


def _runs(data: np.ndarray, bounds: np.ndarray, members: np.ndarray, shortest: int) -> Iterator[tuple[int, int, int]]:
    """Document, start and end of the runs of ``members`` with at least ``shortest`` bytes."""
    inside = np.concatenate((members[data], [False]))
    cuts = np.unique(np.concatenate((np.flatnonzero(np.diff(inside, prepend=False)), bounds)))
    size = np.diff(cuts)
    long = np.flatnonzero((size >= shortest) & inside[cuts[:-1]])
    starts = cuts[long]
    return zip((np.searchsorted(bounds, starts, side="right") - 1).tolist(), starts.tolist(), (starts + size[long]).tolist(), strict=True)


def _levels(found: DataFrame, false_share: float) -> dict[int, int]:
    """The level that strings of each size class must reach."""
    counts: dict[int, dict[int, int]] = {}
    tested = found.select(F.inline("tested")).groupBy("size_class", "level").agg(F.count("*").alias("n"))
    for r in tested.collect():  # at most 600 levels of 30 classes
        counts.setdefault(r.size_class, {})[r.level] = r.n
    out = {}
    for size, levels in counts.items():
        total, above, needed = sum(levels.values()), 0, None
        for level in sorted(levels, reverse=True):
            above += levels[level]
            if total * 10 ** (-level / 10) <= false_share * above:
                needed = level
        if needed is not None:
            out[size] = needed
    return out


def find_secrets(docs: DataFrame, false_share: float = 0.01, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of secrets in every row of ``docs``.

    Returns doc_id, and ``base`` and ``spans``, arrays of start, kind (its place
    in KINDS) and end in characters, in that order. ``base`` has the known
    forms, ``spans`` also what only the tests find. Null texts are empty and have
    none; repeated rows are scanned each; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counts = byte_counts(texts)
    found = cut_lineage(texts.mapInArrow(_scan(counts / max(counts.sum(), 1)), FOUND), "secret_spans")
    levels = _levels(found, false_share)
    random = F.transform(F.filter("tested", lambda t: _reaches(levels, t)), lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")))
    return found.select("doc_id", "base", F.sort_array(F.concat("base", random)).alias("spans"))


def _reaches(levels: dict[int, int], tested: Column) -> Column:
    out = F.lit(False)
    for size, level in levels.items():
        out = out | ((tested["size_class"] == size) & (tested["level"] >= level))
    return out


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
