"""How the sources of a corpus differ in their choice of terms.

Within a language, every source is compared with every other one and with the
language as a whole. Shares of terms are whole numbers (parts of ``UNIT``, with one
occurrence added to every term), so results are exact and the same on any cluster.

The terms that stand out most in a source are found without ranking all of them. A
term stands out more the more often the source has it and the less often the
language does. So a term that k others beat or equal in both, and precede in
order, cannot be among the first k. Each task keeps only the terms that fewer than k
others dominate (a skyband); the skyband of the merged rest holds the first k.

Sources are compared in blocks: a task gets some terms of two blocks of sources and
adds up, for every pair, what these terms contribute. Terms that a pair of sources
lacks all contribute the same, so they are counted and never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import text_arrays as ta
from skyledger.llm.jaccard_join import LOWER
from skyledger.session import cut_lineage

#: Bytes that are in no term: the ASCII characters that are not letters.
NO_LETTER = np.arange(256) < 128
NO_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = False

#: Bytes of text in which a task counts terms at once; a longer document is handled whole.
COUNT_BYTES = 1 << 23

COUNTS = "lang string, source string, term string, n long, documents long"

#: Whole-number shares are parts of this.
UNIT = 1_000_000_000
#: Documents of a language that must have a term.
LEAST_DOCUMENTS = 3
#: Sources in a block, counts in a task and terms compared at once.
BLOCK_SOURCES, BLOCK_COUNTS, STEP_TERMS = 128, 500_000, 1_024
#: Rows a task holds before it reduces them, and tasks that merge the skybands of a source.
HELD_ROWS, MERGERS = 50_000, 16


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row of COUNTS for each term of each source in a stretch of documents."""
    for batch in batches:
        data, offsets = ta.byte_view(batch.column("text"))
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = np.asarray(lang.indices).astype(np.int64) * len(source.dictionary) + np.asarray(source.indices)
        for a, b in ta.chunks(offsets, COUNT_BYTES):
            part = LOWER[data[offsets[a] : offsets[b]]]
            starts, ends, bounds = ta.word_spans(part, offsets[a : b + 1] - offsets[a], NO_LETTER)
            at = pa.array(np.concatenate(([0], np.cumsum(ends - starts))), pa.int64())
            letters = pa.py_buffer(part[~NO_LETTER[part]])
            words = pa.LargeStringArray.from_buffers(len(starts), at.buffers()[1], letters).dictionary_encode()
            # sorted by source, term and document, each as high digits of one number
            of = np.repeat(np.arange(b - a), np.diff(bounds))
            key = np.sort((group[a:b][of] * len(words.dictionary) + np.asarray(words.indices)) * (b - a) + of)
            in_source = key // (b - a)
            first = np.flatnonzero(np.diff(in_source, prepend=-1))
            documents = np.add.reduceat(np.diff(key, prepend=-1) != 0, first, dtype=np.int64) if len(first) else first
            where, term = np.divmod(in_source[first], max(1, len(words.dictionary)))
            where = np.divmod(where, max(1, len(source.dictionary)))
            columns = [d.dictionary.take(pa.array(k)) for d, k in ((lang, where[0]), (source, where[1]), (words, term))]
            columns = [c.cast(pa.string()) for c in columns] + [pa.array(np.diff(np.append(first, len(key)))), pa.array(documents)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and documents, for each term of each source.

    Terms are runs of letters, with only A-Z lower-cased; every character beyond ASCII is a letter.
    """
    found = docs.select(*_group(), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_counted, COUNTS)
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _group() -> list[Column]:
    return [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + 1) / (total + terms)); decimals hold what 64 bits may not."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", wide(count + 1) * F.lit(UNIT).cast("decimal(11,0)"), wide(total + terms))


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def skyband_rows(count: np.ndarray, total: np.ndarray, term: np.ndarray, k: int) -> np.ndarray:
    """Rows that fewer than k others dominate: count as high, total as low, term as early.

    Whoever is dominated by k rows is also dominated by k rows of the skyband, so
    each row is compared with the skyband found so far, in an order in which
    no row comes before one that dominates it.
    """
    order = np.lexsort((term, total, -count))
    count, total, term = count[order], total[order], term[order]
    new = np.concatenate(([True], (count[1:] != count[:-1]) | (total[1:] != total[:-1])))
    start = np.flatnonzero(new)
    among_equals = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
    left = np.flatnonzero(among_equals < k)
    band = left[:0]
    for low in range(0, len(left), 512):
        rows = left[low : low + 512]
        before = np.concatenate((band, rows))
        beats = (total[before] <= total[rows, None]) & (term[before] <= term[rows, None]) & (before < rows[:, None])
        band = np.concatenate((band, rows[beats.sum(axis=1) < k]))
    return order[band]


def _skyband(k: int):
    """For mapInArrow over rows sorted by lang and source: the skyband of each source's rows in this task.

    A source is reduced whenever enough of it has come, so that little is held.
    """

    def reduce(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        rank = np.asarray(pc.rank(rows.column("term").cast(pa.binary()), tiebreaker="dense")).astype(np.int64)
        return rows.take(pa.array(skyband_rows(np.asarray(rows.column("n")), np.asarray(rows.column("total")), rank, k))).to_batches()

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = [batch.column(c) for c in ("lang", "source")]
            changed = sum(np.asarray(pc.not_equal(c[1:], c[:-1])).astype(int) for c in keys) > 0 if len(batch) else np.zeros(0, bool)
            cuts = [0, *(np.flatnonzero(changed) + 1), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if held and b > a and any(held[-1].column(c)[0] != batch.column(c)[a] for c in ("lang", "source")):
                    yield from reduce(held)
                    held = []
                held.append(batch.slice(a, b - a))
            if sum(map(len, held)) > HELD_ROWS:
                held = reduce(held)
        if held:
            yield from reduce(held)

    return bands


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def distinctive_terms(counts: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """lang, source, item (a term), value and rank of the ``k`` terms that stand out most in each source."""
    band = counts.select("lang", "source", "term", "n", "total")
    schema = "lang string, source string, term string, n long, total long"
    for merge in (False, True):
        if merge:
            band = band.repartition("lang", "source", F.pmod(F.xxhash64("term"), F.lit(MERGERS)))
        band = band.sortWithinPartitions("lang", "source").mapInArrow(_skyband(k), schema)
    p, q = _share(F.col("n"), F.col("words"), F.col("terms")), _share(F.col("total"), F.col("lang_words"), F.col("terms"))
    found = band.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    return _ranked(found.where("p > q").select("lang", "source", "item", _gap(F.col("p"), F.col("q")).alias("value"))).where(F.col("rank") <= k)


def _pair_sums(rows: pa.Table) -> pa.Table:
    """For applyInArrow over some terms of two blocks of sources: what these terms add to each pair's value.

    A row without a term stands for the source and has its share of a term
    that it lacks. What two sources that both lack a term would add is taken off.
    """
    rows = rows.combine_chunks()
    number, p, block = (np.asarray(rows.column(c)) for c in ("number", "p", "block"))
    counted = np.asarray(rows.column("term").is_valid())
    order = np.argsort(number[~counted])
    source, none, block = number[~counted][order], p[~counted][order], block[~counted][order]
    term = np.unique(np.asarray(pc.fill_null(rows.column("term"), 0))[counted], return_inverse=True)[1]
    order = np.argsort(term, kind="stable")
    term, column, p = term[order], np.searchsorted(source, number[counted])[order], p[counted][order]
    base = (none[:, None] - none) ** 2 // none
    total = np.zeros_like(base)
    terms = int(term[-1]) + 1 if len(term) else 0
    for low in range(0, terms, STEP_TERMS):
        a, b = np.searchsorted(term, (low, low + STEP_TERMS))
        share = np.repeat(none[None], min(STEP_TERMS, terms - low), axis=0)
        share[term[a:b] - low, column[a:b]] = p[a:b]
        for k in range(len(source)):
            q = share[:, k, None]
            total[:, k] += ((share - q) ** 2 // q - base[:, k]).sum(axis=0)
    # pairs within a block are left to the task that has this block alone
    alone = rows.column("one")[0] == rows.column("other")[0]
    one, other = np.nonzero((total != 0) & (alone | (block[:, None] != block)))
    lang = pa.array([rows.column("lang")[0].as_py()] * len(one), pa.string())
    return pa.table({"lang": lang, "number": source[one], "other_number": source[other], "part": total[one, other]})


def source_gaps(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (each other source of the language), value and rank.

    Each pair of sources is a row of the result. Of the terms, a task gets a bounded number of counts.
    """
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long")
    none = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("words"), F.col("terms"))).alias("none")
    numbered = groups.select("lang", "source", "words", "terms", number.alias("number"), F.floor(number / BLOCK_SOURCES).alias("block"), none)
    numbered = cut_lineage(numbered, "numbered_sources")
    # one join brings all that a count needs: rows dealt out by language alone would not be split again
    sizes = counts.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_COUNTS).alias("shards"))
    sized = numbered.join(sizes.join(numbered.groupBy("lang").agg(F.max("block").alias("last")), "lang"), "lang")

    key = F.xxhash64("term")
    p = _share(F.col("n"), F.col("words"), F.col("terms")).alias("p")
    place = ["lang", "number", "block", "last"]
    listed = counts.join(sized, ["lang", "source"]).select(*place, F.pmod(key, "shards").alias("shard"), key.alias("term"), p)
    shards = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard")
    marks = sized.select(*place, shards, F.lit(None).cast("long").alias("term"), F.col("none").alias("p"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("last")),
        lambda k: F.struct(F.least("block", k).alias("one"), F.greatest("block", k).alias("other")),
    )
    dealt = listed.unionByName(marks).select("lang", "number", "block", "shard", "term", "p", F.inline(pairs))
    parts = dealt.groupBy("lang", "one", "other", "shard").applyInArrow(_pair_sums, "lang string, number long, other_number long, part long")
    parts = parts.groupBy("lang", "number", "other_number").agg(F.sum("part").alias("part"))

    others = numbered.select("lang", F.col("source").alias("item"), F.col("number").alias("other_number"), F.col("none").alias("other_none"))
    every = numbered.join(others, "lang").where("number <> other_number").join(parts, ["lang", "number", "other_number"], "left")
    value = F.col("terms") * _gap(F.col("none"), F.col("other_none")) + F.coalesce("part", F.lit(0))
    return _ranked(every.select("lang", "source", "item", F.coalesce(value, F.lit(0)).alias("value")))


def audit_sources(docs: DataFrame, top_terms: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` compares the source with each other source of its language, part
    ``term`` lists the ``top_terms`` terms that it uses most beyond the language's
    habit. With p and q the shares of a term on both sides, its gap is
    floor((p - q)**2 / q); a pair's value is the sum over all terms that at least
    LEAST_DOCUMENTS documents of the language have. Nulls in text, lang or source
    count as empty, repeated rows as documents of their own. A source without terms is
    compared as well; in a language without such terms all values are 0. An empty
    table gives an empty result. Other columns are not read.
    """
    found = cut_lineage(term_counts(docs), "term_counts")
    totals = found.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("documents").alias("documents"))
    counts = found.drop("documents").join(totals.where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), ["lang", "term"])
    counts = cut_lineage(counts, "kept_terms")

    words = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = docs.select(*_group()).distinct().join(words, ["lang", "source"], "left").fillna(0, ["words"])
    terms = counts.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    langs = groups.groupBy("lang").agg(F.sum("words").alias("lang_words")).join(terms, "lang", "left").fillna(0, ["terms"])
    groups = cut_lineage(groups.join(langs, "lang"), "source_sizes")

    pairs, first = source_gaps(counts, groups), distinctive_terms(counts, groups, top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(first.withColumn("part", F.lit("term")).select(columns))
