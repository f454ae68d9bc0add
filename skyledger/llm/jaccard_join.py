"""Documents whose sets of word shingles are alike: an exact Jaccard self-join.

Two sets of which the overlap is at least ``threshold`` of the union miss few of
each other's tokens. Put in one global order, rarest first, their first tokens (a
prefix) must therefore have something in common:

* a *rare* token is indexed by itself;
* a *frequent* token says little, so only pairs of neighbouring frequent tokens
  are indexed, and the prefix is extended until a pair must be shared as well.

Documents that share an index entry fall into one cluster, and within a cluster
overlaps are counted exactly (see ``cluster_links``). What leaves a task is at most
one link per document, never the pairs of a group.

Most documents resemble no other. They are recognised early: a set with more
tokens of its own than it may miss has no partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import repeated_passages as rp
from skyledger.llm import text_arrays as ta
from skyledger.llm.cluster_links import grouped_rows, linked_groups, similar_sets
from skyledger.llm.components import connected_components
from skyledger.llm.expressions import let
from skyledger.session import cut_lineage

#: Part of all tokens, by hash, of which owners are counted to find texts without a partner.
OWN_TOKEN_PART = 0.3
#: Tokens that one task compares at once to find their owners.
BUCKET_TOKENS = 1_000_000
#: Documents that may share a token before it counts as frequent.
RARE = 8
#: Most tokens and sets that one task compares.
BLOCK_TOKENS, BLOCK_SETS = 400_000, 1_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BUCKETS = "bucket long, keys array<long>, found array<long>"
SETS = "doc_id long, id long, text_key long, node long, n_shingles long, low array<long>"


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``words`` lower-cased words, and the documents' offsets in them.

    A text with fewer words gives one hash, of them all; a text without words none.
    """
    data = LOWER[data]
    starts, ends, bounds = ta.word_spans(data, offsets)
    prefix = ta.FIRST.prefix(ta.word_hashes(data, starts, ends))
    sizes = np.diff(bounds)
    counts = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    first = np.concatenate(([0], np.cumsum(counts)))
    row = np.repeat(np.arange(len(sizes)), counts)
    begin = bounds[row] + np.arange(first[-1]) - first[row]
    end = np.minimum(begin + words, bounds[row + 1])
    return ta.mix(ta.FIRST.spans(prefix, begin, end) + (end - begin).astype(np.uint64)), first


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each document's runs of words in order, and the documents' offsets in them."""
    hashes, first = shingle_hashes(data, offsets, words)
    for a, b in zip(first[:-1], first[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[first]


def _lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))


def _sets(words: int, below: int):
    """A row of SETS for each text: node is a digest of its set, ``low`` its tokens of which the hash is under ``below``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.byte_view(batch.column("text"))
            for a, b in ta.chunks(offsets):
                tokens, first = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words)
                size = np.diff(first)
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(ta.mix(tokens * np.uint64(0x9E3779B97F4A7C15)), dtype=np.uint64)))
                node = total[first[1:]] - total[first[:-1]] + size.astype(np.uint64)
                low = tokens < np.uint64(below)
                lists = _lists(tokens[low], np.concatenate(([0], np.cumsum(low)))[first])
                keys = [batch.column(c).slice(a, b - a) for c in ("doc_id", "id", "text_key")]
                columns = [*keys, pa.array(node.view(np.int64)), pa.array(size), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "id", "text_key", "node", "n_shingles", "low"])

    return rows


def _flat(rows: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    lists = rows.column(column)
    return np.concatenate([np.asarray(c.flatten()) for c in (lists.chunks if isinstance(lists, pa.ChunkedArray) else [lists])])


def _bucketed(keys: np.ndarray, found: np.ndarray, buckets: int) -> dict[str, pa.Array]:
    """A row of BUCKETS for each range of hashes in which there are ``keys``, which are in order."""
    bucket, first = np.unique(((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), return_index=True)
    first = np.append(first, len(keys))
    return {"bucket": pa.array(bucket.view(np.int64)), "keys": _lists(keys, first), "found": _lists(found, first)}


def _owners(tokens: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens in order, and the smallest and largest node that has each."""
    order = np.argsort(tokens)
    tokens, nodes = tokens[order], nodes[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(len(tokens), 1), dtype=bool), tokens[1:] != tokens[:-1])))
    if not len(first):
        return tokens, nodes, nodes
    return tokens[first], np.minimum.reduceat(nodes, first), np.maximum.reduceat(nodes, first)


def own_tokens(members: DataFrame) -> DataFrame:
    """node, own: how many of its ``low`` tokens no other node has, if there are any.

    Tokens travel in lists, one for each range of hashes, and at most two owners of a
    token leave a batch, so that one in every text weighs no more than others.
    """
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = total // BUCKET_TOKENS + 1

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = np.repeat(np.asarray(batch.column("node")), np.asarray(batch.column("low").value_lengths()))
            tokens, least, most = _owners(_flat(batch, "low").view(np.uint64), nodes)
            n = 1 + (least != most)
            nodes = np.repeat(least, n)
            nodes[np.cumsum(n) - 1] = most
            yield pa.RecordBatch.from_pydict(_bucketed(np.repeat(tokens, n), nodes, buckets))

    def owned(rows: pa.Table) -> pa.Table:
        _, least, most = _owners(_flat(rows, "keys").view(np.uint64), _flat(rows, "found"))
        return pa.table(_bucketed(*np.unique(least[least == most].view(np.uint64), return_counts=True), buckets))

    def summed(rows: pa.Table) -> pa.Table:
        nodes, at = np.unique(_flat(rows, "keys"), return_inverse=True)
        return pa.table({"node": nodes, "own": np.bincount(at, _flat(rows, "found"), len(nodes)).astype(np.int64)})

    lists = members.select("node", "low").mapInArrow(sent, BUCKETS)
    return lists.groupBy("bucket").applyInArrow(owned, BUCKETS).groupBy("bucket").applyInArrow(summed, "node long, own long")


def _token_lists(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.byte_view(batch.column("text"))
            for a, b in ta.chunks(offsets):
                tokens, first = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words)
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(a, b - a), _lists(tokens, first)], ["node", "tokens"])

    return rows


def _index_entries(missing: Column, apart: Column) -> Column:
    """Index entries of a set, from ``ranked``: its shared tokens as (df, token), rarest first.

    ``own`` tokens are in no other set, so of those in ``ranked`` another set
    may lack ``missing - own``. With ``needed`` rare tokens one must be shared.
    With fewer, all are indexed, and frequent tokens follow in pairs of
    neighbours. A token that only one of two sets has breaks at most one pair of
    the other's and two of its own; ``apart`` tokens at most are in one set
    only, which gives the length of the prefix. Marks before the first and
    after the last token make pairs for sets with few frequent tokens.
    """

    def entries(rare: Column, frequent: Column) -> Column:
        needed = (missing - F.col("own") + 1).cast("int")
        left = needed - 1 - F.size(rare)
        reach = (left + apart - F.col("own") - F.size(rare) + 2).cast("int")
        marks = [F.array(F.lit(k).cast("long")) for k in (0, 1)]
        some = F.transform(F.slice(frequent, 1, F.greatest(reach, F.lit(1))), lambda t: t["token"])
        chain = F.concat(marks[0], some, F.when(F.size(frequent) <= reach, marks[1]).otherwise(F.array().cast("array<long>")))
        pairs = let(chain, lambda c: F.zip_with(F.slice(c, 1, F.size(c) - 1), F.slice(c, 2, F.size(c) - 1), lambda a, b: F.xxhash64(a, b)))
        single = F.transform(F.slice(rare, 1, F.greatest(needed, F.lit(1))), lambda t: F.xxhash64(t["token"]))
        return F.when(needed < 1, F.array().cast("array<long>")).when(left < 0, single).otherwise(F.concat(single, pairs))

    n_rare = F.aggregate("ranked", F.lit(0), lambda n, t: n + (t["df"] <= RARE).cast("int"))
    return let(n_rare, lambda n: let(F.slice("ranked", 1, n), lambda rare: let(F.slice("ranked", n + 1, F.size("ranked")), lambda frequent: entries(rare, frequent))))


def similar_texts(docs: DataFrame, threshold: float = 0.8, words: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of near-duplicates that each row belongs to.

    A text's set holds its distinct runs of ``words`` words (A-Z lower-cased;
    a shorter text is one run). Texts are linked when the overlap of their sets
    is at least ``threshold`` of the union, and groups are what links connect.
    Returns for every input row: doc_id, id and text_key (see ``keyed``),
    n_shingles, component_id, the smallest doc_id of the group, and is_first,
    true for the row with that id. Texts that are null or without words are
    linked with nothing. Repeated rows belong to
    one group; an empty table gives an empty result. Other columns are not read.
    """
    texts = rp.keyed(docs, id_column, text_column)
    percent = round(threshold * 100)
    size = F.col("n_shingles")
    missing = F.floor(size * (100 - percent) / 100)
    apart = F.floor(size * (100 - percent) / percent)
    members = cut_lineage(texts.mapInArrow(_sets(words, int(OWN_TOKEN_PART * 2**64)), SETS), "shingle_sets")

    # equal sets are one node, so copies of a text that resembles no other are settled here too
    distinct = members.where("n_shingles > 0").groupBy("node", "n_shingles").agg(F.min(F.struct("id", "text_key")).alias("at"))
    distinct = distinct.select("node", "n_shingles", "at.*").join(own_tokens(members), "node", "left")
    open_sets = cut_lineage(distinct.where(F.coalesce("own", F.lit(0)) <= missing).drop("own"), "open_sets")
    # a side that grows with the corpus is never broadcast, however small it is estimated
    lists = texts.join(open_sets.hint("merge"), ["id", "text_key"]).select("node", "text").mapInArrow(_token_lists(words), "node long, tokens array<long>")
    lists = cut_lineage(lists.dropDuplicates(["node"]), "token_lists")

    tokens = lists.select("node", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    ranked = tokens.join(shared, "token").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("ranked"))
    sized = ranked.join(open_sets.select("node", "n_shingles"), "node").withColumn("own", size - F.size("ranked"))
    entries = cut_lineage(sized.select("node", F.explode(F.array_distinct(_index_entries(missing, apart))).alias("entry")), "index_entries")
    centre = entries.groupBy("entry").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(entries.join(centre, "entry").select(F.col("node").alias("a"), "b"))

    placed = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    load = F.greatest(F.size("tokens") / BLOCK_TOKENS, F.lit(1 / BLOCK_SETS))
    return grouped_rows(members.drop("low"), linked_groups(placed.join(lists, "node"), load, similar_sets(percent)))


def drop_similar_texts(docs: DataFrame, threshold: float = 0.8, words: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, less all but the first of each group.

    The row with the smallest id stays. Texts without words are in no group and
    stay; so do rows wholly equal to the first one (see ``exact_dedup`` for those).
    """
    found = similar_texts(docs, threshold, words, id_column, text_column)
    others = found.where("NOT is_first").select("id", "text_key").distinct()
    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns)).alias("row"), *rp.row_key(id_column, text_column))
    return rows.join(others, ["id", "text_key"], "left_anti").select("row.*")
