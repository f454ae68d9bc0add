"""Near-duplicates by MinHash signatures that are joined by Hamming distance.

A signature has POSITIONS values of 16 bits. Each is the smallest hash, under its own
hash function, of a text's word shingles, so two texts differ in a position about as
often as a shingle of both is not shared. Pairs that differ in at most MOST_ERRORS
positions are found without comparing all: cut into CHUNKS, one chunk of such a pair
has at most one error. Every text is therefore indexed under each chunk less each one
of its positions, and such a pair must share an entry.

Texts that share an entry fall into one cluster. Within it, signatures are compared
first, then the whole sets of shingles, which alone decide. A pair at the threshold of
0.85 differs in more than MOST_ERRORS positions once in 19 million times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import repeated_passages as rp
from skyledger.llm import text_arrays as ta
from skyledger.llm.cluster_links import grouped_rows, linked_groups, similar_sets
from skyledger.llm.components import connected_components
from skyledger.llm.jaccard_join import shingle_hashes
from skyledger.session import cut_lineage

CHUNKS, CHUNK_POSITIONS = 16, 5
POSITIONS = CHUNKS * CHUNK_POSITIONS
MOST_ERRORS = 2 * CHUNKS - 1

#: Most signatures, and most tokens and sets, that one task compares.
BLOCK_SIGNATURES = 2_000
BLOCK_TOKENS, BLOCK_SETS = 400_000, 1_000

#: A hash function for each position multiplies by one of these odd numbers.
FACTORS = ta.mix(np.arange(1, POSITIONS + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)

SIGNED = "doc_id long, id long, text_key long, node long, n_shingles long, signature binary"


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Row, position: 16 bits of the smallest hash. ``first`` has the rows' offsets; none may be empty."""
    least = np.stack([np.minimum.reduceat(hashes * factor, first[:-1]) for factor in FACTORS], axis=1)
    return ta.mix(least).astype(np.uint16)


def _signed(words: int):
    """A row of SIGNED for each text; node is a digest of its set of shingles."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small_batches(batches):
            data, offsets = ta.byte_view(batch.column("text"))
            hashes, first = shingle_hashes(data, offsets, words)
            sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
            node = [ta.mix(s * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets]
            size, some = np.array([len(s) for s in sets]), np.flatnonzero(np.diff(first))
            signed = np.full(len(batch), None, object)
            if len(some):
                signed[some] = [s.tobytes() for s in signatures(hashes, np.append(first[some], first[-1]))]
            columns = [batch.column(c) for c in ("doc_id", "id", "text_key")]
            columns += [pa.array(np.array(node, np.uint64).view(np.int64)), pa.array(size), pa.array(signed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "id", "text_key", "node", "n_shingles", "signature"])

    return rows


def _positions(column: pa.Array) -> np.ndarray:
    return ta.byte_view(column)[0].view(np.uint16).reshape(-1, POSITIONS)


def index_entries(signed: np.ndarray) -> np.ndarray:
    """Row, entry: each chunk less each one of its positions, as 64 bits."""
    chunks = signed.reshape(len(signed), CHUNKS, CHUNK_POSITIONS).astype(np.uint64)
    shift = np.uint64(16) * np.arange(CHUNK_POSITIONS - 1, dtype=np.uint64)
    kept = [[k for k in range(CHUNK_POSITIONS) if k != error] for error in range(CHUNK_POSITIONS)]
    packed = (chunks[:, :, kept] << shift).sum(axis=3, dtype=np.uint64).reshape(len(signed), POSITIONS)
    return ta.mix(packed ^ FACTORS)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = index_entries(_positions(batch.column("signature")))
        node = np.repeat(np.asarray(batch.column("node")), POSITIONS)
        yield pa.RecordBatch.from_arrays([pa.array(entries.ravel().view(np.int64)), pa.array(node)], ["entry", "node"])


def _near_signatures(rows: pa.Table) -> np.ndarray:
    signed = _positions(rows.column("signature"))
    equal = np.zeros((len(signed), len(signed)), np.uint8)
    for position in signed.T:
        equal += position[:, None] == position
    return equal >= POSITIONS - MOST_ERRORS


def _token_lists(words: int):
    """node and its set of shingle hashes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small_batches(batches):
            hashes, first = shingle_hashes(*ta.byte_view(batch.column("text")), words)
            lists = pa.array([np.unique(hashes[a:b]).view(np.int64) for a, b in zip(first, first[1:])], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("node"), lists], ["node", "tokens"])

    return rows


def near_duplicates(docs: DataFrame, threshold: float = 0.85, words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of near-duplicates that each row belongs to.

    A text's set holds its distinct runs of ``words`` words (A-Z lower-cased;
    a shorter text is one run). Texts are linked when the overlap of their sets
    is at least ``threshold`` of the union (0.85 or more: lower ones would need more
    errors), and groups are what links connect. Returns for every input row the
    columns of ``grouped_rows``. Null texts and texts without words are linked with
    nothing. Repeated rows belong to one group; an empty table gives an empty
    result. Other columns are not read.
    """
    texts = rp.keyed(docs, id_column, text_column)
    members = cut_lineage(texts.mapInArrow(_signed(words), SIGNED), "signatures")
    place = F.struct("id", "text_key", "signature")
    distinct = cut_lineage(members.where("n_shingles > 0").groupBy("node").agg(F.min(place).alias("at")).select("node", "at.*"), "distinct_sets")

    entries = distinct.select("node", "signature").mapInArrow(_entries, "entry long, node long")
    # written first, so that the join can split an entry that very many texts share
    centre = cut_lineage(entries.groupBy("entry").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared_entries")
    clusters = connected_components(entries.join(centre.hint("merge"), "entry").select(F.col("node").alias("a"), "b"))

    def placed(found: DataFrame, rows: DataFrame) -> DataFrame:
        return found.unionByName(found.select(F.col("root").alias("node"), "root").distinct()).join(rows, "node")

    near = linked_groups(placed(clusters, distinct.select("node", "signature")), F.lit(1 / BLOCK_SIGNATURES), _near_signatures)
    near = cut_lineage(placed(near, distinct.drop("signature")), "near_signatures")
    # a side that grows with the corpus is never broadcast, however small it is estimated
    lists = texts.join(near.hint("merge"), ["id", "text_key"]).select("node", "text").mapInArrow(_token_lists(words), "node long, tokens array<long>")
    sets = near.select("root", "node").join(lists.dropDuplicates(["node"]), "node")
    load = F.greatest(F.size("tokens") / BLOCK_TOKENS, F.lit(1 / BLOCK_SETS))
    return grouped_rows(members, linked_groups(sets, load, similar_sets(round(threshold * 100))))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.85, words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, less all but the first of each group.

    The row with the smallest id stays, with rows wholly equal to it. Texts without words stay.
    """
    others = near_duplicates(docs, threshold, words, id_column, text_column).where("NOT is_first").select("id", "text_key").distinct()
    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns)).alias("row"), *rp.row_key(id_column, text_column))
    return rows.join(others, ["id", "text_key"], "left_anti").select("row.*")
