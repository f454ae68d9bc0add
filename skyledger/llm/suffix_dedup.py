"""Removal of byte strings that occur more than once in a corpus.

Suffix arrays find the strings: shards of text that may share something are
sorted by Larsson-Sadakane refinement, and Kasai's scan gives the common prefixes
of neighbours. See ``repeated_passages`` for how texts come to share a shard.

A text fragment that stands in very many places, such as a licence line, would
make a shard too large to sort. Its stretches are dealt out again by longer
fragments, which reach into what surrounds it, until every shard is small. The
work so grows with the text, not with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import repeated_passages as rp
from skyledger.llm import suffix_arrays as sa
from skyledger.llm import text_arrays as ta
from skyledger.session import cut_lineage

#: Bytes that are sorted together where anchors are small, and the most that one
#: anchor may bring. Stretches of larger anchors are dealt out by longer ones.
SHARD_BYTES, ANCHOR_BYTES = 60_000, 300_000
#: Bytes held by a task before it works them off.
HELD_BYTES = 500_000

PIECES = "anchor long, digest_a long, digest_b long, piece binary"
SPANS = "digest_a long, digest_b long, spans array<struct<`from`:int,`to`:int>>"
KEPT = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"


def _pieces(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small_batches(batches):
            data, offsets = ta.byte_view(batch.column("text"))
            lists = batch.column("stretches")
            start, windows, anchor, digest_a, digest_b = (lists.flatten().field(i) for i in range(5))
            begin = np.asarray(start) + np.repeat(offsets[:-1], np.asarray(lists.value_lengths()))
            end = begin + np.asarray(windows) + width - 1
            raw = data.tobytes()
            cut = pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([anchor, digest_a, digest_b, cut], ["anchor", "digest_a", "digest_b", "piece"])

    return rows


def _found(parts: list[pa.RecordBatch], shard_of: np.ndarray, width: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(parts).combine_chunks()
    data, offsets = ta.byte_view(table.column("piece"))
    shards = offsets[np.append(np.flatnonzero(np.diff(shard_of, prepend=-1)), len(shard_of))]
    starts = np.flatnonzero(sa.repeated_starts(data, offsets, shards, width))
    begin, end = ta.true_runs(ta.covered(len(data), starts, starts + width)) if len(starts) else (starts, starts)
    # windows end inside their piece, but covered runs of neighbours may touch
    bounds = np.unique(np.concatenate((begin, offsets[1:-1][ta.covered(len(data) + 1, begin, end)[offsets[1:-1]]])))
    row = np.searchsorted(offsets, bounds, side="right") - 1
    end = np.minimum(end[np.searchsorted(begin, bounds, side="right") - 1], offsets[row + 1]) if len(begin) else begin
    size = np.bincount(row, minlength=len(table))
    spans = pa.StructArray.from_arrays([pa.array((x - offsets[row]).astype(np.int32)) for x in (bounds, end)], ["from", "to"])
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(size))).astype(np.int32)), spans)
    keep = pa.array(size > 0)
    columns = [table.column(c).combine_chunks() for c in ("digest_a", "digest_b")]
    columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
    return pa.RecordBatch.from_arrays([*columns, lists], ["digest_a", "digest_b", "spans"]).filter(keep)


def _spans(width: int):
    """For mapInArrow over pieces ordered by anchor: the repeated spans of each piece."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        shards: list[np.ndarray] = []
        last, shard, shard_size, held_size = None, 0, 0, 0
        for batch in batches:
            anchor = np.asarray(batch.column("anchor"))
            size = np.diff(ta.byte_view(batch.column("piece"))[1])
            heads = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
            for a, b in zip(heads, np.append(heads[1:], len(anchor)), strict=True):
                nbytes = int(size[a:b].sum())
                if anchor[a] != last:
                    if held_size >= HELD_BYTES:
                        yield _found(held, np.concatenate(shards), width)
                        held, shards, held_size, shard_size = [], [], 0, 0
                    if shard_size + nbytes > SHARD_BYTES:
                        shard, shard_size = shard + 1, 0
                held.append(batch.slice(a, b - a))
                shards.append(np.full(b - a, shard))
                last, shard_size, held_size = anchor[a], shard_size + nbytes, held_size + nbytes
        if held:
            yield _found(held, np.concatenate(shards), width)

    return rows


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes outside the spans."""
    for batch in ta.small_batches(batches):
        data, offsets = ta.byte_view(batch.column("text"))
        row, begin, end = rp.flat_spans(batch.column("spans"))
        gone = ta.covered(len(data), begin + offsets[row], end + offsets[row])
        kept = np.concatenate(([0], np.cumsum(~gone)))[offsets]
        first = gone & ~np.concatenate(([False], gone[:-1]))
        first[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
        spans = np.diff(np.concatenate(([0], np.cumsum(first)))[offsets])
        texts = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone])])
        columns = [batch.column("doc_id"), texts.cast(pa.binary()), *(pa.array(x) for x in (np.diff(offsets), np.diff(offsets) - np.diff(kept), spans))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def _repeated_spans(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """id, text_key, spans: the repeated bytes of each text that has any.

    Anchors are ``gram`` bytes long. In the end a window is its own anchor, and
    counting equal stretches decides alone, so this always comes to an end.
    """
    shared = rp.shared_stretches(texts, width, gram, words=False)
    distinct = cut_lineage(rp.samples(shared), "distinct_stretches")
    # equal stretches enter the suffix arrays once; all that occurs twice is repeated throughout
    repeated = distinct.where("copies > 1").selectExpr(
        "digest_a", "digest_b", f"array(named_struct('from', 0, 'to', int(windows + {width - 1}))) AS spans"
    )
    if gram < width:
        nbytes = F.sum(F.col("windows") + width - 1)
        mixed = distinct.groupBy("anchor").agg(F.count("*").alias("n"), nbytes.alias("bytes")).where("n > 1")
        # written first, so that the join can split a common anchor; anchors grow with the corpus and are never broadcast
        mixed = cut_lineage(mixed.select("anchor", (F.col("bytes") > ANCHOR_BYTES).alias("common")), "mixed_anchors")

        def pieces(anchors: DataFrame) -> DataFrame:
            compared = distinct.join(anchors.hint("merge"), "anchor", "left_semi")
            return rp.sampled_texts(texts, compared).mapInArrow(_pieces(width), PIECES)

        small = pieces(mixed.where("NOT common")).repartition("anchor").sortWithinPartitions("anchor")
        repeated = repeated.unionByName(small.mapInArrow(_spans(width), SPANS))
        common = mixed.where("common")
        if not common.isEmpty():
            finer = cut_lineage(pieces(common).selectExpr("digest_a AS id", "digest_b AS text_key", "piece AS text"), "common_stretches")
            # nearly whole windows first, then single ones: three levels at most for widths to 1,000
            found = _repeated_spans(finer, width, width - (width - gram) // 32)
            repeated = repeated.unionByName(found.selectExpr("id AS digest_a", "text_key AS digest_b", "spans"))
    repeated = repeated.groupBy("digest_a", "digest_b").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    # written first, so that the join can split a stretch that many texts have
    return rp.spans_by_text(shared, cut_lineage(repeated, "repeated_spans"))


def remove_repeated_strings(docs: DataFrame, width: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every byte that lies in a string of ``width`` bytes found more than once.

    Texts are taken as UTF-8; what is left may begin or end within a character,
    so it is returned as bytes. One row per input row: doc_id, kept, n_bytes,
    n_removed and n_spans (runs of removed bytes). A null text counts as empty;
    shorter texts lose nothing; a repeated row is another occurrence; an empty
    table gives an empty result. Other input columns are not read, so their
    names cannot clash.
    """
    texts = rp.keyed(docs, id_column, text_column)
    spans = _repeated_spans(texts, width, gram=max(1, width // 3))
    marked = texts.join(spans.hint("merge"), ["id", "text_key"], "left")
    return marked.select("doc_id", "text", "spans").mapInArrow(_cut, KEPT)
