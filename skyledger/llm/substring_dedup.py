"""Removal of word passages that occur more than once in a corpus.

Rabin-Karp hashes of every window of ``width`` words are counted in Spark;
repeated windows merge into maximal intervals, which are cut out of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import repeated_passages as rp
from skyledger.llm import text_arrays as ta
from skyledger.session import cut_lineage

WINDOWS = "digest_a long, digest_b long, place int, hash_a long, hash_b long, copies long"
KEPT = "doc_id long, text string, n_words long, n_removed long"


def _window_hashes(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.byte_view(batch.column("text"))
            lists = batch.column("stretches")
            sizes = np.asarray(lists.value_lengths())
            first = np.concatenate(([0], np.cumsum(sizes)))
            start, windows, _, digest_a, digest_b, copies = (np.asarray(lists.flatten().field(i)) for i in range(6))
            for a, b in ta.chunks(offsets):
                hash_a, hash_b, bounds = rp.units(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], True)
                hash_a = ta.FIRST.windows(ta.FIRST.prefix(hash_a), width)
                hash_b = ta.SECOND.windows(ta.SECOND.prefix(hash_b), width)
                own = slice(first[a], first[b])
                n = windows[own].astype(np.int64)
                which = np.repeat(np.arange(first[a], first[b]), n)
                place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = place + np.repeat(start[own] + np.repeat(bounds[:-1], sizes[a:b]), n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (digest_a[which], digest_b[which], place.astype(np.int32), hash_a[at].view(np.int64), hash_b[at].view(np.int64), copies[which])],
                    ["digest_a", "digest_b", "place", "hash_a", "hash_b", "copies"],
                )

    return rows


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words outside the spans, joined by one space."""
    for batch in batches:
        data, offsets = ta.byte_view(batch.column("text"))
        row, begin, end = rp.flat_spans(batch.column("spans"))
        first = np.searchsorted(row, np.arange(len(offsets)))
        texts, totals, cuts = [], [], []
        for a, b in ta.chunks(offsets):
            part = data[offsets[a] : offsets[b]]
            starts, ends, bounds = ta.word_spans(part, offsets[a : b + 1] - offsets[a])
            own = slice(first[a], first[b])
            shift = bounds[row[own] - a]
            gone = ta.covered(len(starts), begin[own] + shift, end[own] + shift)
            doc = np.repeat(np.arange(b - a), np.diff(bounds))
            kept = np.flatnonzero(~gone)
            # each kept word brings the white space after it, but for the last of its document
            stop = ends[kept] + (np.append(doc[kept][1:], -1) == doc[kept])
            mask = ta.covered(len(part), starts[kept], stop)
            bytes_kept = np.where(ta.WHITE[part], np.uint8(0x20), part)[mask]
            size = np.concatenate(([0], np.cumsum(mask)))[offsets[a : b + 1] - offsets[a]]
            texts.append(pa.Array.from_buffers(pa.large_string(), b - a, [None, pa.py_buffer(size.astype(np.int64)), pa.py_buffer(bytes_kept)]).cast(pa.string()))
            totals.append(np.diff(bounds))
            cuts.append(np.bincount(doc[gone], minlength=b - a))
        if texts:
            columns = [batch.column("doc_id"), pa.concat_arrays(texts), pa.array(np.concatenate(totals)), pa.array(np.concatenate(cuts))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, width: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every word that lies in a window of ``width`` words found more than once.

    Words are runs without ASCII white space and are compared as they are.
    Returns one row per input row: doc_id, text (the words left, joined by one
    space), n_words and n_removed. A null text counts as empty; texts under
    ``width`` words lose nothing; a repeated row is another occurrence, so both
    rows lose the passage; an empty table gives an empty result. Other input
    columns are not read, so their names cannot clash.
    """
    texts = rp.keyed(docs, id_column, text_column)
    shared = rp.shared_stretches(texts, width, gram=max(1, width // 3), words=True)
    distinct = cut_lineage(rp.samples(shared), "distinct_stretches")
    # where only one stretch has an anchor, all its windows occur as often as the stretch itself
    mixed = distinct.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    # written first, so that the joins can split a common anchor; anchors grow with the corpus and are never broadcast
    mixed = cut_lineage(mixed, "mixed_anchors").hint("merge")
    compared = distinct.join(mixed, "anchor", "left_semi")
    windows = cut_lineage(rp.sampled_texts(texts, compared, "copies").mapInArrow(_window_hashes(width), WINDOWS), "windows")
    common = windows.groupBy("hash_a", "hash_b").agg(F.sum("copies").alias("n")).where("n > 1").select("hash_a", "hash_b")
    span = lambda begin, end: F.struct(begin.cast("int").alias("from"), end.cast("int").alias("to"))
    in_part = (
        windows.join(common, ["hash_a", "hash_b"], "left_semi")
        .groupBy("digest_a", "digest_b")
        .agg(F.collect_set(span(F.col("place"), F.col("place") + width)).alias("spans"))
    )
    whole = distinct.join(mixed, "anchor", "left_anti").select(
        "digest_a", "digest_b", F.array(span(F.lit(0), F.col("windows") + width - 1)).alias("spans")
    )
    spans = rp.spans_by_text(shared, in_part.unionByName(whole))
    marked = texts.join(spans.hint("merge"), ["id", "text_key"], "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(_cut, KEPT)
