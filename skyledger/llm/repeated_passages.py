"""Passages of a fixed length that occur more than once in a corpus.

A window is ``width`` consecutive units (words or bytes) of one document. A
window is repeated when the same units start anywhere else, in any document.

Comparing every window with every other one would shuffle a row for each unit
of the corpus. Instead each window names its *anchor*: the short gram in it
with the smallest hash. Equal windows have equal anchors, so only windows whose
anchor occurs twice can be repeated. Neighbouring windows share an anchor and
travel as one *stretch*, and equal stretches are compared once. What then decides
is left to the caller: see ``substring_dedup`` and ``suffix_dedup``.

No step keeps all rows of a group together: counts are partial aggregates, and
stretches meet their counterparts in joins that Spark may split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import text_arrays as ta
from skyledger.session import cut_lineage

#: Low bits of a gram's key hold its position, so that the first of equal grams counts.
PLACE_BITS = np.uint64(28)

STRETCH = "id long, text_key long, anchor long, digest_a long, digest_b long, start int, windows int"


def row_key(id_column: str, text_column: str) -> list[Column]:
    """id, text_key: rows with the same id and text share them, all others don't."""
    doc_id, text = F.col(id_column).cast("long"), F.coalesce(F.col(text_column), F.lit(""))
    key = F.xxhash64(F.coalesce(doc_id.cast("string"), F.lit("null")), text)
    return [F.coalesce(doc_id, F.lit(0)).alias("id"), key.alias("text_key")]


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """doc_id, id, text_key and text (null as empty)."""
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), *row_key(id_column, text_column), text)


def units(data: np.ndarray, offsets: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of every unit, and the documents' offsets in units."""
    if not words:
        values = ta.BYTE_VALUES[data]
        return values, values, offsets
    starts, ends, bounds = ta.word_spans(data, offsets)
    return (
        ta.word_hashes(data, starts, ends, ta.FIRST),
        ta.word_hashes(data, starts, ends, ta.SECOND),
        bounds,
    )


def stretches(first: np.ndarray, second: np.ndarray, bounds: np.ndarray, width: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of windows with the same anchor: row, anchor, digests, start, windows."""
    n = len(first) - width + 1
    prefix_a, prefix_b = ta.FIRST.prefix(first), ta.SECOND.prefix(second)
    if n <= 0:
        starts = np.zeros(0, np.int64)
        return {"row": starts, "anchor": starts, "digest_a": starts, "digest_b": starts, "start": starts, "windows": starts}
    grams = ta.mix(ta.FIRST.windows(prefix_a, gram))
    place = np.arange(len(grams), dtype=np.uint64)
    keys = (grams >> PLACE_BITS << PLACE_BITS) | place
    least = ta.sliding_min(keys, width - gram + 1)
    row_end = np.repeat(bounds[1:], np.diff(bounds))[:n]
    whole = np.flatnonzero(np.arange(n) + width <= row_end)
    least = least[whole]
    change = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1]))) if len(whole) else whole
    start, count = whole[change], np.diff(np.concatenate((change, [len(whole)])))
    end = start + count + width - 1
    row = np.searchsorted(bounds, start, side="right") - 1
    return {
        "row": row,
        "anchor": grams[(least[change] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)],
        "digest_a": ta.FIRST.spans(prefix_a, start, end),
        "digest_b": ta.SECOND.spans(prefix_b, start, end),
        "start": start - bounds[row],
        "windows": count,
    }


def stretch_rows(width: int, gram: int, words: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow over id, text_key, text: one row of STRETCH per stretch."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.byte_view(batch.column("text"))
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "text_key"))
            for a, b in ta.chunks(offsets):
                part = data[offsets[a] : offsets[b]]
                found = stretches(*units(part, offsets[a : b + 1] - offsets[a], words), width, gram)
                row = found.pop("row") + a
                if len(row):
                    columns = [ids[row], keys[row], *(found[k].astype(np.uint64).view(np.int64) for k in ("anchor", "digest_a", "digest_b"))]
                    columns += [found[k].astype(np.int32) for k in ("start", "windows")]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "text_key", "anchor", "digest_a", "digest_b", "start", "windows"])

    return rows


def shared_stretches(texts: DataFrame, width: int, gram: int, words: bool) -> DataFrame:
    """Stretches whose anchor occurs more than once, written to the shared folder."""
    found = texts.select("id", "text_key", "text").mapInArrow(stretch_rows(width, gram, words), STRETCH)
    # written first: a join can only split a common anchor if neither side was aggregated just before
    common = cut_lineage(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    return cut_lineage(found.join(common, "anchor", "left_semi"), "stretches")


def samples(shared: DataFrame) -> DataFrame:
    """One occurrence of each distinct stretch, and how often it occurs."""
    place = F.struct("id", "text_key", "start", "windows")
    return (
        shared.groupBy("anchor", "digest_a", "digest_b")
        .agg(F.min(place).alias("at"), F.count("*").alias("copies"))
        .select("anchor", "digest_a", "digest_b", "at.*", "copies")
    )


def spans_by_text(shared: DataFrame, repeated: DataFrame) -> DataFrame:
    """id, text_key, spans: repeated units of each text.

    ``repeated`` has digest_a, digest_b and spans (an array of from and to,
    counted from the start of the stretch).
    """
    moved = F.transform("spans", lambda s: F.struct((s["from"] + F.col("start")).alias("from"), (s["to"] + F.col("start")).alias("to")))
    return (
        shared.join(repeated, ["digest_a", "digest_b"])
        .select("id", "text_key", "start", moved.alias("spans"))
        .dropDuplicates(["id", "text_key", "start"])
        .groupBy("id", "text_key")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def flat_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, from and to of every span in a column of span lists."""
    column = column.fill_null([]) if column.null_count and len(column) else column
    values = column.flatten()
    sizes = np.asarray(column.value_lengths().fill_null(0))
    return (
        np.repeat(np.arange(len(column)), sizes),
        np.asarray(values.field(0)).astype(np.int64),
        np.asarray(values.field(1)).astype(np.int64),
    )


def span_type(*names: str) -> str:
    return "array<struct<" + ",".join(f"{n}:int" for n in names) + ">>"


def sha256(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256)


def sampled_texts(texts: DataFrame, chosen: DataFrame, *carried: str) -> DataFrame:
    """text and the list of chosen stretches to look at in it, for each text that has any.

    Each stretch brings its place, anchor and digests, and the columns ``carried``.
    The lists grow with the corpus, so they are never broadcast.
    """
    wanted = chosen.groupBy("id", "text_key").agg(
        F.collect_list(F.struct("start", "windows", "anchor", "digest_a", "digest_b", *carried)).alias("stretches")
    )
    return texts.join(wanted.hint("merge"), ["id", "text_key"]).dropDuplicates(["id", "text_key"]).select("text", "stretches")
