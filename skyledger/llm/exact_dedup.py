"""Exact duplicates by sorting the corpus by content.

Sampled splitters deal the normalised texts out in ranges, an external sort puts
equal texts side by side, and each text is compared in full with its neighbour.
A run of equal texts may cross from one task into the next: the length of the
text and the id are part of the order, so that even a text that fills a third of
the corpus is spread over many tasks. Only the runs at the edges of tasks, two a
task at most, are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import cut_lineage

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Start of the text by which ranges are sampled; the digest orders what shares it.
HEAD_CHARACTERS = 32

RUN = "keep_id long, group_size long, first boolean, at_edge boolean, task int"


def _runs(heads_only: bool, kept_columns: list[str]):
    """Closes a run of equal texts when the next text differs.

    Of an open run only ids (or, with ``heads_only``, its first row) are held.
    """

    def emit(rows: pa.RecordBatch, keep: np.ndarray, size: np.ndarray, first: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
        columns = [rows.column(c) for c in kept_columns]
        flags = [pa.array(keep), pa.array(size, pa.int64()), pa.array(first), pa.array(edge), rows.column("task")]
        return pa.RecordBatch.from_arrays(columns + flags, [*kept_columns, "keep_id", "group_size", "first", "at_edge", "task"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the open run
        held_size, text, first_run = 0, None, True

        def close(edge: bool) -> Iterator[pa.RecordBatch]:
            keep = held[0].column("id")[0]
            for k, part in enumerate(held):
                n = len(part)
                ids = pa.array([keep.as_py()] * n, pa.int64())
                yield emit(part, ids, np.full(n, held_size), np.arange(n) + k == 0, np.full(n, edge))

        for batch in batches:
            n = len(batch)
            if not n:
                continue
            content = batch.column("content")
            same = np.zeros(n, dtype=bool)
            same[0] = text is not None and content[0].as_py() == text
            if n > 1:
                same[1:] = np.asarray(pc.equal(content.slice(1), content.slice(0, n - 1)))
            text = content[n - 1].as_py()
            slim = batch.select([*kept_columns, *(["id"] if "id" not in kept_columns else []), "task"])
            heads = np.flatnonzero(~same)
            until = heads[0] if len(heads) else n
            if until:
                held_size += int(until)
                if not heads_only:
                    held.append(slim.slice(0, until))
            if not len(heads):
                continue
            if held:
                yield from close(first_run)
                first_run = False
            if len(heads) > 1:
                closed = slim.slice(heads[0], heads[-1] - heads[0])
                size = np.diff(heads)
                head = np.repeat(heads[:-1], size) - heads[0]
                edge = np.zeros(len(closed), dtype=bool)
                edge[: size[0]] = first_run
                first_run = False
                start = np.zeros(len(closed), dtype=bool)
                start[heads[:-1] - heads[0]] = True
                out = emit(closed, closed.column("id").take(pa.array(head)), np.repeat(size, size), start, edge)
                yield out.filter(pa.array(start)) if heads_only else out
            last = slim.slice(heads[-1], 1 if heads_only else n - heads[-1])
            # a copy, so that the rest of the batch can go
            held, held_size = [pa.Table.from_batches([last]).take(pa.array(range(len(last)))).combine_chunks().to_batches()[0]], n - int(heads[-1])
        if held:
            yield from close(True)

    return rows


def _sorted_runs(docs: DataFrame, id_column: str, text_column: str, heads_only: bool, others: list[str]) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    content = F.translate(text, WHITE_SPACE, "")
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"),
        content.alias("content"),
        F.sha2(content.cast("binary"), 256).alias("text_sha256"),
        F.length(text).cast("long").alias("characters"),
        *([F.struct(*(F.col(c) for c in others)).alias("row")] if others else []),
    )
    order = [F.substring("content", 1, HEAD_CHARACTERS), F.col("text_sha256"), F.col("characters").desc(), F.col("id").asc_nulls_last()]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("task", F.spark_partition_id())
    kept = ["id", "text_sha256", "characters", *(["row"] if others else [])]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in kept)
    names = [f.name for f in rows.schema if f.name in kept]
    return cut_lineage(ordered.mapInArrow(_runs(heads_only, names), f"{schema}, {RUN}"), "equal_texts")


def _across_tasks(runs: DataFrame, size: F.Column) -> DataFrame:
    """Of texts at the edges of tasks: size of the group, its first row and task."""
    place = F.struct("task", "keep_id")
    return (
        runs.where("at_edge")
        .groupBy(F.col("text_sha256").alias("edge_sha256"))
        .agg(F.sum(size).alias("edge_size"), F.min("task").alias("edge_task"), F.min_by("keep_id", place).alias("edge_keep"))
    )


def equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of equal texts that each row belongs to.

    Texts are equal when they differ in ASCII white space alone; null counts as
    empty. Of equal texts the longest original stays, then the smallest id
    (nulls last); of wholly equal rows, one. Returns for every input row:
    doc_id, keep_id, group_size, kept and text_sha256 (of the text without white
    space). An empty table gives an empty result. Other columns are not read.
    """
    runs = _sorted_runs(docs, id_column, text_column, False, [])
    edges = _across_tasks(runs, F.lit(1))
    at_edge = F.col("edge_size").isNotNull()
    return runs.join(F.broadcast(edges), F.col("at_edge") & (F.col("text_sha256") == F.col("edge_sha256")), "left").select(
        F.col("id").alias("doc_id"),
        F.when(at_edge, F.col("edge_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("edge_size", "group_size").alias("group_size"),
        (F.col("first") & (~at_edge | (F.col("task") == F.col("edge_task")))).alias("kept"),
        "text_sha256",
    )


def drop_equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``equal_texts`` would keep."""
    runs = _sorted_runs(docs, id_column, text_column, True, docs.columns)
    edges = _across_tasks(runs, F.col("group_size"))
    kept = runs.join(F.broadcast(edges), F.col("at_edge") & (F.col("text_sha256") == F.col("edge_sha256")), "left")
    return kept.where("edge_task IS NULL OR edge_task = task").select("row.*")
