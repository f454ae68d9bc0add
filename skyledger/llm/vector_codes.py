"""Short codes for vectors: product quantisation in whole numbers.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of that part's codebook. Components are scaled to whole numbers, so
that sums and distances are exact and any number of machines gives the same codes.

The nearest entry is found by Orchard's search: from the entry held so far, the
others are tried in order of their distance to it; a nearer one takes over with its
own list; and the search ends where the list is more than twice as far away as the
vector is. Only a codebook's sums leave a task, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import cut_lineage

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096

#: Components handled at once in a task.
STEP_VALUES = 1 << 20


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each point, the lower one of equals, and the squared distance.

    All points are searched side by side; each has its own entry and place in the
    entry's list. The tests are strict, so entries as near as the best are tried too.
    """
    gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, neighbours, axis=1)
    best = np.zeros(len(points), np.int64)
    distance = ((points - entries[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(points), len(entries)), bool)
    seen[:, 0] = True
    place = np.zeros(len(points), np.int64)
    active = np.arange(len(points))
    while len(active):
        active = active[place[active] < len(entries)]
        active = active[gaps[best[active], place[active]] <= 4 * distance[active]]
        entry = neighbours[best[active], place[active]]
        place[active] += 1
        fresh = ~seen[active, entry]
        rows, entry = active[fresh], entry[fresh]
        seen[rows, entry] = True
        d = ((points[rows] - entries[entry]) ** 2).sum(axis=1)
        nearer = (d < distance[rows]) | ((d == distance[rows]) & (entry < best[rows]))
        rows = rows[nearer]
        best[rows], distance[rows], place[rows] = entry[nearer], d[nearer], 0
    return best, distance


def _cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Part, vector, component; the last part is filled up with zeros."""
    width = -(-vectors.shape[1] // parts)
    vectors = np.pad(vectors, ((0, 0), (0, parts * width - vectors.shape[1])))
    return vectors.reshape(len(vectors), parts, width).transpose(1, 0, 2)


def _pieces(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if len(batch):
            dims = len(batch.column("vector")[0])
            step = max(1, STEP_VALUES // max(1, dims))
            for k in range(0, len(batch), step):
                piece = batch.slice(k, step)
                yield piece, _cut(np.asarray(piece.column("vector").flatten()).reshape(len(piece), dims), parts)


def whole_number_vectors(vectors: DataFrame, vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """All columns as ``row``, and ``vector``: each component times ``scale``, rounded down.

    Rows whose vector is null, or has a null or non-finite component, are left
    out, and so are vectors of another length than most have. Components too large
    for exact 64-bit distances are held at the largest that is not (over 30,000
    for 64 dimensions).
    """
    x = F.col("vector").cast("array<double>")
    rows = vectors.select(F.struct(*(F.col(c) for c in vectors.columns)).alias("row"), F.col(vector_column).alias("vector"))
    finite = rows.where(F.size("vector") > 0).where(F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))))
    lengths = finite.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    dims = lengths["length"] if lengths else 0
    most = float(isqrt(2**60 // max(1, dims)) // 2)
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(v * scale, F.lit(most)), F.lit(-most))))
    return finite.where(F.size("vector") == dims).select("row", whole.alias("vector"))


def train_codebooks(
    points: DataFrame, id_column: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks (part, entry, component) for the rows of ``whole_number_vectors``.

    They start as the parts of the vectors with the smallest ids. Each round, an
    entry becomes the mean, rounded down, of the parts nearest to it; an entry
    without any stays. Fewer vectors than entries give fewer entries. The driver
    receives one number for each component of the codebooks.
    """
    first = points.orderBy(F.col(f"row.{id_column}").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = _cut(np.array([r.vector for r in first], np.int64), parts).copy()

    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            size, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for _, cut in _pieces(batches, parts):
                for part in range(parts):
                    chosen = nearest_entries(cut[part], books[part])[0]
                    member = chosen == np.arange(books.shape[1])[:, None]
                    size[part] += member.sum(axis=1)
                    total[part] += member.astype(np.int64) @ cut[part]
            slots = np.arange(total.size)
            columns = [slots, np.repeat(size.ravel(), books.shape[2]), total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slot", "size", "total"])

        found = points.select("vector").mapInArrow(sums, "slot long, size long, total long").groupBy("slot")
        for r in found.agg(F.sum("size").alias("size"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            if r.size:
                books.reshape(-1)[r.slot] = int(r.total) // r.size
    return books


def encode(points: DataFrame, books: np.ndarray) -> DataFrame:
    """row, code (a byte for each part: the index of its nearest entry) and error (the squared distance)."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, cut in _pieces(batches, len(books)):
            found = [nearest_entries(part, book) for part, book in zip(cut, books)]
            code = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            columns = [piece.column("row"), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "code", "error"])

    row = points.schema["row"].dataType.simpleString()
    return points.mapInArrow(codes, f"row {row}, code binary, error long")


def compress_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", carried: tuple[str, ...] = ("label",)
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors (see ``encode``), with their id and the columns ``carried``, and the codebooks.

    Repeated rows are coded like any other; an empty table gives no codes and
    empty codebooks. Other columns are not read.
    """
    wanted = vectors.select(id_column, *carried, vector_column)
    points = whole_number_vectors(wanted, vector_column)
    points = cut_lineage(points.select(F.struct(*(f"row.{c}" for c in (id_column, *carried))).alias("row"), "vector"), "vectors")
    books = train_codebooks(points, id_column)
    return encode(points, books), books
