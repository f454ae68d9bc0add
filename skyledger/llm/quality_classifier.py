"""A quality classifier that learns from document labels which passages matter.

Attention-based multiple-instance learning: a document is a bag of passages. Each
passage is encoded, gated attention weighs the passages, and the weighted mean of
the encodings is scored. Only documents are labelled; the attention learns by
itself which passages speak for or against one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import text_arrays as ta

PASSAGE_WORDS = 64

#: Kinds of bytes whose neighbourhoods describe a passage.
KINDS = (b"\n", b" \t\r\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'-", b"!?", b"\"()[]{}/\\", b"|", b"#*$%&<>@^~=+_`")
KIND = np.full(256, len(KINDS), np.int64)
for _number, _members in enumerate(KINDS):
    KIND[list(_members)] = _number
KIND[128:] = len(KINDS) + 1
N_KINDS = len(KINDS) + 2
N_FEATURES = N_KINDS * N_KINDS + 4


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for every passage, and the number of passages of each document.

    Shares of neighbouring byte kinds, the logarithm of the number of words,
    their mean length, and the shares of words that were in the passage before
    and of three-word runs found elsewhere in the document. A text without words
    is one passage of zeros.
    """
    starts, ends, bounds = ta.word_spans(data, offsets)
    sizes = np.diff(bounds)
    passages = np.maximum(-(-sizes // PASSAGE_WORDS), 1)
    first = np.concatenate(([0], np.cumsum(passages)))
    row = np.repeat(np.arange(len(sizes)), sizes)
    of_word = first[row] + (np.arange(len(row)) - bounds[row]) // PASSAGE_WORDS
    n = int(first[-1])
    out = np.zeros((n, N_FEATURES), np.float32)
    if not len(row):
        return out, passages
    words = np.maximum(np.bincount(of_word, minlength=n), 1)
    pairs = N_KINDS * N_KINDS
    # a passage reaches from its first word to that of the next passage, or the end of the text
    heads = np.flatnonzero(np.diff(of_word, prepend=-1))
    begin = starts[heads]
    last = np.append(row[heads][1:], -1) != row[heads]
    end = np.where(last, offsets[row[heads] + 1], np.append(begin[1:], 0))
    length = end - begin
    at = np.repeat(begin - np.concatenate(([0], np.cumsum(length)[:-1])), length) + np.arange(length.sum())
    kind = KIND[data]
    following = np.append(kind[1:], 0)
    code = np.repeat(of_word[heads], length) * pairs + kind[at] * N_KINDS + following[at]
    out[:, :pairs] = np.bincount(code, minlength=n * pairs).reshape(n, pairs)
    out[:, :pairs] /= np.maximum(out[:, :pairs].sum(axis=1, keepdims=True), 1)
    out[:, pairs] = np.log1p(np.bincount(of_word, minlength=n))
    out[:, pairs + 1] = np.bincount(of_word, ends - starts, minlength=n) / words
    hashes = ta.word_hashes(data, starts, ends)
    seen = _repeated(ta.mix(hashes + of_word.astype(np.uint64)), skip_first=True)
    out[:, pairs + 2] = np.bincount(of_word, seen, minlength=n) / words
    runs = ta.FIRST.windows(ta.FIRST.prefix(hashes), 3)
    whole = row[: len(runs)] == row[2 : len(runs) + 2]
    seen = np.zeros(len(row))
    seen[: len(runs)][whole] = _repeated(ta.mix(runs + row[: len(runs)].astype(np.uint64))[whole], skip_first=False)
    out[:, pairs + 3] = np.bincount(of_word, seen, minlength=n) / words
    return out, passages


def _repeated(keys: np.ndarray, skip_first: bool) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:]] = same
    if not skip_first:
        out[order[:-1]] |= same
    return out


@dataclass
class Model:
    """Weights of the encoder, the gated attention and the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, features: np.ndarray, passages: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.mean) / self.scale, passages)["score"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
    first = np.cumsum(passages) - passages
    code = np.tanh(x @ w["encode"] + w["encode_bias"])
    value, gate = np.tanh(code @ w["value"]), _sigmoid(code @ w["gate"])
    logit = (value * gate) @ w["attend"]
    power = np.exp(logit - np.repeat(np.maximum.reduceat(logit, first), passages))
    attention = power / np.repeat(np.add.reduceat(power, first), passages)
    bag = np.add.reduceat(code * attention[:, None], first)
    return {"code": code, "value": value, "gate": gate, "attention": attention, "bag": bag, "score": _sigmoid(bag @ w["score"] + w["score_bias"])}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, passages: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    f = _forward(w, x, passages)
    first = np.cumsum(passages) - passages
    error = (f["score"] - labels) / len(labels)
    to_bag = np.repeat(error[:, None] * w["score"], passages, axis=0)
    to_attention = (to_bag * f["code"]).sum(axis=1)
    mean = np.repeat(np.add.reduceat(f["attention"] * to_attention, first), passages)
    to_logit = f["attention"] * (to_attention - mean)
    to_value = to_logit[:, None] * w["attend"] * f["gate"] * (1 - f["value"] ** 2)
    to_gate = to_logit[:, None] * w["attend"] * f["value"] * f["gate"] * (1 - f["gate"])
    to_code = (to_bag * f["attention"][:, None] + to_value @ w["value"].T + to_gate @ w["gate"].T) * (1 - f["code"] ** 2)
    return {
        "encode": x.T @ to_code,
        "encode_bias": to_code.sum(axis=0),
        "value": f["code"].T @ to_value,
        "gate": f["code"].T @ to_gate,
        "attend": (f["value"] * f["gate"]).T @ to_logit,
        "score": f["bag"].T @ error,
        "score_bias": error.sum(keepdims=True),
    }


def fit(features: np.ndarray, passages: np.ndarray, labels: np.ndarray, steps: int = 300, width: int = 16, seed: int = 0) -> Model:
    """Adam on all documents at once, with weight decay."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 0.01
    x = (features - mean) / scale
    draw = np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], width), "encode_bias": (width,), "value": (width, width), "gate": (width, width), "attend": (width,), "score": (width,), "score_bias": (1,)}
    w = {k: (draw.normal(0, 1 / np.sqrt(s[0]), s) if "bias" not in k else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in _gradients(w, x, passages, labels).items():
            g = g + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            w[k] = (w[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return Model(mean, scale, w)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = ta.byte_view(batch.column("text"))
        for a, b in ta.chunks(offsets):
            features, passages = passage_features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            raw, ends = features.tobytes(), np.cumsum(passages) * N_FEATURES * 4
            cut = [raw[e - n * N_FEATURES * 4 : e] for e, n in zip(ends.tolist(), passages.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(a, b - a), pa.array(cut, pa.binary())], ["label", "features"])


def train(
    docs: DataFrame,
    labels: DataFrame,
    most_documents: int = 4_000,
    most_words: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Model | None:
    """Learn from at most ``most_documents`` labelled documents, chosen by a hash of the id.

    Sampled texts of more than about ``most_words`` words (six bytes each) are
    passed over, so that what reaches the driver has a bound. Labels that are
    null, or that contradict each other for an id, are not used. Returns None if
    there is nothing to learn from.
    """
    label = F.col(label_column).cast("int")
    known = labels.where(label.isin(0, 1)).groupBy(F.col(id_column).cast("long").alias("id")).agg(F.min(label).alias("label"), F.max(label).alias("other"))
    chosen = known.where("label = other AND id IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(most_documents).select("id", "label")
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text).where(F.octet_length("text") <= 6 * most_words)
    rows = texts.join(F.broadcast(chosen), "id").dropDuplicates(["id"]).select("label", "text").mapInArrow(_bags, "label int, features binary").collect()
    if not rows:
        return None
    rows = sorted(rows, key=lambda r: (bytes(r.features), r.label))  # the same model whatever the order of the rows
    features = np.frombuffer(b"".join(bytes(r.features) for r in rows), np.float32).reshape(-1, N_FEATURES)
    passages = np.array([len(r.features) // (4 * N_FEATURES) for r in rows])
    return fit(features, passages, np.array([r.label for r in rows], np.float32))


def score_texts(docs: DataFrame, model: Model | None, kept: list[str], text_column: str = "text") -> DataFrame:
    """``row`` (a struct of the ``kept`` columns) and ``score`` for every row of ``docs``.

    The score is the chance, from 0 to 1, of label 1. Null texts count as empty
    and are scored like them; without a model every score is 0.5.
    """
    row = F.struct(*(F.col(c) for c in kept)).alias("row")
    rows = docs.select(row, F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    if model is None:
        return rows.select("row", F.lit(0.5).alias("score"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.byte_view(batch.column("text"))
            scores = [np.zeros(0)]
            for a, b in ta.chunks(offsets, ta.CHUNK_BYTES // 4):
                scores.append(model.score(*passage_features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pc.cast(pa.array(np.concatenate(scores)), pa.float64())], ["row", "score"])

    return rows.mapInArrow(scored, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of all ids, by their checksum, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
