"""SentencePiece encoding and decoding with a given vocabulary, in numpy.

Words of equal length advance together through a Viterbi search: at every
position, hashes of the substrings that end there probe the sorted keys of the
pieces, and a maximum over their lengths stores a backpointer. The vocabularies in
question were built by merging pairs, and merging does not maximise a sum of piece
scores. What it does obey is that two pieces may stand side by side only if merging
their joined text leaves them apart. So the search gives a step the score of
minus infinity unless the pair may stand, and the one path left is the
segmentation that merging gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import text_arrays as ta

SPACE = "▁"
NONE = -1
#: Bits of a hash that number the slots of lookup tables.
BITS = 20
#: Words a worker remembers, from one task to the next, before it drops those it met only once.
MOST_WORDS = 400_000
#: Bytes of text encoded together, and ids decoded together.
CHUNK_BYTES, CHUNK_IDS = 2_000_000, 500_000
#: Characters from which a word is cut where no piece can cross.
LONG_WORD = 24


@dataclass
class Vocabulary:
    """Pieces as sorted hash keys, and how each is merged from two others."""

    texts: list[bytes]  # what each id decodes to
    bytes_from: int  # the id of byte 0
    keys: np.ndarray
    ids: np.ndarray
    rank: np.ndarray  # the order of merging; single characters come before all
    left: np.ndarray
    right: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    longest: int
    dummy_prefix: bool
    whole_words: bool  # no piece has a space after another character
    touching: np.ndarray  # pairs of characters that stand side by side in some piece, sorted
    bits: np.ndarray = field(init=False)
    answers: np.ndarray = field(init=False)
    shared: Encoder | None = None

    def __post_init__(self) -> None:
        self.bits = np.zeros(1 << BITS, dtype=bool)
        self.bits[(self.keys >> np.uint64(64 - BITS)).astype(np.int64)] = True
        self.answers = np.full(1 << BITS, -2)

    def encoder(self) -> Encoder:
        """The encoder of this process; it lasts as long as the vocabulary."""
        if self.shared is None:
            self.shared = Encoder(self)
        return self.shared

    def find(self, hashes: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Ids of the pieces with these hashes, or NONE."""
        wanted = _keys(hashes, lengths)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ids[at], NONE)

    def joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.find(self.hashes[a] + self.hashes[b] * ta.FIRST.up[self.lengths[a]], self.lengths[a] + self.lengths[b])

    def may_stand(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of ``a`` and ``b`` leaves them apart.

        Undoes their merges from the last to the first. What touches across the
        border at any time must not have merged before the next step on either
        side; of equal merges the left one comes first.
        """
        x, y = a.copy(), b.copy()
        limit = np.full(len(a), 1 << 40)
        valid, open_ = np.ones(len(a), dtype=bool), np.arange(len(a))
        while len(open_):
            p, q = x[open_], y[open_]
            both = self.joined(p, q)
            crossed = (both != NONE) & (2 * self.rank[both] < limit[open_])
            valid[open_[crossed]] = False
            rest = ~crossed & ((self.rank[p] >= 0) | (self.rank[q] >= 0))
            open_, p, q = open_[rest], p[rest], q[rest]
            first = self.rank[p] > self.rank[q]
            limit[open_] = np.where(first, 2 * self.rank[p], 2 * self.rank[q] + 1)
            x[open_] = np.where(first, self.right[p], p)
            y[open_] = np.where(first, q, self.left[q])
        return valid

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of words that have the same length, one word after the other, and how many each has."""
        n, size = len(words), len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(n, size)
        values = ta.mix(codes.astype(np.uint64) + np.uint64(1))
        prefix = np.zeros((n, size + 1), np.uint64)
        ta.FIRST.prefix(np.zeros(size + 1, np.uint64))
        np.cumsum(values * ta.FIRST.up[:size], axis=1, out=prefix[:, 1:])
        last = np.full((n, size + 1), NONE)  # the piece that ends at each position
        back = np.zeros((n, size + 1), np.int64)  # its length; 0 where no path passes
        back[:, 0] = 1
        for end in range(1, size + 1):
            begin = np.arange(max(0, end - self.longest), end)
            spans = (prefix[:, end, None] - prefix[:, begin]) * ta.FIRST.down[begin]
            row, column = np.nonzero(self.likely(spans, end - begin) & (back[:, begin] > 0))
            start = begin[column]
            piece = self.find(spans[row, column], end - start)
            before = last[row, start]
            apart = (piece != NONE) & (before == NONE)
            asked = np.flatnonzero((piece != NONE) & (before != NONE))
            apart[asked] = self._apart(before[asked], piece[asked])
            score = np.where(apart, end - start, 0)
            best = np.zeros(n, np.int64)
            np.maximum.at(best, row, score)
            chosen = apart & (score == best[row])
            last[row[chosen], end], back[:, end] = piece[chosen], best
            # a character without a piece stands alone
            unknown = (best == 0) & (back[:, end - 1] > 0)
            unknown[unknown] = self.find(values[unknown, end - 1], 1) == NONE
            back[unknown, end] = 1
        return self._trace(words, last, back)

    def _trace(self, words: list[str], last: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the backpointers of all words at once."""
        n = len(words)
        end, row, found = np.full(n, back.shape[1] - 1), np.arange(n), []
        while len(row):
            piece = last[row, end[row]]
            found.append((row, -end[row], piece))
            end[row] -= np.maximum(back[row, end[row]], 1)
            row = row[end[row] > 0]
        rows, place, pieces = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((-place, rows))
        rows, ends, pieces = rows[order], -place[order], pieces[order]
        odd = np.flatnonzero(pieces == NONE)
        if len(odd):
            spelt = [words[r][e - 1].encode() for r, e in zip(rows[odd].tolist(), ends[odd].tolist(), strict=True)]
            times = np.ones(len(pieces), np.int64)
            times[odd] = [len(x) for x in spelt]
            pieces, rows = np.repeat(pieces, times), np.repeat(rows, times)
            pieces[pieces == NONE] = self.bytes_from + np.frombuffer(b"".join(spelt), np.uint8)
        return pieces.astype(np.int32), np.bincount(rows, minlength=n)

    def likely(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """False for most substrings that are no piece; a table of bits spares the search for them."""
        return self.bits[(_keys(hashes, lengths) >> np.uint64(64 - BITS)).astype(np.int64)]

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``may_stand``, looked up in a table of answers where it holds the pair."""
        pair = a * len(self.texts) + b
        slot = (ta.mix(pair.astype(np.uint64)) >> np.uint64(64 - BITS)).astype(np.int64)
        new = np.flatnonzero(self.answers[slot] >> 1 != pair)
        out = (self.answers[slot] & 1).astype(bool)
        if len(new):
            pairs, first, at = np.unique(pair[new], return_index=True, return_inverse=True)
            found = self.may_stand(pairs // len(self.texts), pairs % len(self.texts))
            self.answers[slot[new[first]]] = pairs * 2 + found
            out[new] = found[at]
        return out


def _keys(hashes: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    return ta.mix(hashes ^ (np.asarray(lengths).astype(np.uint64) << np.uint64(56)))


def _pairs(text: str) -> np.ndarray:
    """Each character and the next one, as one number."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return (codes[:-1] << np.uint64(32)) | codes[1:]


def _last_merge(text: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two parts last merged into ``text``, if merging its characters gives it."""
    parts = list(text)
    while len(parts) > 2:
        best = min((rank.get(parts[k] + parts[k + 1], 1 << 40), k) for k in range(len(parts) - 1))
        if best[0] == 1 << 40:
            return None
        parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model that was built by merging and falls back to bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
    plain = [i for i in range(size) if not special[i] and not model.is_byte(i)]
    names = {i: model.id_to_piece(i) for i in plain}
    order = sorted(plain, key=lambda i: (-model.get_score(i), i))
    rank_of = {names[i]: k for k, i in enumerate(order)}
    id_of = {names[i]: i for i in plain}
    rank, left, right = (np.full(size, NONE) for _ in range(3))
    hashes, lengths, usable = np.zeros(size, np.uint64), np.ones(size, np.int64), []
    ta.FIRST.prefix(np.zeros(1, np.uint64))
    for i in plain:
        text = names[i]
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        hashes[i] = (ta.mix(codes + np.uint64(1)) * ta.FIRST.up[: len(codes)]).sum(dtype=np.uint64)
        lengths[i] = len(text)
        parts = _last_merge(text, rank_of) if len(text) > 1 else None
        if parts and parts[0] in id_of and parts[1] in id_of:
            rank[i], left[i], right[i] = rank_of[text], id_of[parts[0]], id_of[parts[1]]
        if parts or len(text) == 1:
            usable.append(i)
    usable = np.array(usable)
    keys = _keys(hashes[usable], lengths[usable])
    by_key = np.argsort(keys)
    first_byte = model.piece_to_id("<0x00>")
    texts = [b"" if special[i] else names[i].replace(SPACE, " ").encode() if i in names else bytes([i - first_byte]) for i in range(size)]
    inner = [_pairs(names[i]) for i in usable.tolist() if len(names[i]) > 1]
    return Vocabulary(
        touching=np.unique(np.concatenate([np.zeros(1, np.uint64), *inner])),
        texts=texts,
        bytes_from=first_byte,
        keys=keys[by_key],
        ids=usable[by_key],
        rank=rank,
        left=left,
        right=right,
        hashes=hashes,
        lengths=lengths,
        longest=int(lengths[usable].max()),
        dummy_prefix=model.id_to_piece(model.encode("a")[0]).startswith(SPACE),
        whole_words=not any(re.search(f"[^{SPACE}]{SPACE}", t) for t in names.values()),
    )


class Encoder:
    """Encodes texts, remembering the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.word = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if vocabulary.whole_words else r"(?s:.+)")
        self.index: dict[str, int] = {}  # numbers words in the order they were learned
        self.pieces = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.again = np.zeros(0, dtype=bool)  # words that came back after they were learned

    def forget_rare(self) -> None:
        """Keep only the words that came back since the last time."""
        self.pieces, self.starts = self.pieces_of(np.flatnonzero(self.again))
        self.index = {w: k for k, w in enumerate(compress(self.index, self.again.tolist()))}
        self.again = np.zeros(len(self.index), dtype=bool)

    def pieces_of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words with these numbers, and the offsets of the words in them."""
        size = self.starts[at + 1] - self.starts[at]
        ends = np.concatenate(([0], np.cumsum(size)))
        return self.pieces[np.repeat(self.starts[at] - ends[:-1], size) + np.arange(ends[-1])], ends

    def learn(self, words: set[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for w in words:
            by_length.setdefault(len(w), []).append(w)
        pieces, counts = [self.pieces], []
        for size, group in sorted(by_length.items()):
            step = max(1, 1_000_000 // size**2)
            for k in range(0, len(group), step):
                part = group[k : k + step]
                ids, count = self.vocabulary.encode_words(part)
                self.index.update(zip(part, range(len(self.index), len(self.index) + len(part)), strict=True))
                pieces.append(ids)
                counts.append(count)
        self.pieces = np.concatenate(pieces)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(counts))])
        self.again = np.concatenate([self.again, np.zeros(len(words), dtype=bool)])

    def cut(self, word: str) -> list[str]:
        """A long word in parts that are encoded like the whole.

        Text without spaces is one such word. Characters that are side by side in no
        piece are never merged, nor is anything across them.
        """
        pairs = _pairs(word)
        touching = self.vocabulary.touching
        apart = touching[np.minimum(np.searchsorted(touching, pairs), len(touching) - 1)] != pairs
        ends = [*(np.flatnonzero(apart) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the offsets of the texts in them."""
        if len(self.index) > MOST_WORDS:
            self.forget_rare()
        prefix = SPACE if self.vocabulary.dummy_prefix else ""
        words, counts = [], [0]
        for t in texts:
            found = self.word.findall(prefix + t.replace(" ", SPACE)) if t else []
            if max(map(len, found), default=0) >= LONG_WORD:
                found = [part for w in found for part in (self.cut(w) if len(w) >= LONG_WORD else (w,))]
            words += found
            counts.append(len(words))
        known = len(self.index)
        if new := set(words).difference(self.index):
            self.learn(new)
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        self.again[at[at < known]] = True
        ids, ends = self.pieces_of(at)
        return ids, ends[counts]


def decode(ids: np.ndarray, texts: list[bytes], dummy_prefix: bool) -> str:
    text = b"".join([texts[i] for i in ids.tolist()]).decode(errors="replace")
    return text[1:] if dummy_prefix and text.startswith(" ") else text


def encode_texts(docs: DataFrame, model_file: str, kept: list[str], text_column: str = "text") -> DataFrame:
    """``row`` (a struct of the ``kept`` columns) and ``tokens`` (the ids) for every row of ``docs``.

    Ids are those the SentencePiece library gives. Characters without a piece
    become one id per byte. Null and empty texts have no ids. The file is read
    where the job is started and its pieces, which do not grow with the data,
    travel with the tasks.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.value.encoder()
        for batch in batches:
            _, offsets = ta.byte_view(batch.column("text"))
            for a, b in ta.chunks(offsets, CHUNK_BYTES):
                ids, ends = encoder.encode(batch.column("text").slice(a, b - a).to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(a, b - a), lists], ["row", "tokens"])

    rows = docs.select(F.struct(*(F.col(c) for c in kept)).alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(encoded, f"row {rows.schema['row'].dataType.simpleString()}, tokens array<int>")


def decode_tokens(rows: DataFrame, model_file: str, kept: list[str], token_column: str = "tokens") -> DataFrame:
    """``row`` (a struct of the ``kept`` columns) and ``text`` for every row; null ids give an empty text.

    The text is the one that was encoded, but for the character that stands for a
    space in the pieces: it comes back as a space.
    """
    vocabulary = load_vocabulary(model_file)
    shared = rows.sparkSession.sparkContext.broadcast((vocabulary.texts, vocabulary.dummy_prefix))
    inside = token_column in kept  # ids that are kept travel once

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            tokens = row.field(token_column) if inside else batch.column("tokens")
            ends = np.concatenate(([0], np.cumsum(np.asarray(tokens.value_lengths().fill_null(0)), dtype=np.int64)))
            ids = np.asarray(tokens.flatten())
            for a, b in ta.chunks(ends, CHUNK_IDS):
                texts = [decode(ids[x:y], *shared.value) for x, y in zip(ends[a:b], ends[a + 1 : b + 1], strict=True)]
                yield pa.RecordBatch.from_arrays([row.slice(a, b - a), pa.array(texts, pa.string())], ["row", "text"])

    given = rows.select(F.struct(*(F.col(c) for c in kept)).alias("row"), *([] if inside else [F.col(token_column).alias("tokens")]))
    return given.mapInArrow(decoded, f"row {given.schema['row'].dataType.simpleString()}, text string")
