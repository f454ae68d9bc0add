"""Suffix arrays of byte shards in numpy, and what repeats within a shard.

A shard is the bytes of many pieces laid end to end. Matches never run from one
piece into the next: only windows that end inside their piece count.
"""

from __future__ import annotations

import numpy as np

#: Two ranks and a place share a 64-bit sort key, so a shard has fewer positions than this.
SHARD_LIMIT = (1 << 21) - 2
FIRST_REACH = 4


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The suffixes of ``data`` in order; for under SHARD_LIMIT bytes.

    Larsson-Sadakane refinement: suffixes alike in their first ``reach`` bytes
    form a group, ranked by the place where it begins. Groups are sorted by the
    ranks of what follows, which multiplies ``reach``; groups of one are left
    alone. Each key carries its position, so that plain sorting serves, and
    small shards have room for more than one following rank in a key.
    """
    n = len(data)
    width = max(int(n + 1).bit_length(), 1)
    bits, low = np.uint64(width), np.uint64((1 << width) - 1)
    ahead = min(64 // width - 1, 6) - 1 or 1
    padded = np.concatenate((data.astype(np.uint64) + np.uint64(1), np.zeros(FIRST_REACH, np.uint64)))
    keys = np.zeros(n, np.uint64)
    for k in range(FIRST_REACH):
        keys = keys * np.uint64(257) + padded[k : k + n]
    keys = (keys << bits) | np.arange(n, dtype=np.uint64)
    keys.sort()
    order = (keys & low).astype(np.int64)
    rank = np.zeros(n + 1, np.uint64)  # one more: past the end, before everything else
    places, members, reach = np.arange(n), order, FIRST_REACH
    while len(places):
        keys >>= bits
        new = np.ones(len(places) + 1, dtype=bool)
        np.not_equal(keys[1:], keys[:-1], out=new[1:-1])
        heads = np.flatnonzero(new)
        rank[members] = np.repeat(places[heads[:-1]] + 1, np.diff(heads))
        rest = np.flatnonzero(~(new[:-1] & new[1:]))
        places, members = places[rest], members[rest]
        keys = rank[members]
        for step in range(1, ahead + 1):
            keys = (keys << bits) | rank[np.minimum(members + step * reach, n)]
        keys = (keys << bits) | members.astype(np.uint64)
        keys.sort()
        members = (keys & low).astype(np.int64)
        order[places] = members
        reach *= ahead + 1
    return order


def common_prefixes(data: np.ndarray, before: np.ndarray, pieces: np.ndarray, limit: int) -> np.ndarray:
    """Bytes, up to ``limit``, that each suffix shares with the one ``before`` it in order.

    Kasai's scan: from one position to the next the common prefix shrinks by
    one at most. All pieces are scanned side by side, one step of each at a
    time. ``pieces`` holds the first position of each piece and the length of
    the data; ``before`` is -1 for the first suffix.
    """
    padded = np.concatenate((data.astype(np.int16), np.full(limit + 1, -1, np.int16)))
    shared = np.zeros(len(data), np.int64)
    at, last = pieces[:-1], pieces[1:]
    at, last = at[at < last], last[at < last]
    match = np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        more = padded[at + match] == padded[other + match]
        more &= (match < limit) & (other >= 0) & (at + match < len(data))
        shared[at] = match  # overwritten until the match ends
        at = at + ~more
        match = np.where(more, match + 1, np.maximum(match - 1, 0))
        going = at < last
        if not going.all():
            at, last, match = at[going], last[going], match[going]
    return shared


def repeated_starts(data: np.ndarray, pieces: np.ndarray, shards: np.ndarray, width: int) -> np.ndarray:
    """Positions of which the next ``width`` bytes also start elsewhere in their shard.

    ``pieces`` and ``shards`` hold the first positions of pieces and of shards,
    and the length of the data.
    """
    n = len(data)
    order = np.concatenate([suffix_array(data[a:b]) + a for a, b in zip(shards[:-1], shards[1:], strict=True)] or [np.zeros(0, np.int64)])
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[np.minimum(shards[:-1], n - 1)]] = -1
    shared = common_prefixes(data, before, pieces, width)
    group = np.empty(n, np.int64)
    group[order] = np.cumsum(shared[order] < width)
    whole = np.arange(n) + width <= np.repeat(pieces[1:], np.diff(pieces))
    return whole & (np.bincount(group[whole], minlength=n + 1)[group] > 1)
