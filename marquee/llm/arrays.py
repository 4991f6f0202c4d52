"""Words, hashes and shingles of whole batches of texts as numpy arrays.

Texts arrive in tasks as Arrow batches.  The functions here work on the UTF-8
bytes of many texts at once, in slices of about a megabyte, so that memory stays
bounded by one slice (or by one text, where a text is longer).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000

_BYTES = np.arange(256)
#: Bytes that part words: white space only, or (``LETTERS``) all but ASCII digits, letters and non-ASCII characters.
SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
NOT_LETTER = (_BYTES < 0x80) & ~np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    key = int(base)
    if key not in _powers or len(_powers[key]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[key] = np.multiply.accumulate(steps)
    return _powers[key][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts: byte positions, hashes, and where each text's words begin."""

    data: np.ndarray  # bytes of all texts
    texts: np.ndarray  # byte offset of each text, and the end of the last
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and the offset of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words(texts: pa.Array, breaks: np.ndarray = SPACE, lower: bool = False) -> Words:
    """Words of every text: longest runs of bytes outside ``breaks``, after lower-casing A-Z if asked."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~breaks[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=total[1:])
    hashes = mix((total[end] - total[start]) * powers(_INVERSE, len(data) + 1)[start])
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), hashes)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    n = len(hashes) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k : k + n]
    return mix(total)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in ``column`` take about ``SLICE_BYTES`` in each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        number = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``key`` and ``id``, those whose key several ids have, once each.

    Adds the key's ``first`` id and the id ``before``; a key's first row gets its own id as both.
    Further columns pass along.  Works through keys with any number of rows and holds one batch at a time.
    """
    last: pa.RecordBatch | None = None  # the first row of the key at hand, until another id joins it
    key = first = latest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy(zero_copy_only=False)
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        new_key = np.concatenate([[keys[0] != key], keys[1:] != keys[:-1]])
        new_id = new_key | np.concatenate([[ids[0] != latest], ids[1:] != ids[:-1]])
        begins = np.flatnonzero(new_key)
        group = np.cumsum(new_key) - 1
        firsts = np.where(group >= 0, ids[begins[np.maximum(group, 0)]] if len(begins) else 0, first if first is not None else 0)
        joined = np.flatnonzero(new_id & ~new_key)
        heads = np.unique(group[joined])
        rows = np.sort(np.concatenate([joined, begins[heads[heads >= 0]]])).astype(np.int64)
        if last is not None and len(heads) and heads[0] == -1:
            yield last.append_column("first", last.column("id")).append_column("before", last.column("id"))
            last = None
        if len(rows):
            previous = np.concatenate([[ids[0] if latest is None else latest], ids[:-1]])
            before = np.where(new_key[rows], ids[rows], previous[rows])
            kept = batch.take(pa.array(rows))
            yield kept.append_column("first", pa.array(firsts[rows])).append_column("before", pa.array(before))
        if len(begins):
            first = ids[begins[-1]]
            last = None if len(heads) and heads[-1] == len(begins) - 1 else batch.slice(int(begins[-1]), 1)
        key, latest = keys[-1], ids[-1]


def shared_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``key`` and ``id``, every one whose key several ids have.

    Adds the key's ``first`` id with the ``place`` in its first row, and the id ``before``; rows of the first id get
    their own id as both.  Further columns pass along.  Holds one batch and the rows of a key's first id at a time.
    """
    held: list[pa.RecordBatch] = []  # rows of the first id of the key at hand, until another id joins it
    key = latest = None
    first = first_place = before = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids, places = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "id", "place"))
        new_key = np.concatenate([[keys[0] != key], keys[1:] != keys[:-1]])
        new_id = new_key | np.concatenate([[ids[0] != latest], ids[1:] != ids[:-1]])
        row = np.arange(len(keys))
        # Where the key and the id of each row begin; -1 if in an earlier batch.
        key_at = np.maximum.accumulate(np.where(new_key, row, -1))
        id_at = np.maximum.accumulate(np.where(new_id, row, -1))
        firsts = np.where(key_at >= 0, ids[key_at], first)
        first_places = np.where(key_at >= 0, places[key_at], first_place)
        previous = np.concatenate([[ids[0] if latest is None else latest], ids[:-1]])
        befores = np.where(ids == firsts, ids, np.where(id_at >= 0, previous[id_at], before))
        group = np.cumsum(new_key)
        joined = np.zeros(group[-1] + 1, bool)
        joined[group[ids != firsts]] = True
        if joined[0]:
            yield from held
        if joined[0] or group[-1]:
            held = []
        for name, column in (("first", firsts), ("first_place", first_places), ("before", befores)):
            batch = batch.append_column(name, pa.array(column))
        yield batch.filter(pa.array(joined[group]))
        if not joined[-1]:
            held.append(batch.filter(pa.array(group == group[-1])))
        key, latest = keys[-1], ids[-1]
        first, first_place, before = firsts[-1], first_places[-1], befores[-1]
