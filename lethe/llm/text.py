"""Words and shingles as 64-bit hashes, shared by the text operators.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, with A-Z lower-cased: what ``bytes.lower().split()`` gives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Distinct words remembered per task; the table starts afresh beyond that.
REMEMBERED_WORDS = 200_000
# Documents and bytes of text whose hashes are in memory together; a longer text stands alone.
ROWS_AT_ONCE = 2048
TEXT_AT_ONCE = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of each word, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def portions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded length and size, none of them empty."""
    for batch in batches:
        size = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                size += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        share = np.stack([np.arange(batch.num_rows) // ROWS_AT_ONCE, np.cumsum(size) // TEXT_AT_ONCE])
        cuts = np.flatnonzero(np.append(True, (share[:, 1:] != share[:, :-1]).any(0))) if batch.num_rows else []
        for start, end in zip(cuts, [*cuts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def word_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    found = words(text)
    return np.fromiter(map(known.__getitem__, found), np.uint64, len(found))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, size: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    hashes = word_hashes(text, known)
    if not len(hashes):
        return hashes
    length = min(size, len(hashes))
    count = len(hashes) - length + 1
    total = np.full(count, length, np.uint64)
    for offset in range(length):
        total = total * _MIX + hashes[offset:offset + count]
    return np.unique(mixed(total))


# Bytes of a hash that travel with packed rows; the range that it is dealt to adds to them.
KEPT = 5


def dealt(hashes: np.ndarray, ranges: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Hashes and their columns packed by hash range: one row ``(part, hashes, *columns)`` each."""
    part = ((hashes >> np.uint64(8 * KEPT)) % np.uint64(ranges)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    part, low = part[order], hashes[order].view(np.uint8).reshape(-1, 8)[:, :KEPT]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=ranges))
    spans = list(zip(cuts[:-1], cuts[1:]))
    packed = {"hashes": low} | {name: values[order] for name, values in columns.items()}
    return pa.RecordBatch.from_arrays(
        [pa.array(part[cuts[:-1]], pa.int32()),
         *(pa.array([values[a:b].tobytes() for a, b in spans], pa.binary()) for values in packed.values())],
        ["part", *packed])


def gathered(table: pa.Table, **types: type) -> tuple[np.ndarray, ...]:
    """The hashes of one range, as far as they travelled, and their columns."""
    low = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint8).reshape(-1, KEPT)
    hashes = np.zeros((len(low), 8), np.uint8)
    hashes[:, :KEPT] = low
    hashes = hashes.view(np.int64).ravel() + (table["part"][0].as_py() << 8 * KEPT)
    return hashes, *(np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in types.items())
