"""Word-aligned packing of token ids (Simple-8b).

A 64-bit word holds a selector in its top four bits and ids in the other 60: many narrow ones or
few wide ones. The last selector is the escape for an id too wide for any shared word. Ids are
packed in blocks of 128. The offset of each block's first word comes before the words, so any block
can be found, and blocks are packed and unpacked together, by numpy operations over all of them.

Layout, little-endian: count of ids (u64), words before each block and in all (u32 each), words.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
_ROOM = 64  # the last word of a block may reach beyond it
# Ids in a word and bits for each.
LAYOUTS = [(1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3),
           (30, 2), (60, 1)]


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """The larger of each value and the one ``by`` places on."""
    out = values.copy()
    np.maximum(values[:-by], values[by:], out=out[:-by])
    return out


def _choices(blocks: np.ndarray) -> np.ndarray:
    """For each id, the layout with most ids if a word started there.

    ``blocks`` has room after each block, whose zeros fit into any word.
    """
    # Layouts get narrower, so the number of those too narrow for an id, from the end, tells which fit.
    narrow = np.zeros(blocks.shape, dtype=np.uint8)
    for _, bits in LAYOUTS[1:]:
        narrow += blocks >= np.uint64(1 << bits)
    worst = {1: narrow.reshape(-1)}  # by count: over so many ids from here on
    for count in (1, 2, 4, 8, 16):
        worst[2 * count] = _ahead(worst[count], count)
    best = np.zeros(narrow.size, dtype=np.int8)
    for layout, (count, _) in enumerate(LAYOUTS[1:], start=1):
        half = 1 << (count - 1).bit_length() - 1
        best[_ahead(worst[half], count - half) <= len(LAYOUTS) - 1 - layout] = layout
    return best.reshape(blocks.shape)


def pack(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids."""
    n = -(-len(ids) // BLOCK)
    full = np.zeros(n * BLOCK, dtype=np.uint64)
    full[:len(ids)] = ids
    padded = np.zeros((n, BLOCK + _ROOM), dtype=np.uint64)
    padded[:, :BLOCK] = full.reshape(n, BLOCK)
    best, counts = _choices(padded), np.array([c for c, _ in LAYOUTS])
    row, at, starts, layouts, rows = np.arange(n), np.zeros(n, dtype=np.int64), [], [], []
    while len(row):
        layout = best[row, at]
        rows.append(row)
        starts.append(at)
        layouts.append(layout)
        at = at + counts[layout]
        row, at = row[at < BLOCK], at[at < BLOCK]
    none = [np.zeros(0, dtype=np.int64)]
    rows, starts, layouts = (np.concatenate(x or none) for x in (rows, starts, layouts))
    order = np.argsort(rows, kind="stable")
    rows, starts, layouts = rows[order], starts[order], layouts[order]
    first, padded = rows * (BLOCK + _ROOM) + starts, padded.reshape(-1)
    words = layouts.astype(np.uint64) << np.uint64(60)
    for layout, (count, bits) in enumerate(LAYOUTS):
        here = np.flatnonzero(layouts == layout)
        for k in range(count if len(here) else 0):
            words[here] |= padded[first[here] + k] << np.uint64(k * bits)
    offsets = np.searchsorted(rows, np.arange(n + 1)).astype("<u4")
    return np.uint64(len(ids)).tobytes() + offsets.tobytes() + words.astype("<u8").tobytes()


def unpack(packed: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids numbered ``start`` to ``stop``; only their blocks are decoded."""
    total = int(np.frombuffer(packed, "<u8", 1)[0])
    blocks = -(-total // BLOCK)
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, dtype=np.uint32)
    first, last = start // BLOCK, -(-stop // BLOCK)
    offsets = np.frombuffer(packed, "<u4", blocks + 1, 8)[first:last + 1].astype(np.int64)
    words = np.frombuffer(packed, "<u8", int(offsets[-1] - offsets[0]), 8 + 4 * (blocks + 1) + 8 * int(offsets[0]))
    layouts = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in LAYOUTS])[layouts]
    block = np.repeat(np.arange(last - first), np.diff(offsets))
    before = np.cumsum(counts) - counts
    at = before - before[offsets[:-1] - offsets[0]][block]
    out = np.zeros((last - first, BLOCK + _ROOM), dtype=np.uint32)
    for layout, (count, bits) in enumerate(LAYOUTS):
        here = np.flatnonzero(layouts == layout)
        for k in range(count if len(here) else 0):
            out[block[here], at[here] + k] = (words[here] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return np.ascontiguousarray(out[:, :BLOCK]).reshape(-1)[start - first * BLOCK:stop - first * BLOCK]
