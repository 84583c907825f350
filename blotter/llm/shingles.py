"""Word shingle sets of texts, and their PartEnum signatures.

Two sets are linked when they share 80 % of their union.  Then at most a ninth
of their summed sizes lies in only one of them, so if the domain of shingles is
cut into more partitions than that, both sets agree in all of some partition.
A signature is the content of one partition.  Every set gives as many
signatures as it can differ in partitions, plus one, largest contents first,
so two linked sets always have one in common.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import xxhash

from blotter.llm.text import word_list

#: Words of a shingle, and least similarity of linked sets in percent.
SHINGLE, PERCENT = 5, 80
#: Bits of a sketch.
SKETCH = 512
_MUL, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class _Hashes(dict):
    """Hash of each word seen, emptied when it grows beyond 300,000 words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _HALF)) * _MIX
    return (x ^ (x >> _HALF)) * _MUL


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, an empty one has none."""
    words = word_list(text)
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashed = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = total * _MUL + hashed[i : len(hashed) - width + 1 + i]
    return np.unique(mix(total))


def linked(shared: int, size: int, other: int) -> bool:
    return 100 * shared >= PERCENT * (size + other - shared)


def most_apart(size: int) -> int:
    """Most shingles that lie in only one of two linked sets, one of which has ``size``."""
    return (size + size * 100 // PERCENT) * (100 - PERCENT) // (100 + PERCENT)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key of the whole set."""
    sized = np.append(mix(shingles + _MIX), np.uint64(len(shingles)))
    return int(mix(np.add.reduce(sized, keepdims=True)).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH`` places, whether an odd number of shingles falls there.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    odd = np.bincount((shingles % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signed 64-bit signatures of a set.

    Sizes are banded by powers of two, with one number of partitions each.  A
    set that can be linked with sets of the next band takes part there too.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, dtype=np.int64)
    largest = size * 100 // PERCENT
    found = []
    for band in range(size.bit_length(), largest.bit_length() + 1):
        partitions = 3 * 2**band // 8 + 2
        place = ((shingles >> _HALF) * np.uint64(partitions)) >> _HALF
        # Shingles are sorted, and so are their places.
        starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        sums = np.add.reduceat(mix(shingles), starts)
        counts = np.diff(np.append(starts, size)).astype(np.uint64)
        content = mix(sums + mix(place[starts] + np.uint64(band << 32)))
        rank = (np.minimum(counts, np.uint64(255)) << np.uint64(56)) | (content >> np.uint64(8))
        wanted = most_apart(size) + 1
        if wanted < len(content):
            content = content[np.argpartition(rank, len(rank) - wanted)[-wanted:]]
        elif wanted > len(content):
            empty = np.setdiff1d(np.arange(partitions, dtype=np.uint64), place[starts])
            content = np.append(content, mix(mix(empty + np.uint64(band << 32)))[: wanted - len(content)])
        found.append(content)
    return np.concatenate(found).view(np.int64)


def beyond(shingles: np.ndarray, hub: np.ndarray, shared: int, hub_key: int) -> np.ndarray:
    """Signatures under which two linked sets meet again that are not both linked with ``hub``.

    Such sets differ from ``hub`` in some shingle that both have besides it or
    that both lack.  A linked set shares 80 % of the size of this one, so all
    but ``shared`` of that lies outside ``hub``, and the first shingles there
    suffice.  Where nothing need lie outside, the first ones that this set
    lacks are signed as well: as many as two linked sets can still differ in.
    """
    outside = np.setdiff1d(shingles, hub, assume_unique=True)
    least = ceil(PERCENT * len(shingles) / 100) - shared
    signed = outside[: max(0, len(outside) - max(1, least) + 1)]
    if least < 1:
        lacking = np.setdiff1d(hub, shingles, assume_unique=True)
        signed = np.append(signed, lacking[: max(0, most_apart(len(shingles)) - len(outside) + 1)])
    return mix(signed + np.array([hub_key]).view(np.uint64)).view(np.int64)
