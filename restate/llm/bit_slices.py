"""Hamming distances of many 64-bit fingerprints at once, on vertically stored bits.

Bit ``b`` of 64 consecutive fingerprints fills one machine word of plane ``b``. One exclusive-or
of two planes then gives the difference of 64 pairs in that bit, and a few words hold the
running distances of all 64 pairs as a vertical binary counter.
"""

from __future__ import annotations

import numpy as np

BITS = 64


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Planes ``[64, ceil(n / 64)]`` of ``n`` fingerprints; missing fingerprints are zero."""
    words = -(-len(values) // BITS)
    padded = np.zeros(words * BITS, "<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` bits of each row of words, as booleans."""
    bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8), axis=-1, bitorder="little")
    return bits[..., :n].astype(bool)


def within(differences, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Which wanted pairs differ in at most ``radius`` bits.

    ``differences(plane, alive)`` returns the difference words of one bit plane at the word
    positions ``alive``. Two planes at a time go through a carry-save adder into a vertical
    counter that starts so high that it overflows with difference ``radius + 1``. Words in which
    every pair has overflowed are abandoned.
    """
    shape, wanted = wanted.shape, wanted.reshape(-1)
    alive = np.flatnonzero(wanted)
    close = np.zeros(len(wanted), "<u8")
    left = wanted[alive]
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    full = ~np.uint64(0)
    counter = [np.full(len(alive), full if start >> k & 1 else 0, "<u8") for k in range(width)]
    for plane in range(0, BITS, 2):
        one, two = differences(plane, alive), differences(plane + 1, alive)
        if width:
            half = one ^ two
            carry = (one & two) | (half & counter[0])
            counter[0] = counter[0] ^ half
            for k in range(1, width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
        else:
            carry = one | two
        left = left & ~carry
        if plane % 8 == 6:
            keep = left != 0
            if not keep.all():
                alive, left = alive[keep], left[keep]
                counter = [c[keep] for c in counter]
            if not len(alive):
                break
    close[alive] = left
    return close.reshape(shape)


def neighbours_in_runs(values: np.ndarray, runs: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all close pairs inside runs of equal ``runs`` values, for short runs.

    All rows are compared with the row ``shift`` places on, for each shift up to the longest run.
    """
    n, planes = len(values), bit_planes(values)
    left, right = [], []
    shift = 1
    while shift < n and (same := runs[shift:] == runs[:-shift]).any():
        mask = np.zeros(planes.shape[1] * BITS, np.uint8)
        mask[:n - shift] = same
        wanted = np.packbits(mask, bitorder="little").view("<u8")
        word, bit = divmod(shift, BITS)
        moved = np.zeros((BITS, planes.shape[1] + 1), "<u8")
        moved[:, :planes.shape[1] - word] = planes[:, word:]
        shifted = moved[:, :-1] if not bit else (
            (moved[:, :-1] >> np.uint64(bit)) | (moved[:, 1:] << np.uint64(BITS - bit)))
        found = within(lambda p, at: planes[p][at] ^ shifted[p][at], wanted, radius)
        at = np.flatnonzero(unpack(found, n))
        left.append(at)
        right.append(at + shift)
        shift += 1
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def clusters(values: np.ndarray, radius: int, block: int = 64) -> np.ndarray:
    """For each fingerprint, the first position that it reaches over close pairs.

    Blocks of fingerprints are compared with all that follow; close pairs only merge labels and
    are not kept, so memory stays in proportion to the number of fingerprints.
    """
    n, planes, labels = len(values), bit_planes(values), np.arange(len(values))
    for start in range(0, n, block):
        some = values[start:start + block]
        word = start // BITS
        rest = planes[:, word:]
        bits = np.where((some[:, None] >> np.arange(BITS, dtype="<u8")) & np.uint64(1), ~np.uint64(0), np.uint64(0))
        width = rest.shape[1]
        wanted = np.full((len(some), width), ~np.uint64(0), "<u8")
        found = within(lambda p, at: bits[at // width, p] ^ rest[p][at % width], wanted, radius)
        close = unpack(found, n - word * BITS)
        for row in np.flatnonzero(close.sum(axis=1) > 1):
            at = np.flatnonzero(close[row]) + word * BITS
            near = np.unique(labels[at])
            if len(near) > 1:
                labels[np.isin(labels, near)] = near[0]
    return labels


def merged_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the first position that it reaches over the given pairs."""
    labels = np.arange(n)
    while True:
        least = np.minimum(labels[left], labels[right])
        new = labels.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new
