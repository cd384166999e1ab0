"""A run-length compressed Burrows-Wheeler transform that tells how far each position of its texts matches another one.

The transform orders all suffixes and notes the byte before each. Where that byte does not
change from one suffix to the next, both matches are one longer a step to the left in the
text. So the length of a match need only be known at the ends of runs of equal bytes; from
these samples it is streamed through the texts.
"""

from __future__ import annotations

import numpy as np

#: A sort key holds two ranks and a position of this many bits each.
POSITION_BITS = 21
MOST_POSITIONS = (1 << POSITION_BITS) - 1


def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions in the low bits of ``keys`` by rising key, and the rank of each position, from 1."""
    keys.sort()
    order = (keys & MOST_POSITIONS).astype(np.int32)
    keys >>= POSITION_BITS
    rank = np.empty(len(keys), np.int32)
    rank[order] = np.cumsum(np.concatenate([[True], keys[1:] != keys[:-1]]), dtype=np.int32)
    return order, rank


def suffix_order(codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """All positions by their suffix up to the end of the text, and ranks by its first 1, 2, 4... codes.

    ``left`` counts the codes before the end. Equal suffixes stand in the order of their texts.
    """
    positions = np.arange(len(codes))
    width, rank, levels = 1, codes.astype(np.int32), []
    order = positions
    longest = int(left.max())
    while True:
        levels.append((width, rank))
        if width >= longest:
            return order, levels
        after = np.zeros(len(codes), np.int64)
        inside = left > width
        after[inside] = rank[positions[inside] + width]
        order, rank = ranked((rank.astype(np.int64) << POSITION_BITS | after) << POSITION_BITS | positions)
        width *= 2


def common_lengths(a: np.ndarray, b: np.ndarray, left: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """How many codes the suffixes at ``a`` and ``b`` share."""
    shared, most = np.zeros(len(a), np.int64), np.minimum(left[a], left[b])
    for width, rank in reversed(levels):
        fits = np.flatnonzero(shared + width <= most)
        equal = fits[rank[a[fits] + shared[fits]] == rank[b[fits] + shared[fits]]]
        shared[equal] += width
    return shared


def match_ends(texts: np.ndarray, sizes: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the joined ``texts`` how long a string from there also starts elsewhere, and the bytes left in its text.

    ``sizes`` has the length of each text. A text that is ``repeated`` stands for several
    equal ones, so it matches to its end. Texts and their ends must not exceed ``MOST_POSITIONS``.
    """
    # One code 0 ends each text.
    ends = np.cumsum(sizes + 1) - 1
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(texts)) + text_of
    codes = np.zeros(len(texts) + len(sizes), np.int32)
    codes[places] = texts.astype(np.int32) + 1
    left = np.repeat(ends, sizes + 1) - np.arange(len(codes))
    order, levels = suffix_order(codes, left)
    before = codes[order - 1]
    # Ends of texts are all different bytes, so each is a run of its own.
    heads = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
    upper, lower = order[heads - 1], order[heads]
    shared = common_lengths(upper, lower, left, levels)
    reach = np.zeros(len(codes), np.int64)
    np.maximum.at(reach, upper, upper + shared)
    np.maximum.at(reach, lower, lower + shared)
    first = ends - sizes
    reach[first] = np.where(repeated, ends, reach[first])
    return (np.maximum.accumulate(reach) - np.arange(len(codes)))[places], left[places]
