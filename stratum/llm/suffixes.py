"""Suffix sorting of one shard by induction.

Suffixes that start a rising run after a falling one are sorted directly; every other suffix
starts with one known character before an already sorted suffix, so one pass up and one pass
down over the queue of characters puts all of them in order without comparing them.
"""

from __future__ import annotations

import numpy as np

#: Symbols below the 256 bytes: the end of the shard and the border between two strings.
END, BORDER, SHIFT = 0, 1, 2


def symbols_of(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The strings as one sequence of symbols with a border after each, and where each starts."""
    lengths = np.array([len(s) for s in strings])
    starts = np.r_[0, np.cumsum(lengths + 1)[:-1]]
    text = np.full(int(lengths.sum()) + len(strings) + 1, BORDER, dtype=np.uint16)
    inside = np.ones(len(text), dtype=bool)
    inside[starts + lengths] = inside[-1] = False
    text[inside] = np.frombuffer(b"".join(strings), dtype=np.uint8).astype(np.uint16) + SHIFT
    text[-1] = END
    return text, starts


def packed_words(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Four symbols from each position as one number that sorts like them."""
    padded = np.r_[text, np.zeros(4, dtype=text.dtype)]
    at = np.minimum(at, len(text))
    word = padded[at].astype(np.uint64)
    for k in range(1, 4):
        word = (word << np.uint64(16)) | padded[at + k]
    return word


def sort_seeds(text: np.ndarray, seeds: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` symbols, comparing only what is still tied."""
    order = seeds.copy()
    group, tied = np.zeros(len(order), dtype=np.int64), np.arange(len(order))
    for at in range(0, depth, 4):
        if not len(tied):
            break
        words = packed_words(text, order[tied] + at)
        rank = np.lexsort((words, group[tied]))
        order[tied], words, own = order[tied][rank], words[rank], group[tied][rank]
        new = np.r_[True, (own[1:] != own[:-1]) | (words[1:] != words[:-1])]
        group[tied] = tied[np.flatnonzero(new)][np.cumsum(new) - 1]
        alone = new & np.r_[new[1:], True]
        tied = tied[~alone]
    return order


class CharacterQueue:
    """A priority queue of suffixes by first character that keeps arrival order within one."""

    def __init__(self, characters: int):
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(characters)]

    def push(self, text: np.ndarray, suffixes: np.ndarray) -> None:
        if len(suffixes):
            first = text[suffixes]
            order = np.argsort(first, kind="stable")
            cuts = np.flatnonzero(np.diff(first[order])) + 1
            for part in np.split(suffixes[order], cuts):
                self.waiting[text[part[0]]].append(part)

    def pop(self, character: int) -> np.ndarray:
        parts, self.waiting[character] = self.waiting[character], []
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``text`` in the order of their first ``depth`` symbols at least."""
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int32)))
    nearest = np.minimum.accumulate(np.where(step != 0, np.arange(n - 1), n - 1)[::-1])[::-1]
    rising = np.r_[np.r_[step, -1][nearest] > 0, True]  # smaller than the next suffix
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    characters = int(text.max()) + 1
    seeded, up, down = CharacterQueue(characters), CharacterQueue(characters), CharacterQueue(characters)
    seeded.push(text, sort_seeds(text, seeds, depth))

    def before(suffixes: np.ndarray, kind: bool) -> np.ndarray:
        previous = suffixes[suffixes > 0] - 1
        return previous[rising[previous] == kind]

    falling: list[np.ndarray] = []
    for c in range(characters):
        parts = []
        while len(part := up.pop(c)):
            parts.append(part)
            up.push(text, before(part, False))
        falling.append(np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64))
        up.push(text, before(seeded.pop(c), False))
    down.push(text, np.array([n - 1]))
    order: list[np.ndarray] = []
    for c in reversed(range(characters)):
        parts = []
        while len(part := down.pop(c)):
            parts.append(part)
            down.push(text, before(part, True))
        order += [*parts, falling[c][::-1]]
        down.push(text, before(falling[c][::-1], True))
    return np.concatenate(order)[::-1]


def equal_windows(text: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A number for each start, the same for those followed by the same ``width`` symbols."""
    wanted = np.full(len(text), -1, dtype=np.int64)
    wanted[starts] = np.arange(len(starts))
    order = suffix_order(text, width)
    order = order[wanted[order] >= 0]
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for at in [*range(0, width - 4, 4), width - 4]:
        words = packed_words(text, order + at)
        new[1:] |= words[1:] != words[:-1]
    groups = np.empty(len(starts), dtype=np.int64)
    groups[wanted[order]] = np.cumsum(new) - 1
    return groups
