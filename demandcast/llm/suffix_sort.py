"""Suffix arrays by induced sorting in files, with the common prefix of neighbours.

The order of some suffixes gives the order of all others: whoever takes the
sorted suffixes from a queue one by one, and puts back each one's predecessor
if it is larger, takes those out in order, too; a second pass in the opposite
direction does the same for the smaller ones. The suffixes to begin with are
sorted by the same method, as the suffixes of a shorter text whose letters are
names of whole pieces, or in memory once that is short enough.

The queue is a file with a stretch for each first letter. Entries are taken and
put back in blocks that end before the first place that the block itself still
fills. An entry comes with the length of the prefix it shares with the one
before it, up to a limit; predecessors with the same letter share one more than
the least of all entries between their sources. From a certain size on, text, queue
and values are mapped files that vanish when closed, so a text can be much
larger than memory.
"""

from __future__ import annotations

import tempfile

import numpy as np

BLOCK = 1 << 16
#: Shorter texts of names are sorted in memory, longer ones by induction again.
IN_MEMORY = 1 << 22
#: Larger arrays lie in files.
ARRAY_BYTES = 1 << 26
EMPTY = -1


def stored(size: int, kind: type, fill: int = 0) -> np.ndarray:
    """An array, in an unnamed temporary file if it is large."""
    if size * np.dtype(kind).itemsize <= ARRAY_BYTES:
        return np.full(size, fill, kind)
    with tempfile.TemporaryFile() as file:
        data = np.memmap(file, kind, "w+", shape=size).view(np.ndarray)
    for at in range(0, size if fill else 0, BLOCK * 16):
        data[at:at + BLOCK * 16] = fill
    return data


def blocks(size: int):
    return [(at, min(at + BLOCK, size)) for at in range(0, size, BLOCK)]


def by_letter(letters: np.ndarray) -> np.ndarray:
    """Places of ``letters`` in ascending order, equal ones in theirs."""
    keys = letters.astype(np.int64) << 20 | np.arange(len(letters))
    keys.sort()
    return keys & (1 << 20) - 1


def edges(ordered: np.ndarray) -> np.ndarray:
    """Where a new value begins in an ordered array."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))[:len(ordered)]


class CommonPrefixes:
    """Shared prefixes of queue entries with the entry before, carried to the predecessors they induce."""

    def __init__(self, values: np.ndarray, letters: int, limit: int, seams: dict[int, int]):
        self.values, self.limit = values, limit
        #: For places where two kinds of suffixes of one letter meet, what those two share.
        self.seams = seams
        #: The least value since the last entry that induced this letter; -1: none did.
        self.since = np.full(letters, -1, np.int16)

    def carry(self, at: int, stop: int, source: np.ndarray, letters: np.ndarray, places: np.ndarray) -> None:
        """Values for new entries in ``places``, induced by the entries at ``source`` in the block, ordered by letter."""
        own = self.values[at:stop].astype(np.int16)
        least = np.minimum.accumulate(own)
        if len(source):
            first = edges(letters)
            levels, width = [own], 1
            while 2 * width <= len(own):
                levels.append(np.minimum(levels[-1][:-width], levels[-1][width:]))
                width *= 2
            value = np.empty(len(source), np.int16)
            span = np.diff(source, prepend=source[0])
            inner = np.ones(len(source), bool)
            inner[first] = False
            level = np.zeros(len(source), np.int8)
            level[inner] = np.frexp(span[inner])[1] - 1
            for i in np.unique(level[inner]):
                these = np.flatnonzero(inner & (level == i))
                end = source[these]
                value[these] = np.minimum(levels[i][end - span[these] + 1], levels[i][end + 1 - (1 << int(i))])
            value[first] = np.minimum(self.since[letters[first]], least[source[first]])
            self.values[places] = np.minimum(value + 1, self.limit)
        self.since = np.minimum(self.since, least[-1])
        if len(source):
            last = source[np.append(first[1:], len(source)) - 1]
            rest = np.append(np.minimum.accumulate(own[::-1])[::-1], self.limit)
            self.since[letters[first]] = rest[last + 1]


def induce(text, rising, queue, heads, want: bool, prefixes: CommonPrefixes | None = None) -> None:
    """Take all of ``queue`` in order, and put each entry's predecessor at the head of its letter if it is of the wanted kind."""
    at, width = 0, 1 << 12
    while at < len(queue):
        block = np.array(queue[at:at + width])
        source = np.flatnonzero(block > 0)
        before = block[source] - 1
        fits = rising[before] == want
        source, before = source[fits], before[fits]
        letters = text[before]
        order = by_letter(letters)
        source, before, letters = source[order], before[order], letters[order]
        first = edges(letters)
        places = heads[letters] + np.arange(len(letters)) - np.repeat(first, np.diff(np.append(first, len(letters))))
        stop = min(at + len(block), int(places.min())) if len(places) else at + len(block)
        if stop < at + len(block):
            fits = source < stop - at
            source, before, letters, places = source[fits], before[fits], letters[fits], places[fits]
            first = edges(letters)
        queue[places] = before
        heads[letters[first]] += np.diff(np.append(first, len(letters)))
        if prefixes:
            for seam in [s for s in prefixes.seams if at <= s < stop] if prefixes.seams else ():
                prefixes.values[seam] = prefixes.seams[seam](queue)
            prefixes.carry(at, stop, source, letters, places)
        width = min(BLOCK, max(256, 2 * (stop - at)))
        at = stop


def find_rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last one is."""
    rising = stored(len(text), np.bool_)
    after, kind = 0, False
    for at, stop in reversed(blocks(len(text))):
        own = text[at:stop].astype(np.int64)
        change = np.diff(own, append=after)
        place = np.where(change != 0, np.arange(len(own)), len(own))
        place = np.minimum.accumulate(place[::-1])[::-1]
        rising[at:stop] = np.append(change > 0, kind)[place]
        if stop == len(text):
            rising[stop - 1] = True
            own_end = np.flatnonzero(own[:-1] != own[-1])
            rising[at + (own_end[-1] + 1 if len(own_end) else 0):stop - 1] = False
        after, kind = own[0], rising[at]
    return rising


def find_starts(rising: np.ndarray) -> np.ndarray:
    """Suffixes that are smaller than the next one, after one that isn't."""
    found = [np.flatnonzero(rising[max(at, 1):stop] & ~rising[max(at, 1) - 1:stop - 1]) + max(at, 1) for at, stop in blocks(len(rising))]
    out, at = stored(sum(map(len, found)), np.int64), 0
    for own in found:
        out[at:at + len(own)] = own
        at += len(own)
    return out


def shared(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """How many letters the suffixes ``a`` and ``b`` share, up to ``most``."""
    found = np.zeros(len(a), np.int64)
    most = np.minimum(np.broadcast_to(most, len(a)), len(text) - np.maximum(a, b))
    for step in (8 // text.itemsize, 1):  # as many letters at once as a word holds, then the last ones
        words = np.ndarray((max(len(text) - step + 1, 0),), f"<u{step * text.itemsize}", text, strides=text.strides)
        left = np.flatnonzero(most >= step + found)
        while len(left):
            at = found[left]
            left = left[words[a[left] + at] == words[b[left] + at]]
            found[left] += step
            left = left[found[left] + step <= most[left]]
    return found


def sort_in_memory(text: np.ndarray) -> np.ndarray:
    """All suffixes of ``text`` in order, from their first 1, 2, 4, ... letters; a suffix that stands alone is left out."""
    counts = np.bincount(text)
    rank = (np.cumsum(counts) - counts)[text]
    left, known = np.argsort(rank), 1
    while len(left):
        first = edges(rank[left])
        size = np.diff(np.append(first, len(left)))
        left = left[np.repeat(size > 1, size)]
        keys = rank[left] * len(text) + rank[np.minimum(left + known, len(text) - 1)]
        order = np.argsort(keys)
        left, keys = left[order], keys[order]
        group, own = edges(rank[left]), edges(keys)
        spread = lambda starts: np.repeat(starts, np.diff(np.append(starts, len(left))))
        rank[left] += spread(own) - spread(group)
        known *= 2
    order = np.empty(len(text), np.int64)
    order[rank] = np.arange(len(text))
    return order


class SuffixArray:
    """``order``: all suffixes of ``text`` in order; ``common``: the prefix each shares with the next one.

    The last letter has to be 0 and all others more. ``common`` is cut at
    ``limit`` and left out for a limit of 0.
    """

    def __init__(self, text: np.ndarray, letters: int, limit: int = 0):
        self.text, self.limit = text, limit
        self.counts = sum((np.bincount(text[a:b], minlength=letters) for a, b in blocks(len(text))), np.zeros(letters, np.int64))
        self.ends = np.cumsum(self.counts)
        self.rising = find_rising(text)
        starts = find_starts(self.rising)
        self.order = stored(len(text), np.int64, EMPTY)
        self.common = None
        if len(starts):
            self._begin(starts)
            self._induce()
            starts = self._sort_starts(starts)
        for at, stop in blocks(len(text)):
            self.order[at:stop] = EMPTY
        self._begin(starts)
        if limit:
            self._induce_with_prefixes(starts)
        else:
            self._induce()

    def _begin(self, starts: np.ndarray) -> None:
        """Put ``starts`` at the ends of their letters' stretches, in the order they have."""
        tails = len(self.text) - self.ends  # counted from the end of the queue
        for at, stop in reversed(blocks(len(starts))):
            own = starts[at:stop][::-1]
            letters = self.text[own]
            order = by_letter(letters)
            own, letters = own[order], letters[order]
            first = edges(letters)
            size = np.diff(np.append(first, len(own)))
            self.order[::-1][tails[letters] + np.arange(len(own)) - np.repeat(first, size)] = own
            tails[letters[first]] += size
        self.order[0] = len(self.text) - 1

    def _induce(self) -> None:
        induce(self.text, self.rising, self.order, self.ends - self.counts, False)
        induce(self.text, self.rising, self.order[::-1], len(self.text) - self.ends, True)

    def _sort_starts(self, starts: np.ndarray) -> np.ndarray:
        """``starts`` as suffixes in order, once the pieces between them are."""
        begins = stored(len(self.text), np.bool_)
        sizes = stored(len(self.text) // 2 + 1, np.int64)
        for at, stop in blocks(len(starts)):
            own = starts[at:stop]
            begins[own] = True
            sizes[own // 2] = np.append(starts[at + 1:stop + 1], [len(self.text)] * (stop == len(starts))) - own + 1
        ordered, names, done, name, last = stored(len(starts), np.int64), stored(len(self.text) // 2 + 1, np.int64), 0, -1, None
        for at, stop in blocks(len(self.text)):
            own = self.order[at:stop]
            own = own[begins[own]]
            if not len(own):
                continue
            before = np.append(own[0] if last is None else last, own[:-1])
            size = np.where(sizes[own // 2] == sizes[before // 2], sizes[own // 2], 0)
            new = (size == 0) | (shared(self.text, own, before, size) < size)
            new[0] |= last is None
            found = name + np.cumsum(new)
            names[own // 2], ordered[done:done + len(own)] = found, own
            done, name, last = done + len(own), int(found[-1]), own[-1]
        if name + 1 == len(starts):
            return ordered
        reduced = stored(len(starts), np.int64)
        for at, stop in blocks(len(starts)):
            reduced[at:stop] = names[starts[at:stop] // 2]
        deeper = sort_in_memory(reduced) if len(reduced) <= IN_MEMORY else SuffixArray(reduced, name + 1).order
        for at, stop in blocks(len(starts)):
            ordered[at:stop] = starts[deeper[at:stop]]
        return ordered

    def _run(self, at: int) -> int:
        """How often the letter at a place is repeated from there on, up to the limit."""
        own = self.text[at:at + self.limit]
        other = np.flatnonzero(own != own[0])
        return int(other[0]) if len(other) else len(own)

    def _induce_with_prefixes(self, starts: np.ndarray) -> None:
        n, letters = len(self.text), len(self.counts)
        values = stored(n, np.int16, self.limit)
        heads, seams = self.ends - self.counts, {}
        filled = np.zeros(letters, np.int64)
        for at, stop in blocks(len(starts)):
            filled += np.bincount(self.text[starts[at:stop]], minlength=letters)
        for at, stop in blocks(len(starts)):
            own = starts[at:stop]
            before = np.append(own[0] if not at else starts[at - 1], own[:-1])
            # entries of one letter stand side by side at the end of its stretch, in this order
            place = self.ends[self.text[own]] - np.cumsum(filled)[self.text[own]] + np.arange(at, stop)
            values[place] = shared(self.text, own, before, self.limit)
        meet = lambda a, b: lambda queue: min(self._run(int(queue[a])), self._run(int(queue[b])))
        for c in np.flatnonzero(filled):
            seams[int(self.ends[c] - filled[c])] = lambda queue, c=c: (
                min(self._run(int(queue[heads[c] - 1])), self._run(int(queue[self.ends[c] - filled[c]])))
                if heads[c] > self.ends[c] - self.counts[c] else 0
            )
        values[0] = 0
        induce(self.text, self.rising, self.order, heads, False, CommonPrefixes(values, letters, self.limit, seams))
        # from here on a value is shared with the next entry, which is the one before in the other direction
        backward = stored(n, np.int16)
        for at, stop in blocks(n):
            backward[at:stop] = np.append(values[at + 1:stop + 1], [0] * (stop == n))
        seams = {}
        for c in np.flatnonzero(heads > self.ends - self.counts):
            last = int(heads[c] - 1)
            seams[n - 1 - last] = (
                (lambda queue, p=n - 1 - last: min(self._run(int(queue[p])), self._run(int(queue[p - 1]))))
                if heads[c] < self.ends[c] else lambda queue: 0
            )
        backward[0] = 0
        induce(self.text, self.rising, self.order[::-1], n - self.ends, True,
               CommonPrefixes(backward[::-1], letters, self.limit, seams))
        self.common = backward
