"""Suffix arrays with common prefixes by external induced sorting.

A suffix that is greater than the next one (L) or less (S) is put in order by that
next suffix: taken from a queue in rising order, each suffix hands in the one before it.
The queue has one line for each first symbol, and since suffixes come out in order,
every line only grows at its end. All lines lie one after another in a single array of
(suffix, common prefix) entries, which moves to a temporary file when it is large and
is read once from each side. The few suffixes that start the process, an S after an L,
are named by their text up to the next such suffix and sorted by recursion on the names,
until names repeat too seldom for that to pay.
"""

from __future__ import annotations

import tempfile

import numpy as np

MEMORY_BYTES = 128_000_000
# Names that repeat less often than this on average are sorted without another recursion.
OFTEN = 50
_STEP = 1 << 16


def allocate(n: int, kind: type, value: int) -> np.ndarray:
    """An array of ``value``; a large one lies in a temporary file that ends with the array."""
    if n * np.dtype(kind).itemsize <= MEMORY_BYTES:
        return np.full(n, value, kind)
    with tempfile.TemporaryFile() as file:
        out = np.memmap(file, kind, "w+", shape=(n,))
    out[:] = value
    return out


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` share, ``most`` at most."""
    item = text.itemsize
    data = np.concatenate([text.view(np.uint8), np.zeros(8, np.uint8)])
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    left, right, most = a.astype(np.int64) * item, b.astype(np.int64) * item, np.broadcast_to(most, len(a)) * item
    most = np.minimum(most, len(data) - 8 - np.maximum(left, right))
    out, open_, done = most.copy(), np.flatnonzero(most > 0), 0
    while len(open_):
        other = words[left[open_] + done] ^ words[right[open_] + done]
        apart = other != 0
        lowest = other[apart] & (~other[apart] + np.uint64(1))
        out[open_[apart]] = np.minimum(out[open_[apart]], done + np.log2(lowest.astype(np.float64)).astype(np.int64) // 8)
        done += 8
        open_ = open_[~apart]
        open_ = open_[most[open_] > done]
    return out // item


class Prefixes:
    """Carries common prefixes along with the suffixes: ``own[k]`` is that of entries k - 1 and k, capped.

    The prefix of two suffixes in one line is one more than the least between those they came from.
    """

    def __init__(self, own: np.ndarray, lines: int, cap: int):
        self.own, self.cap, self.since = own, cap, np.full(lines, -1, np.int32)

    def carry(self, a: int, b: int, source: np.ndarray, line: np.ndarray, order: np.ndarray, target: np.ndarray) -> None:
        here = self.own[a:b].astype(np.int32)
        if len(order):
            source, line = source[order], line[order]
            fresh = np.append(True, line[1:] != line[:-1])
            low = np.where(fresh, 0, np.append(0, source[:-1] + 1))
            least = lowest(here, low, source + 1)
            least[fresh] = np.minimum(least[fresh], self.since[line[fresh]])
            last = np.append(fresh[1:], True)
            rest = np.append(np.minimum.accumulate(here[::-1])[::-1], self.cap)
            np.minimum(self.since, here.min(), out=self.since)
            self.since[line[last]] = rest[source[last] + 1]
            self.own[target[order]] = np.minimum(least + 1, self.cap)
        else:
            np.minimum(self.since, here.min(), out=self.since)


def lowest(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[first:end]`` for many ranges."""
    level = np.log2(end - first).astype(np.int64)
    out, table = np.empty(len(first), values.dtype), values
    for k in range(int(level.max()) + 1):
        at = level == k
        out[at] = np.minimum(table[first[at]], table[end[at] - (1 << k)])
        table = np.minimum(table[:-(1 << k)], table[1 << k:]) if len(table) > 1 << k else table
    return out


def pass_on(text: np.ndarray, queue: np.ndarray, wanted: np.ndarray, heads: np.ndarray, prefixes: Prefixes | None = None, seams: dict | None = None) -> None:
    """Read ``queue`` in order; every suffix adds the one before it, if ``wanted``, at the head of its symbol's line.

    Many entries go at once, up to the first place that one of them fills. At a seam, where suffixes
    of the other type follow in a line, the common prefix is compared directly.
    """
    at, step, n = 0, 256, len(queue)
    stops = np.array(sorted(seams or ()), np.int64)
    while at < n:
        end = min(at + step, n)
        if seams:
            if at in seams:
                before = seams[at]
                prefixes.own[at] = 0 if before < 0 else common_prefix(text, queue[before:before + 1], queue[at:at + 1], prefixes.cap)[0]
            ahead = np.searchsorted(stops, at, side="right")
            end = min(end, int(stops[ahead])) if ahead < len(stops) else end
        source = np.flatnonzero(queue[at:end] > 0)
        new = queue[at:end][source] - 1
        chosen = wanted[new]
        source, new = source[chosen], new[chosen]
        line = text[new].astype(np.int64) if text.dtype != np.uint8 else text[new]
        order = np.argsort(line, kind="stable")
        target = np.empty(len(new), np.int64)
        if len(new):
            lined = line[order]
            first = np.flatnonzero(np.append(True, lined[1:] != lined[:-1]))
            target[order] = heads[lined] + np.arange(len(new)) - np.repeat(first, np.diff(np.append(first, len(new))))
            filled = int(target.min())
            if filled < end:
                end = filled
                m = int(np.searchsorted(source, end - at))
                source, new, line, target, order = source[:m], new[:m], line[:m], target[:m], order[order < m]
            queue[target] = new
            np.add.at(heads, line, 1)
        if prefixes:
            prefixes.carry(at, end, source, line, order, target)
        step = min(2 * max(end - at, 128), _STEP)
        at = end


def induce(text: np.ndarray, rising: np.ndarray, symbols: int, seeds: np.ndarray, cap: int = 0) -> tuple[np.ndarray, np.ndarray | None]:
    """Sort all suffixes from the sorted ``seeds``; with ``cap``, find the common prefixes of neighbours too."""
    n = len(text)
    ends = np.cumsum(np.bincount(text, minlength=symbols))
    starts = np.append(0, ends[:-1])
    queue = allocate(n, np.int32 if n < 1 << 31 else np.int64, -1)
    own = allocate(n + 1, np.int16, cap) if cap else None
    lines = text[seeds].astype(np.int64)
    held = np.bincount(lines, minlength=symbols)
    places = (ends - held)[lines] + np.arange(len(seeds)) - (np.cumsum(held) - held)[lines]
    queue[places] = seeds
    falling = np.bincount(text[~rising], minlength=symbols)
    # The last suffix comes first in its line, as nothing follows it.
    heads = starts.copy()
    queue[heads[text[-1]]] = n - 1
    heads[text[-1]] += 1
    if not cap:
        pass_on(text, queue, ~rising, heads)
        queue[places] = -1
        pass_on(text, queue[::-1], rising, n - ends)
        return queue, None
    if len(seeds) > 1:
        own[places[1:]] = common_prefix(text, seeds[:-1], seeds[1:], cap)
    own[[0, starts[text[-1]]]] = 0
    seams = {int(ends[c] - held[c]): int(starts[c] + falling[c] - 1) if falling[c] else -1 for c in np.flatnonzero(held)}
    forward = Prefixes(own, symbols, cap)
    forward.since[text[-1]] = cap
    pass_on(text, queue, ~rising, heads, forward, seams)
    queue[places] = -1
    middle = starts + falling
    seams = {int(n - middle[c]): int(n - 1 - middle[c]) if ends[c] > middle[c] else -1 for c in np.flatnonzero(falling)}
    pass_on(text, queue[::-1], rising, n - ends, Prefixes(own[::-1], symbols, cap), seams)
    return queue, own


def sort_names(names: np.ndarray) -> np.ndarray:
    """The suffixes of a string of many different symbols in order: ties are broken by ever longer continuations."""
    n = len(names)
    open_, rank = np.arange(n), np.zeros(n, np.int64)
    key, reach = names.astype(np.int64), 0
    while len(open_):
        order = np.argsort(key, kind="stable")
        key, open_ = key[order], open_[order]
        group = rank[open_]
        first = np.append(True, group[1:] != group[:-1])
        place = group + np.arange(len(open_)) - np.maximum.accumulate(np.where(first, np.arange(len(open_)), 0))
        new = np.append(True, key[1:] != key[:-1])
        rank[open_] = np.maximum.accumulate(np.where(new, place, 0))
        open_ = open_[~(new & np.append(new[1:], True))]
        reach = max(2 * reach, 1)
        after = open_ + reach
        key = rank[open_] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
    out = np.empty(n, np.int64)
    out[rank] = np.arange(n)
    return out


def sort_suffixes(text: np.ndarray, symbols: int = 256, cap: int = 0) -> tuple[np.ndarray, np.ndarray | None]:
    """The suffixes of ``text`` in order and, with ``cap``, how many symbols each shares with the one before it."""
    n = len(text)
    changes = np.flatnonzero(text[1:] != text[:-1])
    rising = np.zeros(n, bool)
    rising[:changes[-1] + 1 if len(changes) else 0] = np.repeat(text[changes] < text[changes + 1], np.diff(changes, prepend=-1))
    is_seed = np.append(False, rising[1:] & ~rising[:-1])
    seeds = np.flatnonzero(is_seed)
    if len(seeds) > 1:
        rough = induce(text, rising, symbols, seeds[np.argsort(text[seeds], kind="stable")])[0]
        rough = rough[is_seed[rough]].astype(np.int64)
        number = np.searchsorted(seeds, rough)
        size = np.append(np.diff(seeds) + 1, n + 1)[number]
        same = size[1:] == size[:-1]
        pairs = np.flatnonzero(same)
        same[pairs] = common_prefix(text, rough[pairs], rough[pairs + 1], size[pairs]) == size[pairs]
        names = np.cumsum(np.append(0, ~same))
        if names[-1] + 1 < len(seeds):
            named = np.empty(len(seeds), np.int32)
            named[number] = names
            different = int(names[-1]) + 1
            rough = seeds[sort_names(named) if OFTEN * different > len(named) else sort_suffixes(named, different)[0]]
        seeds = rough
    return induce(text, rising, symbols, seeds, cap)
