"""Regression trees, boosted or as a forest, without a Spark job for every tree level.

Rows are first turned into small bin numbers, wherever they lie. A task takes up
to ``ROWS_PER_TASK`` of them. For every level of a tree it adds up residuals by
node and bin, and splits each node where that explains most. The trees of a
forest are grown by many tasks at once, each with all rows and some of the
trees. More rows are spread over the tasks of a barrier stage, which hand each
other their sums and so choose the same splits. What they send grows with nodes,
bins and tasks, not with rows, but Spark takes about a second for each exchange.

Features whose values come in few combinations, such as the parts of a date or the
indicators of a label, are added up together, once for each combination.
Residuals are whole multiples of a small unit, so sums don't depend on the order
in which they are added up.

Boosting rounds are grown in parts of ``ROUNDS_AT_ONCE``. The trees of a part are
written before the next one starts, so a lost executor costs at most one part.
"""

from __future__ import annotations

import base64
import json
import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext, TaskContext, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.ml.vectors import Columns, Values, arrays
from demandcast.session import new_run_folder
from demandcast.sources.files import materialize

BINS = 64
ROWS_PER_TASK = 4_000_000
MOST_TASKS = 32
ROUNDS_AT_ONCE = 250
#: Rows of which one task looks for the edges of bins.
ROWS_PER_EDGES = 100_000
#: Binned rows that travel as one.
BLOCK = 20
#: Most combinations of features that are added up together: a few features, and then groups of them.
FEW_COMBINATIONS, COMBINATIONS = 128, 4096
#: Nodes of one level whose splits are compared at a time.
NODES_AT_ONCE = 256
#: Sums of a level beyond this size aren't kept for the next one but added up for a few nodes at a time.
SUMS_BYTES = 1 << 27


@dataclass(frozen=True)
class Preset:
    """How trees are grown.

    ``l1`` and ``l2`` shrink leaf values. ``row_share`` and ``feature_share`` are
    drawn anew for each tree. With ``split_root`` each split chooses among as many
    features as the root of their number. ``bootstrap`` draws as many rows as there are, with repeats, for each tree.
    """

    rounds: int
    depth: int
    rate: float = 1.0
    row_share: float = 1.0
    feature_share: float = 1.0
    split_root: bool = False
    bootstrap: bool = False
    least_rows: int = 1
    l1: float = 0.0
    l2: float = 0.0
    seed: int = 42


@dataclass
class Trees:
    """Nodes of many trees. A node with a feature has children ``left`` and ``left + 1``; a leaf has feature -1.

    A row goes right if its value isn't at most the threshold.
    """

    root: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def binned(self, rows: Binned, edges: list[np.ndarray]) -> Iterator[np.ndarray]:
        """What ``leaves`` gives training rows, found by their bin numbers."""
        last = np.array([np.searchsorted(edges[f], t) if f >= 0 else 0 for f, t in zip(self.feature, self.threshold)])
        for root in self.root:
            node = np.full(rows.count, root, np.int32)
            inner = np.arange(rows.count if self.feature[root] >= 0 else 0)
            while len(inner):
                own = node.take(inner)
                own = self.left.take(own) + (rows.bins(self.feature, own, inner) > last.take(own))
                node[inner] = own
                inner = inner.take(np.flatnonzero(self.feature.take(own) >= 0))
            yield self.value.take(node)

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """The value that each tree gives every row of ``x``."""
        for root in self.root:
            node = np.full(len(x), root)
            inner = np.arange(len(x))
            while len(inner := inner[self.feature[node[inner]] >= 0]):
                own = node[inner]
                node[inner] = self.left[own] + ~(x[inner, self.feature[own]] <= self.threshold[own])
            yield self.value[node]

    def to_text(self) -> str:
        parts = {k: [v.dtype.str, base64.b64encode(zlib.compress(np.ascontiguousarray(v).tobytes())).decode()] for k, v in vars(self).items()}
        return json.dumps(parts)

    @staticmethod
    def from_text(text: str) -> Trees:
        return Trees(**{k: np.frombuffer(zlib.decompress(base64.b64decode(data)), kind) for k, (kind, data) in json.loads(text).items()})

    @staticmethod
    def joined(parts: list[Trees]) -> Trees:
        shifts = np.cumsum([0, *(len(p.feature) for p in parts[:-1])])
        return Trees(
            np.concatenate([p.root + s for p, s in zip(parts, shifts)]), np.concatenate([p.feature for p in parts]),
            np.concatenate([p.threshold for p in parts]), np.concatenate([p.left + s for p, s in zip(parts, shifts)]),
            np.concatenate([p.value for p in parts]),
        )


class Exchange:
    """Sums over all tasks of a barrier stage."""

    def __init__(self, context: BarrierTaskContext | None):
        self.context = context if context and len(context.getTaskInfos()) > 1 else None

    def gather(self, own: np.ndarray) -> list[np.ndarray]:
        if not self.context:
            return [own]
        sent = self.context.allGather(base64.b64encode(zlib.compress(own.tobytes(), 1)).decode())
        return [np.frombuffer(zlib.decompress(base64.b64decode(s)), own.dtype).reshape(-1, *own.shape[1:]) for s in sent]

    def total(self, own: np.ndarray) -> np.ndarray:
        return np.sum(self.gather(own[None]), axis=0)[0]


def picked_values(x: Sequence[np.ndarray]) -> np.ndarray:
    """For each feature its different values, or evenly spread ones of them if they are many; NaN fills the rest."""
    share = np.linspace(0, 1, 4 * BINS)
    own = np.full((len(x), len(share)), np.nan)
    for f, column in enumerate(x):
        there = np.sort(column[~np.isnan(column)])
        if len(there):
            different = np.unique(there)
            picked = different if len(different) <= len(share) else there[(share * (len(there) - 1)).astype(np.int64)]
            own[f, :len(picked)] = picked
    return own


def bin_edges(picked: np.ndarray) -> list[np.ndarray]:
    """For each feature up to ``BINS - 1`` values that split its rows evenly, from the picked values of all parts."""
    found = []
    for values in picked.transpose(1, 0, 2):
        values = np.sort(values[~np.isnan(values)])
        different = np.unique(values)
        if len(different) > BINS:
            different = np.unique(values[np.linspace(0, len(values) - 1, BINS).astype(np.int64)])
        found.append(different[:-1])
    return found


def to_bins(x: Sequence[np.ndarray], edges: list[np.ndarray]) -> list[np.ndarray]:
    """The bin of every value; a missing one goes with the largest."""
    return [np.searchsorted(e, column).astype(np.uint8) for e, column in zip(edges, x)]


def grouped(columns: Sequence[np.ndarray], sizes: Sequence[int], most: int, alike: bool = False) -> list[tuple[list[int], np.ndarray, np.ndarray]]:
    """Columns of small numbers in groups of which the rows have at most ``most`` combinations.

    For each group: its columns, the number of every row's combination, and the
    columns' values in each combination. A column joins the group to which it
    adds the fewest combinations, judged by some rows first; with ``alike`` only
    if these are no more than the values of both.
    """
    groups: list[tuple[list[int], np.ndarray, np.ndarray]] = []
    step, kind = len(columns[0]) // 20_000 + 1 if columns else 1, np.uint8 if most <= 256 else np.uint16
    for c in sorted(range(len(columns)), key=lambda c: -sizes[c]):
        column, size = columns[c], sizes[c]
        some, likely = column[::step], []
        for at, (_, code, values) in enumerate(groups):
            count = np.count_nonzero(np.bincount(code[::step].astype(np.int64) * size + some))
            if count <= min(most, values.shape[1] + size if alike else most):
                likely.append((count - values.shape[1], count, at))
        for *_, at in [*sorted(likely)[:2], *sorted(likely, key=lambda found: found[1])[:1]]:
            members, code, values = groups[at]
            both = code.astype(np.int32) * size + column
            there = np.flatnonzero(np.bincount(both, minlength=1))
            if len(there) <= min(most, values.shape[1] + size if alike else most):
                number = np.zeros(values.shape[1] * size, kind)
                number[there] = np.arange(len(there))
                groups[at] = [*members, c], number[both], np.vstack([values[:, there // size], there % size])
                break
        else:
            groups.append(([c], column.astype(kind), np.arange(size)[None]))
    return groups


def spread(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The matrix that turns sums by combination into sums by the values of each member."""
    found = np.zeros((values.shape[1], width))
    for own, start in zip(values, starts):
        found[np.arange(len(own)), start + own] = 1
    return found


@dataclass
class Few:
    """Some features with few combinations: where their bins are among all bins, and which one each combination has."""

    size: int
    bins: np.ndarray
    spread: np.ndarray


@dataclass
class Many:
    """Some ``Few`` with more combinations, the number of each row's combination, and what it is for each of them."""

    code: np.ndarray
    size: int
    parts: list[Few]
    numbers: np.ndarray
    starts: np.ndarray
    spread: np.ndarray | None


class Binned:
    """The bin numbers of a task's rows, kept as numbers of combinations."""

    def __init__(self, columns: list[np.ndarray] | Columns, sizes: np.ndarray):
        self.count = len(columns[0]) if columns else 0
        starts, most = np.cumsum(sizes) - sizes, min(COMBINATIONS, self.count // 16)
        few = grouped(columns, sizes, FEW_COMBINATIONS, alike=True)
        columns.clear()
        parts, self.many, tables = [], [], [np.zeros(0, np.uint8)] * len(sizes)
        for members, _, values in few:
            own = np.cumsum(sizes[members]) - sizes[members]
            bins = np.concatenate([np.arange(starts[f], starts[f] + sizes[f]) for f in members])
            parts.append(Few(values.shape[1], bins, spread(values, own, len(bins))))
        self.group = np.zeros(len(sizes), np.int32)
        for members, code, numbers in grouped([code for _, code, _ in few], [p.size for p in parts], most):
            own = [parts[m] for m in members]
            ends = np.cumsum([p.size for p in own])
            first = ends - [p.size for p in own]
            for m, number in zip(members, numbers):
                for f, values in zip(few[m][0], few[m][2]):
                    tables[f], self.group[f] = values[number].astype(np.uint8), len(self.many)
            self.many.append(Many(code, numbers.shape[1], own, numbers, first, spread(numbers, first, ends[-1]) if len(own) > 1 else None))
        self.table = np.concatenate(tables) if tables else np.zeros(0, np.uint8)
        self.first = np.cumsum([0, *map(len, tables)])[:-1].astype(np.int32)
        self.codes = np.concatenate([m.code for m in self.many]) if self.many else np.zeros(0, np.uint16)
        for k, many in enumerate(self.many):
            many.code = self.codes[k * self.count:(k + 1) * self.count]

    def bins(self, feature: np.ndarray, place: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The bin of each row for the feature of its place."""
        code = self.codes.take((self.group[feature] * np.int64(self.count)).take(place) + rows)
        return self.table.take(self.first[feature].take(place) + code)

    def add_up(self, found: np.ndarray, rows: np.ndarray, place: np.ndarray, values: Sequence[np.ndarray | None]) -> None:
        """Put sums of ``values`` of some rows by node and bin into ``found``; None counts rows."""
        nodes = found.shape[1]

        def sums(at: np.ndarray, most: int, size: int) -> Iterator[np.ndarray]:
            for own in values:
                yield np.bincount(at, own, nodes * most).reshape(nodes, most)[:, :size].astype(float, copy=False)

        firsts = {most: place * np.int64(most) for most in (FEW_COMBINATIONS, COMBINATIONS)}
        for many in self.many:
            code = many.code.take(rows)
            # adding up every part takes time for each row, adding up combinations for each node
            if many.spread is None or 50 * len(rows) * (len(many.parts) - 1) > nodes * many.spread.size:
                for k, total in enumerate(sums(firsts[COMBINATIONS] + code, COMBINATIONS, many.size)):
                    total = total if many.spread is None else total @ many.spread
                    for part, start in zip(many.parts, many.starts):
                        found[k][:, part.bins] = total[:, start:start + part.size] @ part.spread
            else:
                for part, number in zip(many.parts, many.numbers):
                    for k, total in enumerate(sums(firsts[FEW_COMBINATIONS] + number.take(code), FEW_COMBINATIONS, part.size)):
                        found[k][:, part.bins] = total @ part.spread


class Grower:
    """The rows of one task, and the trees that all tasks grow together.

    ``x`` is a table of numbers or its columns. With ``edges`` they are bin numbers already.
    """

    def __init__(self, x: np.ndarray | Sequence[np.ndarray], y: np.ndarray, preset: Preset, exchange: Exchange, task: int,
                 edges: list[np.ndarray] | None = None):
        x = list(x.T) if isinstance(x, np.ndarray) else x
        if edges is None:
            edges = bin_edges(np.concatenate(exchange.gather(picked_values(x)[None])))
            x = to_bins(x, edges)
        order = np.argsort(y, kind="stable")  # the order in which rows arrive differs from run to run
        alike = np.diff(y[order], prepend=np.nan) == 0
        alike = np.flatnonzero(alike | np.append(alike[1:], False))
        rows = order[alike]
        order[alike] = rows[np.lexsort((*(own[rows] for own in x), y[rows]))]
        self.y, self.preset, self.exchange, self.task, self.edges = y[order], preset, exchange, task, edges
        sizes = np.array([len(e) + 1 for e in self.edges], np.int64)
        self.starts, self.width = np.cumsum(sizes) - sizes, int(sizes.sum())
        self.feature = np.repeat(np.arange(len(sizes)), sizes)
        self.last = np.zeros(self.width, bool)
        self.last[self.starts + sizes - 1] = True
        self.rows = Binned(Columns(len(x), lambda f: x[f][order], x), sizes)
        own = np.array([len(self.y), self.y.sum(), np.abs(self.y).max(initial=0)], float)
        every = np.array(exchange.gather(own[None])).reshape(-1, 3)
        self.n, total, most = *every[:, :2].sum(axis=0), every[:, 2].max()
        self.base = total / self.n if self.n else 0.0
        self.unit = 2.0 ** (math.ceil(math.log2(8 * self.n * most)) - 52) if most > 0 else 1.0

    def leaf(self, residuals: np.ndarray, rows: np.ndarray) -> np.ndarray:
        shrunk = np.sign(residuals) * np.maximum(np.abs(residuals) - self.preset.l1, 0)
        return np.divide(shrunk, rows + self.preset.l2, out=np.zeros_like(shrunk), where=rows > 0)

    def _gain(self, residuals: np.ndarray, rows: np.ndarray) -> np.ndarray:
        shrunk = np.maximum(np.abs(residuals) - self.preset.l1, 0) if self.preset.l1 else residuals
        return shrunk * shrunk / (rows + (self.preset.l2 + 1e-9))

    def _add_up(self, rows: np.ndarray, place: np.ndarray, nodes: int, residual: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Residuals and weights of this task's ``rows`` by node and bin; ``place`` tells each row's node."""
        found = np.zeros((2, nodes, self.width))
        self.rows.add_up(found, rows, place, (residual.take(rows), weight.take(rows) if self.preset.bootstrap else None))
        return found

    def _sums(self, drawn: np.ndarray, node: np.ndarray, whole: np.ndarray, above: np.ndarray | None, residual: np.ndarray,
              weight: np.ndarray) -> np.ndarray:
        """Residuals and rows by node and bin, over all tasks.

        Of two children only the one with fewer rows is added up; the other one
        has what is left of their parent, whose sums are ``above``.
        """
        if above is None:  # the first exchange also tells the totals of all rows
            found = self._add_up(drawn, node.take(drawn), 1, residual, weight)
            found = self.exchange.total(np.concatenate([found[:, 0], whole], axis=1))
            whole[:] = found[:, -1:]
            return found[:, None, :-1]
        less = np.arange(0, whole.shape[1], 2) + (whole[1, 1::2] < whole[1, ::2])
        counted = np.zeros(whole.shape[1], bool)
        counted[less] = True
        place = node.take(drawn)
        there = np.flatnonzero(counted.take(place))
        found = self.exchange.total(self._add_up(drawn.take(there), place.take(there) >> 1, len(less), residual, weight))
        sums = np.empty((2, whole.shape[1], self.width))
        sums[:, less] = found
        sums[:, less ^ 1] = above - found
        return sums

    def _by_part(self, drawn: np.ndarray, node: np.ndarray, nodes: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """``NODES_AT_ONCE`` nodes after the other, their rows, and each row's place among them."""
        place = node.take(drawn)
        order = np.argsort(place.astype(np.uint16) if nodes < 1 << 16 else place, kind="stable")
        rows, place = drawn.take(order), place.take(order)
        firsts = range(0, nodes, NODES_AT_ONCE)
        ends = np.searchsorted(place, [*firsts, nodes])
        for at, start, stop in zip(firsts, ends, ends[1:]):
            yield slice(at, min(at + NODES_AT_ONCE, nodes)), rows[start:stop], place[start:stop] - at

    def _best_of_some(self, some: np.ndarray, allowed: np.ndarray, rows: np.ndarray, place: np.ndarray, whole: np.ndarray,
                      residual: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What ``_best`` finds where each node has ``some`` features to choose from; only those are added up."""
        nodes, tries = some.shape
        found = np.empty((2, nodes, tries, BINS))
        values = residual.take(rows), weight.take(rows) if self.preset.bootstrap else None
        first = place * np.int64(BINS)
        for k in range(tries):
            at = first + self.rows.bins(some[:, k], place, rows)
            for sums, own in zip(found, values):
                sums[:, k] = np.bincount(at, own, nodes * BINS).reshape(nodes, BINS)
        left = np.cumsum(self.exchange.total(found), axis=3).reshape(2, nodes, -1)
        best, most, left = self._most(left, whole, np.repeat(allowed[some], BINS, axis=1))
        return self.starts[some[np.arange(nodes), best // BINS]] + best % BINS, most, left

    def _best(self, sums: np.ndarray, whole: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For some nodes the best bin to split after, its gain, and the sums to its left."""
        left = np.cumsum(sums, axis=2)
        left -= (left[:, :, self.starts] - sums[:, :, self.starts])[:, :, self.feature]
        return self._most(left, whole, used)

    def _most(self, left: np.ndarray, whole: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        right = whole[:, :, None] - left
        gain = self._gain(*left) + self._gain(*right) - self._gain(*whole)[:, None]
        least = self.preset.least_rows - 0.5
        gain[~used | (left[1] < least) | (right[1] < least)] = 0
        best = np.argmax(gain, axis=1)
        nodes = np.arange(len(best))
        return best, gain[nodes, best], left[:, nodes, best]

    def tree(self, target: np.ndarray, turn: int) -> tuple[Trees, np.ndarray, np.ndarray]:
        """One tree, the value it gives every row, and what each feature's splits gain."""
        preset, features = self.preset, len(self.edges)
        everywhere = np.random.default_rng([preset.seed, turn])
        here = np.random.default_rng([preset.seed, turn, self.task])
        weight = here.poisson(1.0, len(target)).astype(float) if preset.bootstrap else (here.random(len(target)) < preset.row_share).astype(float)
        residual = np.rint(target / self.unit) * (self.unit * weight)
        allowed = np.isin(np.arange(features), everywhere.permutation(features)[:max(1, round(preset.feature_share * features))])
        per_split = max(1, math.isqrt(features)) if preset.split_root else features
        whole, sums = np.array([[residual.sum()], [weight.sum()]]), None
        if per_split < features:
            whole = self.exchange.total(whole)
        node, leaf = np.zeros(len(target), np.int32), np.zeros(len(target), np.int32)
        drawn, there = np.flatnonzero(weight), np.arange(len(target))  # rows without a leaf yet
        levels, gains, size = [], np.zeros(features), 0
        for level in range(preset.depth + 1):
            nodes = whole.shape[1]
            splits, own, bins, left = np.zeros(nodes, bool), np.full(nodes, -1), np.zeros(nodes, np.int64), whole
            if level < preset.depth:
                used, parts = allowed[self.feature] & ~self.last, []
                if per_split < features:
                    for own_nodes, rows, place in self._by_part(drawn, node, nodes):
                        some = everywhere.random((own_nodes.stop - own_nodes.start, features)).argpartition(per_split, axis=1)[:, :per_split]
                        parts.append(self._best_of_some(np.sort(some, axis=1), allowed, rows, place, whole[:, own_nodes], residual, weight))
                elif level and (sums is None or 16 * nodes * self.width > SUMS_BYTES):
                    sums = None
                    for own_nodes, rows, place in self._by_part(drawn, node, nodes):
                        found = self.exchange.total(self._add_up(rows, place, own_nodes.stop - own_nodes.start, residual, weight))
                        parts.append(self._best(found, whole[:, own_nodes], used))
                else:
                    sums = self._sums(drawn, node, whole, sums, residual, weight)
                    for at in range(0, nodes, NODES_AT_ONCE):
                        parts.append(self._best(sums[:, at:at + NODES_AT_ONCE], whole[:, at:at + NODES_AT_ONCE], used))
                best, most, left = (np.concatenate(p, axis=-1) for p in zip(*parts))
                splits = most > 1e-9 * (1 + self._gain(*whole))
                own = np.where(splits, self.feature[best], -1)
                bins = best - self.starts[own]
                np.add.at(gains, own[splits], most[splits])
            children = size + nodes + 2 * (np.cumsum(splits) - 1)
            levels.append((own, np.array([self.edges[f][b] if f >= 0 else 0.0 for f, b in zip(own, bins)]),
                           np.where(splits, children, 0), preset.rate * self.leaf(*whole)))
            mine, at = node.take(there), size
            size += nodes
            if not splits.any():
                leaf[there] = at + mine
                break
            if not splits.all():
                goes = splits.take(mine)
                ends, goes = np.flatnonzero(~goes), np.flatnonzero(goes)
                leaf[there.take(ends)] = at + mine.take(ends)
                node[there.take(ends)] = -1
                there, mine = there.take(goes), mine.take(goes)
                drawn = drawn.take(np.flatnonzero(node.take(drawn) >= 0))
            node[there] = (2 * (np.cumsum(splits) - 1)).take(mine) + (self.rows.bins(own, mine, there) > bins.take(mine))
            left = left[:, splits]
            whole = np.stack([left, whole[:, splits] - left], axis=2).reshape(2, -1)
            sums = None if sums is None else sums[:, splits]
        feature, threshold, left, value = (np.concatenate(a) for a in zip(*levels))
        return Trees(np.zeros(1, np.int64), feature.astype(np.int32), threshold, left.astype(np.int32), value), value[leaf], gains

    def forest(self, turns: range) -> tuple[Trees, np.ndarray]:
        """Trees that don't depend on each other, and the gains of each feature, which add up to 1 for each tree."""
        trees, _, gains = zip(*(self.tree(self.y, turn) for turn in turns))
        return Trees.joined(trees), sum(g / g.sum() if g.sum() > 0 else g for g in gains)

    def grow(self, before: Trees | None, rounds: range) -> tuple[Trees, np.ndarray, np.ndarray]:
        """The trees of some rounds, the mean squared error after each, and the gains of each feature."""
        fitted = np.full(len(self.y), self.base)
        for values in before.binned(self.rows, self.edges) if before else ():
            fitted += values
        trees, errors, gains = [], [], np.zeros(len(self.edges))
        for turn in rounds:
            tree, values, gained = self.tree(self.y - fitted, turn)
            fitted += values
            gains += gained
            trees.append(tree)
            errors.append(((self.y - fitted) ** 2).sum())
        return Trees.joined(trees), self.exchange.total(np.array(errors)) / max(self.n, 1), gains


class Packing:
    """Bin numbers of a row as bytes: one for each feature with many bins, and one for eight features with two."""

    def __init__(self, edges: list[np.ndarray]):
        sizes = np.array([len(e) for e in edges], np.int64)
        self.edges, self.many, self.two = edges, np.flatnonzero(sizes > 1), np.flatnonzero(sizes == 1)
        self.place = np.full(len(edges), -1)
        self.place[self.many], self.place[self.two] = np.arange(len(self.many)), np.arange(len(self.two))
        self.width = len(self.many) + -(-len(self.two) // 8)

    def pack(self, values: Values) -> np.ndarray:
        bins = np.tile(np.array([np.searchsorted(e, 0.0) for e in self.edges], np.uint8), (values.count, 1))
        for f, (rows, own) in enumerate(values.by_feature()):
            if len(self.edges[f]) and len(rows):
                bins[rows, f] = np.searchsorted(self.edges[f], own)
        return np.concatenate([bins[:, self.many], np.packbits(bins[:, self.two], axis=1)], axis=1)

    def columns(self, parts: list[np.ndarray]) -> Columns:
        """The bin numbers of each feature, from the packed bytes of some rows after the other, which are held by column."""
        def column(f: int) -> np.ndarray:
            place = self.place[f]
            if place < 0:
                return np.zeros(sum(p.shape[1] for p in parts), np.uint8)
            if len(self.edges[f]) > 1:
                return np.concatenate([p[place] for p in parts])
            return np.concatenate([p[len(self.many) + place // 8] for p in parts]) >> np.uint8(7 - place % 8) & np.uint8(1)

        return Columns(len(self.edges), column, parts)


def _values(batches: Iterator[pa.RecordBatch]) -> tuple[Values, np.ndarray]:
    """The features and labels of all batches."""
    found = [(Values.of(b.column("x")), b.column("y").to_numpy(zero_copy_only=False).copy()) for b in batches]
    return Values.joined([x for x, _ in found]), np.concatenate([np.zeros(0), *(y for _, y in found)])


def _unpacked(batches: Iterator[pa.RecordBatch], packing: Packing) -> tuple[Columns, np.ndarray]:
    """The bin numbers and labels that ``blocks`` has packed."""
    parts, labels = [np.zeros((packing.width, 0), np.uint8)], [np.zeros(0)]
    for batch in batches:
        labels.append(np.frombuffer(b"".join(batch.column("y").to_pylist())))
        parts.append(np.frombuffer(b"".join(batch.column("bins").to_pylist()), np.uint8).reshape(len(labels[-1]), packing.width).T.copy())
    return packing.columns(parts), np.concatenate(labels)


def _prepared(context: BarrierTaskContext | None, batches: Iterator[pa.RecordBatch], preset: Preset,
              edges: list[np.ndarray] | None = None) -> Grower:
    """The rows of a task: packed bin numbers with ``edges``, else plain numbers."""
    exchange, task = Exchange(context), context.partitionId() if context else 0
    if edges is not None:
        return Grower(*_unpacked(batches, Packing(edges)), preset, exchange, task, edges)
    x, y = _values(batches)
    x.width = int(max(np.concatenate(exchange.gather(np.array([x.width])))))
    return Grower(x.columns(), y, preset, exchange, task)


def found_edges(rows: DataFrame, count: int) -> list[np.ndarray]:
    """The edges of the bins of all features."""

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, _ = _values(batches)
        if own.count:
            yield pa.RecordBatch.from_arrays([pa.array([picked_values(own.columns()).tobytes()])], ["picked"])

    parts = min(count // ROWS_PER_EDGES + 1, MOST_TASKS)
    rows = rows.repartition(parts, F.xxhash64("x", "y")) if parts > 1 else rows.coalesce(1)
    found = [np.frombuffer(r.picked).reshape(-1, 4 * BINS) for r in rows.mapInArrow(picked, "picked binary").collect()]
    return bin_edges(np.stack(found)) if found else []


def blocks(rows: DataFrame, edges: list[np.ndarray], tasks: int) -> DataFrame:
    """Bin numbers and labels of up to ``BLOCK`` rows as one row, and the ``task`` that is to take them."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packing = Packing(edges)
        for batch in batches:
            x, y = _values(iter([batch]))
            bins, task = packing.pack(x), batch.column("task").to_numpy()
            found = [(t, there[at:at + BLOCK]) for t in range(tasks) for there in [np.flatnonzero(task == t)] for at in range(0, len(there), BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([t for t, _ in found], pa.int32()), pa.array([bins[r].tobytes() for _, r in found]), pa.array([y[r].tobytes() for _, r in found])],
                ["task", "bins", "y"],
            )

    dealt = rows.withColumn("task", F.pmod(F.xxhash64("x", "y"), F.lit(tasks)).cast("int"))
    return dealt.mapInArrow(packed, "task int, bins binary, y binary")


GROWN = "trees string, mse array<double>, gains array<double>, base double"


def _grown(trees: Trees, gains: np.ndarray, mse: np.ndarray, base: float) -> pa.RecordBatch:
    numbers = pa.list_(pa.float64())
    return pa.RecordBatch.from_arrays(
        [pa.array([trees.to_text()]), pa.array([mse.tolist()], numbers), pa.array([gains.tolist()], numbers), pa.array([float(base)])],
        ["trees", "mse", "gains", "base"],
    )


@dataclass
class BinnedRows:
    """Training rows as ``blocks`` stored below ``folder``, the edges of their bins, and how many tasks they need."""

    folder: str
    rows: DataFrame
    edges: list[np.ndarray]
    tasks: int


class _TreeEstimator(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    def __init__(self, preset: Preset, predictionCol: str = "prediction"):
        super().__init__()
        if preset.rounds < 1 or preset.depth < 1:
            raise ValueError("there has to be at least one tree with one split")
        self.preset = preset
        self._setDefault(featuresCol="features", labelCol="label")
        self._set(predictionCol=predictionCol)

    def binned(self, dataset: DataFrame) -> BinnedRows:
        """What ``fit_binned`` takes; several estimators with the same features and label can share it."""
        folder = new_run_folder(dataset.sparkSession, "trees")
        rows = dataset.select(F.col(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).cast("double").alias("y"))
        count, cores = rows.count(), dataset.sparkSession.sparkContext.defaultParallelism
        tasks, edges = min(count // ROWS_PER_TASK + 1, MOST_TASKS, cores), found_edges(rows, count)
        return BinnedRows(folder, materialize(dataset.sparkSession, blocks(rows, edges, tasks), f"{folder}/rows"), edges, tasks)

    def fit_binned(self, binned: BinnedRows) -> TreesModel:
        raise NotImplementedError

    def _fit(self, dataset: DataFrame) -> TreesModel:
        return self.fit_binned(self.binned(dataset))

    def _model(self, trees: list[Trees], gains: np.ndarray, **more) -> TreesModel:
        share = gains / gains.sum() if gains.sum() > 0 else gains
        return TreesModel(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(), trees="\n".join(t.to_text() for t in trees),
                          importances=share.tolist(), **more)


class BoostedTrees(_TreeEstimator):
    """Trees that are each fitted to what the ones before leave of the squared error."""

    def fit_binned(self, binned: BinnedRows) -> TreesModel:
        spark, preset, edges = binned.rows.sparkSession, self.preset, binned.edges
        folder = new_run_folder(spark, "boosting")
        rows = binned.rows.repartitionById(binned.tasks, F.col("task"))
        parts, errors, gains = [], [], 0.0
        for start in range(0, preset.rounds, ROUNDS_AT_ONCE):
            before = Trees.joined(parts) if parts else None
            turns = range(start, min(start + ROUNDS_AT_ONCE, preset.rounds))

            def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                context = BarrierTaskContext.get()
                grower = _prepared(context, batches, preset, edges)
                trees, mse, gained = grower.grow(before, turns)
                if context.partitionId() == 0:
                    yield _grown(trees, gained, mse, grower.base)

            part = f"{folder}/rounds-{start}"
            rows.mapInArrow(grow, GROWN, barrier=True).write.parquet(part)
            row = spark.read.parquet(part).first()
            parts.append(Trees.from_text(row.trees))
            errors += [e**0.5 for e in row.mse]
            gains = gains + np.array(row.gains)
        return self._model(parts, gains, base=row.base, errors=errors)


class ForestTrees(_TreeEstimator):
    """The mean of independent trees.

    They take all cores but ``spare`` ones, for models that grow in one task each at the same time.
    """

    def __init__(self, preset: Preset, predictionCol: str = "prediction", spare: int = 0):
        super().__init__(preset, predictionCol)
        self.spare = spare

    def fit_binned(self, binned: BinnedRows) -> TreesModel:
        spark, preset, rows, edges, tasks = binned.rows.sparkSession, self.preset, binned.rows, binned.edges, binned.tasks
        folder = new_run_folder(spark, "forest")
        if tasks == 1:
            groups = min(max(1, spark.sparkContext.defaultParallelism - self.spare), preset.rounds)

            def grow_some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                group = TaskContext.get().partitionId()
                trees, gains = _prepared(None, batches, preset, edges).forest(range(group, preset.rounds, groups))
                yield _grown(trees, gains, np.zeros(0), 0.0)

            every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
            grown = rows.select("bins", "y", every).repartitionById(groups, F.col("group")).mapInArrow(grow_some, GROWN)
        else:
            def grow_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                context = BarrierTaskContext.get()
                trees, gains = _prepared(context, batches, preset, edges).forest(range(preset.rounds))
                if context.partitionId() == 0:
                    yield _grown(trees, gains, np.zeros(0), 0.0)

            grown = rows.repartitionById(tasks, F.col("task")).mapInArrow(grow_all, GROWN, barrier=True)
        found = materialize(spark, grown, f"{folder}/trees").collect()
        found.sort(key=lambda r: r.trees)
        return self._model([Trees.from_text(r.trees) for r in found], sum(np.array(r.gains) for r in found), mean=True)


def walked(parts: list[str], values: Values) -> Iterator[tuple[slice, int, np.ndarray]]:
    """Some rows, the number of a tree, and what it gives them, for all rows and trees.

    The trees of a large forest take far more memory than the rows, so they are unpacked one part after the other.
    """
    turn = 0
    for text in parts:
        trees, first = Trees.from_text(text), 0
        for x in values.tables():
            for k, own in enumerate(trees.leaves(x)):
                yield slice(first, first + len(x)), turn + k, own
            first += len(x)
        turn += len(trees.root)


class TreesModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees, whose values are averaged (``mean``) or added to ``base``.

    ``errors`` has the root mean squared error over the training rows after each
    boosting round.
    """

    trees = Param(Params._dummy(), "trees", "packed trees", typeConverter=TypeConverters.toString)
    mean = Param(Params._dummy(), "mean", "whether values are averaged", typeConverter=TypeConverters.toBoolean)
    base = Param(Params._dummy(), "base", "mean training label", typeConverter=TypeConverters.toFloat)
    importances = Param(Params._dummy(), "importances", "share of the gain per feature", typeConverter=TypeConverters.toListFloat)
    errors = Param(Params._dummy(), "errors", "training error per round", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, featuresCol="features", predictionCol="prediction", trees=None, mean=False, base=0.0, importances=None, errors=None):
        super().__init__()
        self._setDefault(mean=False, base=0.0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        parts, mean, base = self.getOrDefault("trees").split("\n"), self.getOrDefault("mean"), self.getOrDefault("base")

        @F.arrow_udf("double")
        def predicted(batch: pa.Array) -> pa.Array:  # not an iterator of batches, so the models of an ensemble share a worker
            total, count = np.zeros(len(batch)), 1
            for rows, turn, own in walked(parts, Values.of(batch)):
                total[rows] += own
                count = turn + 1
            return pa.array(total / count if mean else total + base)

        return dataset.withColumn(self.getPredictionCol(), predicted(F.unwrap_udt(self.getFeaturesCol())))

    def each_tree(self) -> Column:
        """What every tree says of a row, as an array."""
        parts = self.getOrDefault("trees").split("\n")

        @F.arrow_udf("array<double>")
        def said(batch: pa.Array) -> pa.Array:
            each: dict[int, np.ndarray] = {}
            for rows, turn, own in walked(parts, Values.of(batch)):
                each.setdefault(turn, np.empty(len(batch)))[rows] = own
            return arrays(np.stack(list(each.values()), axis=1) if each else np.zeros((0, 1)))

        return said(F.unwrap_udt(self.getFeaturesCol()))
