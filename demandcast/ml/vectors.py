"""Feature vectors as tasks get them: only the values that aren't 0, as most features are indicators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Values of which a table of rows and all their features is made at a time.
CELLS_AT_ONCE = 1 << 21


class Columns(Sequence):
    """The columns of a table, each of which is made from ``source`` when it is read."""

    def __init__(self, width: int, column: Callable[[int], np.ndarray], source: Columns | list):
        self.width, self.column, self.source = width, column, source

    def __len__(self) -> int:
        return self.width

    def __getitem__(self, f: int) -> np.ndarray:
        if f >= self.width:
            raise IndexError(f)
        return self.column(f)

    def clear(self) -> None:
        """Let go of the source."""
        self.width = 0
        self.source.clear()


@dataclass
class Values:
    """Where the values other than 0 of ``count`` rows are, by row, and what they are."""

    count: int
    width: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> Values:
        """Those of a column of vectors or of arrays."""
        vectors = pa.types.is_struct(column.type)
        values = column.field("values") if vectors else column
        lengths = values.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        value = values.flatten().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(column), dtype=np.int32), lengths)
        feature = (np.arange(len(value)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
        width = lengths.max(initial=0)
        if vectors:
            sparse = column.field("type").to_numpy(zero_copy_only=False) == 0
            if sparse.any():
                feature[np.repeat(sparse, lengths)] = column.field("indices").flatten().to_numpy(zero_copy_only=False)
                width = max(lengths[~sparse].max(initial=0), column.field("size").drop_null().to_numpy(zero_copy_only=False).max())
        there = np.flatnonzero(value)
        return Values(len(column), int(width), row[there], feature[there], value[there])

    @staticmethod
    def joined(parts: list[Values]) -> Values:
        firsts = np.cumsum([0, *(p.count for p in parts)])
        return Values(
            int(firsts[-1]), max((p.width for p in parts), default=0),
            np.concatenate([np.zeros(0, np.int32), *(p.row + np.int32(first) for p, first in zip(parts, firsts))]),
            np.concatenate([np.zeros(0, np.int32), *(p.feature for p in parts)]), np.concatenate([np.zeros(0), *(p.value for p in parts)]),
        )

    def by_feature(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each feature the rows where it isn't 0, and its values there."""
        order = np.argsort(self.feature, kind="stable")
        ends = np.searchsorted(self.feature[order], np.arange(self.width + 1))
        row, value = self.row[order], self.value[order]
        return ((row[a:b], value[a:b]) for a, b in zip(ends, ends[1:]))

    def columns(self) -> Columns:
        found = list(self.by_feature())

        def column(f: int) -> np.ndarray:
            full = np.zeros(self.count)
            full[found[f][0]] = found[f][1]
            return full

        return Columns(self.width, column, found)

    def tables(self) -> Iterator[np.ndarray]:
        """All features of some rows after the other."""
        step = max(1, CELLS_AT_ONCE // max(1, self.width))
        for first in range(0, self.count, step):
            a, b = np.searchsorted(self.row, [first, first + step])
            full = np.zeros((min(step, self.count - first), self.width))
            full[self.row[a:b] - first, self.feature[a:b]] = self.value[a:b]
            yield full


def arrays(table: np.ndarray) -> pa.Array:
    """Each row of a table as an array."""
    ends = np.arange(len(table) + 1, dtype=np.int32) * np.int32(table.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(table.ravel()))
