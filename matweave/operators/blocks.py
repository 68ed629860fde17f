"""Large sparse products, summed in blocks of rows.

A product has many more terms than its operands have entries.  Instead of moving every term to its
cell, the rows of A are dealt into blocks, and each block is sent the rows of B that it needs, once.
Its cells are then complete: terms are formed and summed where they are, a slice at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms formed at a time.
SLICE = 1_000_000
CELLS = "i long, j long, v double"


def block_cells(left: DataFrame, copies: DataFrame, blocks: int, best: int | None = None) -> DataFrame:
    """Cells ``(i, j, v)`` of ``A . B`` from A's entries ``(block, i, k, lv)`` and the rows of B that each
    block needs, as ``(block, rk, j, rv)``.

    With ``best``, entries also carry the length of their row of A (``ln``) or column of B (``rn``).  A cell is then
    divided by both, and of each row only the ``best`` largest cells with ``i != j`` are returned, ties by ``j``.
    """
    names = ["left", "x", "y", "v"] + ["length"] * bool(best)
    a = left.withColumn("left", F.lit(True)).select("block", *map(F.col, ["left", "i", "k", "lv"] + ["ln"] * bool(best)))
    b = copies.withColumn("left", F.lit(False)).select("block", *map(F.col, ["left", "rk", "j", "rv"] + ["rn"] * bool(best)))
    a, b = a.toDF("block", *names), b.toDF("block", *names)
    # Within a block, B comes first and then A row by row, so only B's part is held in memory.
    rows = a.unionByName(b).repartitionById(blocks, "block").sortWithinPartitions("block", "left", "x")

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_block(batches, best)

    return rows.groupBy("block").applyInArrow(cells, CELLS)


def _largest(i: np.ndarray, j: np.ndarray, v: np.ndarray, best: int) -> list[np.ndarray]:
    """The ``best`` largest cells off the diagonal of each row; ``i`` is in order."""
    keep = i != j
    bounds = np.flatnonzero(np.concatenate([[True], i[1:] != i[:-1], [True]]))
    for at in np.flatnonzero(np.diff(bounds) > 50 * best):  # sort long rows only near their top
        row = slice(bounds[at], bounds[at + 1])
        values = np.where(keep[row], v[row], -np.inf)
        keep[row] &= values >= np.partition(values, -best)[-best]
    i, j, v = i[keep], j[keep], v[keep]
    order = np.lexsort((j, -v, i))
    i, j, v = i[order], j[order], v[order]
    first = np.searchsorted(i, i)
    top = np.arange(len(i)) - first < best
    return [i[top], j[top], v[top]]


def _cells(i: np.ndarray, j: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(v + 0.0)], ["i", "j", "v"])  # -0.0 becomes 0.0


def sum_block(batches: Iterator[pa.RecordBatch], best: int | None = None) -> Iterator[pa.RecordBatch]:
    """The cells of one block; ``batches`` hold B's entries by row, then A's by row."""

    def finished(i: np.ndarray, length: np.ndarray, column: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
        if best:
            return _cells(*_largest(i, columns[column], v / (length * column_lengths[column]), best))
        return _cells(i, columns[column], v)

    right, held = [], None
    keys = None
    for batch in batches:
        is_left, x, y, v = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("left", "x", "y", "v"))
        length = batch.column("length").to_numpy() if best else v
        cut = len(x) - np.count_nonzero(is_left)
        if cut:
            right.append((x[:cut], y[:cut], v[:cut], length[:cut]))
        if cut == len(x) or not right:
            continue
        if keys is None:
            bk, bj, bv, bl = map(np.concatenate, zip(*right))
            keys, starts, lengths = np.unique(bk, return_index=True, return_counts=True)
            columns, some, bj = np.unique(bj, return_index=True, return_inverse=True)
            column_lengths = bl[some]
        x, y, v, length = x[cut:], y[cut:], v[cut:], length[cut:]
        at = np.minimum(np.searchsorted(keys, y), len(keys) - 1)
        met = keys[at] == y
        x, v, length, at = x[met], v[met], length[met], at[met]
        ends = np.cumsum(lengths[at])
        cuts = np.unique(np.searchsorted(ends, np.arange(SLICE, ends[-1] if len(ends) else 0, SLICE)))
        for xs, vs, ls, ats in zip(*(np.split(values, cuts) for values in (x, v, length, at))):
            if not len(xs):
                continue
            n = lengths[ats]
            place = np.repeat(starts[ats] - np.cumsum(n) + n, n) + np.arange(n.sum())
            if held:  # the last row may go on
                xs, ls = np.concatenate([held[0], xs]), np.concatenate([held[3], ls])
            row = np.concatenate([[0], np.cumsum(xs[1:] != xs[:-1])])
            cell = np.repeat(row[-len(n) :] * len(columns), n) + bj[place]
            with np.errstate(all="ignore"):
                term = np.repeat(vs, n) * bv[place]
            if held:
                cell, term = np.concatenate([held[1], cell]), np.concatenate([held[2], term])
            order = np.argsort(cell)
            cell = cell[order]
            first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
            with np.errstate(all="ignore"):
                total = np.add.reduceat(term[order], first)
            row_of, column = np.divmod(cell[first], len(columns))
            done = np.searchsorted(row_of, row[-1])
            if done:
                entry = np.searchsorted(row, row_of[:done])
                yield finished(xs[entry], ls[entry], column[:done], total[:done])
            held = xs[-1:], column[done:], total[done:], ls[-1:]
    if held:
        yield finished(np.repeat(held[0], len(held[1])), held[3], held[1], held[2])
