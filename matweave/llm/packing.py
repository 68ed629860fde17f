"""Packing documents into training sequences of a fixed length with little padding.

The plan is a cutting-stock problem.  Documents longer than a sequence are cut
into full sequences and a rest; all rests are counted in a histogram of length
classes.  Column generation then solves the linear program over patterns (which
classes share a sequence): a knapsack over the current prices finds the next
pattern worth adding.  The patterns' uses are rounded down, the few pieces left
over are packed greedily, and documents take the places of their class by rank.
The histogram and the patterns have a fixed size whatever the corpus holds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matweave.llm.common import small_batches, stored, texts_of
from matweave.llm.tokens import documents_of

#: Length classes of a sequence: lengths are planned in steps of 1/256 of it.
CLASSES = 256


def _best_pattern(prices: np.ndarray, room: int) -> tuple[np.ndarray, float]:
    """Knapsack: how often to take each class so that the prices add up to the most within ``room``."""
    best, last = np.zeros(room + 1), np.zeros(room + 1, int)
    for size in range(1, room + 1):
        values = best[size - 1 :: -1][: len(prices)] + prices[:size]
        k = int(np.argmax(values))
        best[size], last[size] = (values[k], k + 1) if values[k] > best[size - 1] else (best[size - 1], 0)
    pattern, size = np.zeros(len(prices)), room
    while size > 0:
        if last[size]:
            pattern[last[size] - 1] += 1
            size -= last[size]
        else:
            size -= 1
    return pattern, float(best[room])


def cutting_patterns(counts: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that all pieces have a place.

    ``counts[c - 1]`` pieces have class ``c``; a sequence has room for classes that
    add up to ``len(counts)``.
    """
    room = len(counts)
    used = np.flatnonzero(counts)
    if not len(used):
        return []
    basis = np.zeros((len(used), room))
    basis[np.arange(len(used)), used] = room // (used + 1)
    inverse = np.diag(1.0 / basis[np.arange(len(used)), used])  # of the matrix with the patterns as columns
    uses = inverse @ counts[used]
    for _ in range(40 * len(used)):
        prices = np.full(room, -1.0)
        prices[used] = inverse.sum(axis=0)
        pattern, value = _best_pattern(prices, room)
        if value <= 1.0005:  # the program's optimum is at most this factor lower
            break
        change = inverse @ pattern[used]
        steps = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(steps))
        uses = uses - steps[out] * change
        uses[out] = steps[out]
        basis[out] = pattern
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
    plan = [(p.astype(int), int(n + 1e-6)) for p, n in zip(basis, uses) if n + 1e-6 >= 1]
    left = counts.astype(int) - sum((p * n for p, n in plan), np.zeros(room, int))
    left = np.maximum(left, 0)
    while left.any():
        pattern, free = np.zeros(room, int), room
        while free and left[:free].any():
            c = int(np.flatnonzero(left[:free])[-1])
            n = min(int(left[c]), free // (c + 1))
            pattern[c] += n
            left[c] -= n
            free -= n * (c + 1)
        plan.append((pattern, 1))
    return plan


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, length: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut every document's ids into pieces of at most ``length``: full ones, then the rest.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens`` and the number of the
    task that made the row; the ids themselves are not moved.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for batch in small_batches(batches, "text"):
            rows = []
            for doc, ids in zip(batch.column("id").to_pylist(), documents_of(texts_of(batch, "text"), tokenizer, end_id)):
                for s in range(0, len(ids), length):
                    piece = ids[s : s + length]
                    rows.append((doc, s, len(piece), zlib.crc32(piece), len(ids), part))
            kinds = [pa.int64()] * 6
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part"]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kinds = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long"
    return rows.mapInArrow(cut, kinds)


def pack(pieces: DataFrame, length: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` are rows of ``token_pieces`` as stored.  Equal rows count as pieces
    of their own.  Lengths up to ``length`` fall into 256 classes, rounded up.
    """
    step = max(1, -(-length // CLASSES))
    room = length // step
    pieces = pieces.withColumn("class", F.least(F.ceil(F.col("length") / step), F.lit(room)).cast("long"))
    sizes = pieces.groupBy("class", "part").count()
    counts = np.zeros(room)
    for row in sizes.groupBy("class").agg(F.sum("count").alias("n")).collect():  # at most one row a class
        counts[row["class"] - 1] = row["n"]
    places: dict[int, list[tuple[int, int, int]]] = {}  # class: first rank, first sequence, places in each
    taken, sequence = np.zeros(room, int), 0
    for pattern, uses in cutting_patterns(counts):
        for c in np.flatnonzero(pattern):
            places.setdefault(int(c) + 1, []).append((int(taken[c]), sequence, int(pattern[c])))
            taken[c] += pattern[c] * uses
        sequence += uses

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, ranks = (batch.column(x).to_numpy() for x in ("class", "rank"))
            sequences = np.zeros(len(ranks), np.int64)
            for c in np.unique(classes):
                firsts, starts, each = np.array(places[int(c)]).T
                own = classes == c
                k = np.searchsorted(firsts, ranks[own], "right") - 1
                sequences[own] = starts[k] + (ranks[own] - firsts[k]) // each[k]
            yield batch.drop_columns(["class", "rank"]).append_column("sequence_id", pa.array(sequences))

    earlier = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("class", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    rank = F.row_number().over(Window.partitionBy("class", "part").orderBy("doc_id", "start")) - 1
    ranked = pieces.withColumn("rank", rank).join(bases, ["class", "part"])
    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    ranked = ranked.select(*kept, "class", (F.col("rank") + F.col("base")).cast("long").alias("rank"))
    schema = ", ".join(f"{c} long" for c in [*kept, "sequence_id"])
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start")
    offset = F.coalesce(F.sum("length").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return ranked.mapInArrow(place, schema).withColumn("offset", offset)


def packed_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens.

    A null text counts as empty and gives one piece that holds ``end_id`` alone.
    """
    return pack(stored(token_pieces(docs, tokenizer, end_id, length), "token_pieces"), length)
