"""Audit of text filters that overlap: what each one removes in every order of application.

The counts behind the filters come from one pass of a finite-state transducer over the
UTF-8 bytes of a batch of texts.  Its state is whether the last byte belonged to a word; a
table of state and byte gives the next state and what the byte emits (word start, capital,
code point, symbol).  The spans of the words go into a hash table that compares the words
themselves wherever two meet in a slot, so different words never count as one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.llm.common import small_batches, stored, texts_of
from matweave.llm.hashing import mixed_bits

WORD, CAPITAL, POINT, SYMBOL = 1, 2, 4, 8
_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#$%&*|"


def _transducer() -> np.ndarray:
    """What each byte emits in the states between words (row 0) and within one (row 1)."""
    table = np.zeros((2, 256), np.uint8)
    starts = np.ones(256, bool)
    starts[list(_SPACES)] = False
    table[0, starts] |= WORD
    table[:, 65:91] |= CAPITAL
    table[:, list(_SYMBOLS)] |= SYMBOL
    table[:, :128] |= POINT
    table[:, 192:] |= POINT  # bytes from 128 to 191 go on with a code point
    return table


_EMITS = _transducer().ravel()
#: The state after each byte, whatever the state before.
_NEXT = np.ones(256, np.uint8)
_NEXT[list(_SPACES)] = 0


def _distinct(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each word span, whether it is the one that stands for its text's equal words.

    A word of up to 16 bytes is given by its length and its first and last eight bytes;
    longer ones get a number for each distinct word.  ``data`` goes on for 8 bytes after the last word.
    """
    sizes = ends - starts
    eight = np.lib.stride_tricks.as_strided(data.view(np.uint8), (len(data) - 7, 8), (1, 1))
    first = np.ascontiguousarray(eight[starts]).view("<u8").ravel()
    last = np.ascontiguousarray(eight[np.maximum(ends - 8, starts)]).view("<u8").ravel()
    short = sizes < 8
    first[short] &= (np.uint64(1) << (8 * sizes[short]).astype(np.uint64)) - np.uint64(1)
    last[short] = 0
    long = np.flatnonzero(sizes > 16)
    numbers: dict[bytes, int] = {}
    for n, (a, b) in zip(long.tolist(), zip(starts[long].tolist(), ends[long].tolist())):
        first[n] = numbers.setdefault(data[a:b].tobytes(), len(numbers))
    last[long] = 0
    # Owner and size in one number; a long word's size is left out, as its number says all.
    of = owners.astype(np.uint64) << np.uint64(5) | np.minimum(sizes, 17).astype(np.uint64)
    slots = np.full(1 << max(4, int(2 * len(starts)).bit_length()), -1, np.int32)
    at = mixed_bits(first ^ mixed_bits(last ^ mixed_bits(of))) & np.uint64(len(slots) - 1)
    stands = np.zeros(len(starts), bool)
    left = np.arange(len(starts), dtype=np.int32)
    while len(left):
        free = slots[at] < 0
        slots[at[free]] = left[free]
        there = slots[at]
        stands[there[there == left]] = True
        other = (first[there] != first[left]) | (last[there] != last[left]) | (of[there] != of[left])
        left, at = left[other], (at[other] + np.uint64(1)) & np.uint64(len(slots) - 1)
    return stands


def count_texts(texts: Sequence[bytes]) -> np.ndarray:
    """For each text: words, distinct words, capitals A-Z, code points and symbols ``#$%&*|``."""
    data = np.frombuffer(b" ".join([*texts, b"        "]), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    states = _NEXT[data]
    emitted = _EMITS[np.concatenate([np.zeros(1, np.uint16), states[:-1].astype(np.uint16) << 8]) | data]
    bounds = np.concatenate([[0], ends])
    words = np.flatnonzero(emitted & WORD)
    stops = np.flatnonzero((states[:-1] == 1) & (states[1:] == 0)) + 1
    counts = np.diff(np.searchsorted(words, bounds))
    owners = np.repeat(np.arange(len(texts)), counts)
    stands = _distinct(data, words, stops, owners)
    capitals, points, symbols = (
        np.diff(np.searchsorted(np.flatnonzero(emitted & flag), bounds)) for flag in (CAPITAL, POINT, SYMBOL)
    )
    # A blank follows each text.
    return np.stack([counts, np.bincount(owners[stands], minlength=len(texts)), capitals, points - 1, symbols], axis=1)


def text_counts(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``words, distinct_words, capitals, code_points, symbols`` and ``digest``.

    Words are runs of bytes other than ASCII white space and count case-sensitively.  ``digest``
    is the text's SHA-256.  Null texts count as empty.  Every row stays a row.
    """
    names = ["words", "distinct_words", "capitals", "code_points", "symbols"]
    rows = docs.select(*[F.col(c).alias(f"k{n}") for n, c in enumerate(keep)], F.col(text_col).alias("text"))
    columns_out = [*rows.columns[:-1], *names, "digest"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = texts_of(batch, "text")
            found = count_texts(texts).T
            digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            columns = [batch.column(n) for n in range(len(keep))] + [pa.array(c, pa.int64()) for c in found] + [digests]
            yield pa.RecordBatch.from_arrays(columns, names=columns_out)

    kept = [f"k{n} {rows.schema[n].dataType.simpleString()}" for n in range(len(keep))]
    found = rows.mapInArrow(count, ", ".join([*kept, *(f"{n} long" for n in names), "digest binary"]))
    return found.select(*[F.col(f"k{n}").alias(c) for n, c in enumerate(keep)], *names, "digest")


#: Failure conditions over the counts; a text fails E if an earlier document has the same text.
FILTERS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 2 * code_points",
    "D": "symbols > 0",
}
COPY = "E"


def interactions(failures: DataFrame, filters: str) -> DataFrame:
    """Per part, order of the filters and step: what each filter removes and what it adds.

    ``failures`` has columns ``part``, ``mask`` (bit n: fails the nth of ``filters``), ``docs``, ``good``
    and ``toxic`` (numbers of documents).  Only the filters before a step and the step's own decide its
    figures, so these are summed once for each such pair and then joined to the orders.
    """
    full = range(len(filters))
    pairs = [(before, n) for n in full for before in range(1 << len(filters)) if not before >> n & 1]
    steps = [
        (sum(1 << n for n in order[:k]), order[k], "".join(filters[n] for n in order), k + 1)
        for order in permutations(full)
        for k in full
    ]
    spark = failures.sparkSession
    orders = spark.createDataFrame(steps, "before int, own int, filter_order string, step int")
    pair = F.explode(F.array(*[F.struct(F.lit(b).alias("before"), F.lit(n).alias("own")) for b, n in pairs])).alias("pair")
    rows = failures.select("*", pair).select("part", "mask", "docs", "good", "toxic", "pair.*")
    fails = F.expr("mask >> own & 1") == 1
    there = F.expr("mask & before") == 0

    def total(amount: str | Column, when: Column) -> Column:
        return F.sum(F.when(when, amount if isinstance(amount, Column) else F.col(amount)).otherwise(0)).cast("long")

    # Of all orders, the one filter of m failed ones that comes first removes a document: the same number for each.
    share = F.floor(F.lit(len(steps) // len(filters)) / F.greatest(F.bit_count("mask"), F.lit(1)))
    sums = rows.groupBy("part", "before", "own").agg(
        total("docs", there & ~fails).alias("kept"),
        total("docs", there & fails).alias("removed"),
        total("docs", ~there & fails).alias("redundant"),
        total("docs", F.col("mask") == F.expr("1 << own")).alias("unique_fails"),
        total("good", there & fails).alias("good_lost"),
        total("toxic", there & fails).alias("toxic_lost"),
        total(F.col("docs") * share, fails).alias("shapley"),
    )
    return sums.join(F.broadcast(orders), ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How the five filters interact on ``docs`` (``doc_id, source, text``), per source.

    A document is a copy (filter E) if its text is also that of a smaller id; rows with equal ids
    are not copies of each other, and rows without an id are never copies.  A null source is the
    empty part.  ``labels`` gives ``quality`` and ``toxic``; of repeated labels the larger counts.
    Further columns of either table are ignored, and no documents give no rows.
    """
    mask = sum((F.when(F.expr(rule), 1 << n).otherwise(0) for n, rule in enumerate(FILTERS.values())), F.lit(0))
    counted = text_counts(docs, keep=("doc_id", "source"))
    part = F.coalesce("source", F.lit("")).alias("part")
    rows = stored(counted.select("doc_id", part, mask.alias("mask"), "digest"), "filter_failures")
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    # Repeated rows are counted first, so no id is a hot key of the joins.
    rows = rows.groupBy("digest", "doc_id", "part", "mask").agg(F.count("*").alias("docs"))
    rows = rows.join(firsts.withColumn("first", F.lit(True)), ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << len(FILTERS)).otherwise(0)
    failures = rows.groupBy("part", (F.col("mask") + copy).alias("mask")).agg(
        F.sum("docs").alias("docs"),
        F.sum(F.col("docs") * F.coalesce("good", F.lit(0))).alias("good"),
        F.sum(F.col("docs") * F.coalesce("toxic", F.lit(0))).alias("toxic"),
    )
    return interactions(failures, "".join(FILTERS) + COPY)
