"""Removal of passages that an earlier document, or an earlier place, already has.

A window is a number of consecutive words.  Every window has an anchor: the smallest
hash of the short word groups in it.  Equal windows have equal anchors, and neighbours
mostly share theirs, so a stretch of windows travels as one row to the task of its
anchor.  Windows meet all their equals there, and the first occurrence stays.
Windows are told apart by the 64 bits of the anchor and 48 bits of their own hash.

Stretches of very common anchors, as of a licence text, are dealt to several tasks by
document.  Each task finds the first place of a window among its own; only these places
meet again, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.llm.common import small_batches, stored, texts_of
from matweave.llm.hashing import byte_codes, mixed_bits, word_hashes

#: Words end at ASCII white space; every other byte counts.
_CODES = byte_codes(b" \t\n\v\f\r")
#: Words in the groups that serve as anchors.
GROUP = 5
#: Stretches of one anchor that meet in one task, at most about.
MEET = 10_000
#: Anchors that are dealt to several tasks, at most; others meet whole.
COMMON = 1_000_000


@dataclass(frozen=True)
class Common:
    """Very common anchors: their upper 48 bits in order, and the number of tasks that share each."""

    anchors: np.ndarray
    parts: np.ndarray

    def parts_of(self, anchors: np.ndarray) -> np.ndarray:
        """How many tasks share each anchor; 0 if it isn't common."""
        tops = anchors.view(np.uint64) >> np.uint64(16)
        at = np.minimum(np.searchsorted(self.anchors, tops), len(self.anchors) - 1)
        return np.where(self.anchors[at] == tops, self.parts[at], 0) if len(self.anchors) else np.zeros(len(tops), np.int64)


NONE = Common(np.empty(0, np.uint64), np.empty(0, np.int64))


def _joint(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each ``n`` consecutive words."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(out)]
    return mixed_bits(out)


def _anchors(groups: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive hashes."""
    have = 1
    while have < width:
        step = min(have, width - have)
        groups, have = np.minimum(groups[: len(groups) - step], groups[step:]), have + step
    return groups


def _stretches(docs: DataFrame, length: int, common: Common = NONE) -> DataFrame:
    """Neighbouring windows with one anchor: ``anchor, id, body, start, windows`` (six bytes each).

    In common anchors, a number from the document's id takes the place of the lower 16 bits.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, counts = word_hashes(texts_of(batch, "text"), _CODES)
            owners = np.repeat(np.arange(len(counts)), counts)
            if len(owners) < length:
                continue
            windows = _joint(hashes, length)
            groups = _joint(hashes, GROUP)
            anchors = _anchors(groups, length - GROUP + 1)
            own = np.flatnonzero(owners[: len(windows)] == owners[length - 1 :])  # within one text
            if not len(own):
                continue
            anchors, owner = anchors[own], owners[own]
            # A stretch ends with its anchor's place, so equal windows are never in the same one.
            passed = groups[own] == anchors
            ends = (np.diff(anchors) != 0) | (np.diff(owner) != 0) | passed[:-1]
            first = np.flatnonzero(np.concatenate([[True], ends]))
            starts = own - (np.cumsum(counts) - counts)[owner]
            bytes_ = np.ascontiguousarray(windows[own].view(np.uint8).reshape(-1, 8)[:, :6])
            ends = np.concatenate([first, [len(own)]]).astype(np.int32) * 6
            found = pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(bytes_)])
            keys, of = anchors[first], batch.column("id").take(pa.array(owner[first]))
            parts = common.parts_of(keys)
            dealt = mixed_bits(of.to_numpy().view(np.uint64)) % np.maximum(parts, 1).astype(np.uint64)
            keys = np.where(parts > 0, keys >> np.uint64(16) << np.uint64(16) | dealt, keys)
            columns = [pa.array(keys.view(np.int64)), of]
            columns += [batch.column("body").take(pa.array(owner[first])), pa.array(starts[first], pa.int32()), found]
            yield pa.RecordBatch.from_arrays(columns, names=["anchor", "id", "body", "start", "windows"])

    return docs.mapInArrow(cut, "anchor long, id long, body long, start int, windows binary")


def common_anchors(stretches: DataFrame, most: int) -> Common:
    """Anchors of more than about ``most`` stretches, counted on a sample if that is large."""
    share = min(1.0, 100 / most)
    anchors = stretches.select(F.shiftrightunsigned("anchor", 16).alias("anchor"))
    anchors = anchors.sample(share, seed=11) if share < 1 else anchors
    often = anchors.groupBy("anchor").count().where(F.col("count") > share * most).orderBy(F.desc("count"), "anchor")
    rows = sorted(tuple(r) for r in often.limit(COMMON).collect())
    found, counts = (np.array([r[n] for r in rows], np.int64) for n in (0, 1))
    return Common(found.view(np.uint64), np.minimum(np.ceil(counts / share / most).astype(np.int64), 1 << 16))


def _compared(stretches: DataFrame, length: int, common: Common) -> DataFrame:
    """Windows of equal anchors compared in one task: ``anchor, id, body, start, stop, windows``.

    A row with a ``stop`` has words that lie in windows with an earlier equal.  Rows without one are the first
    windows that a task has seen of a common anchor; the window is part of their new anchor.
    """
    names = ["anchor", "id", "body", "start", "stop", "windows"]

    def compare(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        anchors = table["anchor"].to_numpy()
        _, group, times = np.unique(anchors, return_inverse=True, return_counts=True)
        shared = common.parts_of(anchors) > 0
        wanted = (times[group] > 1) | shared
        table, group, shared, anchors = table.filter(pa.array(wanted)), group[wanted], shared[wanted], anchors[wanted]
        data = table["windows"].to_pylist()
        counts = np.array([len(x) // 6 for x in data], np.int64)
        wide = np.zeros((int(counts.sum()), 8), np.uint8)
        wide[:, :6] = np.frombuffer(b"".join(data), np.uint8).reshape(-1, 6)
        windows, row = wide.view(np.uint64).ravel(), np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = table["start"].to_numpy()[row] + place
        ids = table["id"].to_numpy()[row]
        order = np.lexsort((starts, ids, windows, group[row]))
        same = (np.diff(windows[order]) == 0) & (np.diff(group[row][order]) == 0)
        new = np.concatenate([[True], ~same])[: len(order)]
        firsts = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
        later = np.zeros(len(order), bool)
        later[order] = (ids[firsts] < ids[order]) | (starts[firsts] < starts[order])
        at = np.flatnonzero(later)
        begin = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(row[at]) != 0)])[: len(at)]
        first, last = at[begin], at[np.concatenate([begin[1:], [True]])[: len(at)]]
        open_ = np.flatnonzero(~later & shared[row])
        tops = anchors.view(np.uint64)[row[open_]] >> np.uint64(16)
        keys = mixed_bits(windows[open_] ^ mixed_bits(tops)).view(np.int64)
        of = pa.array(np.concatenate([row[first], row[open_]]))
        stops = pa.array(np.concatenate([starts[last] + length, np.zeros(len(open_))]), pa.int32(), mask=np.arange(len(of)) >= len(first))
        hashes = [None] * len(first) + [wide[n, :6].tobytes() for n in open_.tolist()]
        columns = [pa.array(np.concatenate([np.zeros(len(first), np.int64), keys]))]
        columns += [table[c].combine_chunks().take(of) for c in ("id", "body")]
        columns += [pa.array(np.concatenate([starts[first], starts[open_]]), pa.int32()), stops, pa.array(hashes, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []  # of an anchor that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            anchors = batch.column("anchor").to_numpy()
            last = int(np.searchsorted(anchors, anchors[-1]))
            if last or rest and rest[-1].column("anchor")[0].as_py() != anchors[0]:
                yield compare([*rest, batch.slice(0, last)])
                rest = []
            rest.append(batch.slice(last))
        if rest:
            yield compare(rest)

    sorted_rows = stretches.repartition("anchor").sortWithinPartitions("anchor")
    return sorted_rows.mapInArrow(meet, "anchor long, id long, body long, start int, stop int, windows binary")


def _later_copies(docs: DataFrame, length: int, most: int) -> DataFrame:
    """Words that lie in a window with an earlier equal: ``id, body, start, stop``."""
    common = common_anchors(_stretches(docs, length), most)
    found = stored(_compared(_stretches(docs, length, common), length, common), "passages")
    firsts = found.where("stop is null").drop("stop")
    return found.unionByName(_compared(firsts, length, NONE)).where("stop is not null").select("id", "body", "start", "stop")


def without_repeats(
    docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text", most: int = MEET
) -> DataFrame:
    """Remove every word in a window of ``length`` words that also starts earlier.

    Earlier means a smaller id, or a smaller place in the same document; windows are
    judged on the texts as given.  Returns ``doc_id, n_words, n_removed`` and ``text``,
    the words that are left, joined by one space.  Null texts have no words, null ids
    sort first, and rows with equal ids don't remove each other's words at equal places.
    ``most`` bounds the stretches of one anchor that a task compares, not the result.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    body = F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("body")
    rows = docs.select(key.alias("id"), body, F.coalesce(text_col, F.lit("")).alias("text"))
    # Copies of a row have the same spans, which count once.
    spans = _later_copies(rows, length, most).groupBy("id", "body").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    spans = spans.select("id", "body", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            out = []
            starts, stops = batch.column("starts"), batch.column("stops")
            for i, (doc, text) in enumerate(zip(batch.column("id").to_pylist(), texts_of(batch, "text"))):
                words = kept = text.split()
                if starts[i].is_valid:
                    begun = np.bincount(starts[i].values.to_numpy(), minlength=len(words) + 1)
                    ended = np.bincount(stops[i].values.to_numpy(), minlength=len(words) + 1)
                    left = np.flatnonzero(np.cumsum(begun - ended)[:-1] == 0).tolist()
                    kept = [words[k] for k in left]
                out.append((None if doc == -(1 << 63) else doc, len(words), len(words) - len(kept), b" ".join(kept)))
            ids, counts, removed, texts = zip(*out)
            columns = [pa.array(x, pa.int64()) for x in (ids, counts, removed)] + [pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])

    joined = rows.join(spans, ["id", "body"], "left")
    return joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_words, n_removed`` and the SHA-256 of the words that are left."""
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
