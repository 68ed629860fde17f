"""Near-duplicate documents by SimHash and an index of fingerprint bytes.

Two 64-bit fingerprints that differ in at most three bits agree in at least five
of their eight bytes.  The index posts each fingerprint under groups of four byte
positions.  The fourteen groups are chosen so that, whichever three positions
differ, one group lies wholly outside them; so each similar pair meets in the
index.  Pairs that meet count their equal bytes, those with fewer than the
guaranteed number are dropped, and the bits of the rest are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.llm.common import small_batches, stored, texts_of
from matweave.llm.components import component_roots

#: Four of eight byte positions whose numbers cancel under exclusive or: any three
#: positions lie in exactly one group, and the rest of the positions form another.
GROUPS = [g for g in combinations(range(8), 4) if g[0] ^ g[1] ^ g[2] ^ g[3] == 0]
#: Postings of up to this many fingerprints are compared directly; larger ones are split by a further byte.
DIRECT = 1024


def _majorities(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits that are set in over half of them."""
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    ends = np.cumsum(counts[some])
    starts = ends - counts[some]
    # Eight one-byte counters lie in a 64-bit word; a byte holds sums of up to 255.
    blocks = -(-counts[some] // 255)
    first = np.cumsum(blocks) - blocks
    cuts = np.repeat(starts - 255 * first, blocks) + 255 * np.arange(blocks.sum())
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, cuts).view(np.uint8).reshape(-1, 8)
        totals = np.add.reduceat(sums, first, axis=0, dtype=np.int64)
        ones = (2 * totals > counts[some, None]).astype(np.uint8)
        out[some] |= np.ascontiguousarray(ones).view(np.uint64).ravel() << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint``: 64-bit SimHash of each whole text's word shingles.

    Letters A-Z count as a-z, words are split at ASCII white space, and every
    shingle counts as often as it occurs.  A text with fewer words has one shingle
    of all of them; an empty or null text has the fingerprint zero.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in small_batches(batches, "text"):
            counts, hashes = [], []
            for text in texts_of(batch, "text"):
                words = text.lower().split()  # bytes: ASCII letters and white space only
                runs = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words] if words else []
                found = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
                hashes.append(found)
                counts.append(len(found))
            prints = _majorities(np.concatenate(hashes), np.array(counts)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints)], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(prints, "doc_id long, fingerprint long")


def _stars(found: np.ndarray, most: int, free: tuple[int, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the similar ones of distinct fingerprints, each to the first of its cluster.

    ``free``: byte positions in which they may differ.
    """
    if len(found) > DIRECT and len(free) > most:  # one more byte must agree
        out = []
        for k in free:
            byte = (found >> np.uint64(8 * k)) & np.uint64(255)
            order = np.argsort(byte, kind="stable")
            for own in np.split(found[order], np.flatnonzero(np.diff(byte[order])) + 1):
                out += _stars(own, most, tuple(x for x in free if x != k)) if len(own) > 1 else []
        return out
    out = []
    while len(found) > 1:
        root, found = found[0], found[1:]
        front = [root]
        while front and len(found):
            apart = found ^ front.pop()
            alike = np.count_nonzero(apart.view(np.uint8).reshape(-1, 8) == 0, axis=1) >= 8 - most
            near = alike & (np.bitwise_count(apart) <= most)
            if near.any():
                out.append((found[near], np.full(near.sum(), root)))
                front += list(found[near])
                found = found[~near]
    return out


def similar_links(prints: DataFrame, most: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at up to ``most`` (0 to 3) differing bits.

    Clusters are linked as stars, so links grow with the number of fingerprints,
    not with the pairs in a cluster.
    """
    if not 0 <= most <= 3:
        raise ValueError("the index finds pairs with at most 3 differing bits")

    def byte(k: int, at: int):
        return F.shiftleft(F.shiftrightunsigned("fingerprint", 8 * k).bitwiseAND(F.lit(255)), 8 * at)

    keys = [
        byte(g[0], 0).bitwiseOR(byte(g[1], 1)).bitwiseOR(byte(g[2], 2)).bitwiseOR(byte(g[3], 3)).bitwiseOR(
            F.lit(n << 32).cast("long")
        )
        for n, g in enumerate(GROUPS)
    ]
    index = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*keys)).alias("posting"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(keys)]])
            some = np.flatnonzero(ends - starts > 1)
            stars = []
            for s, e in zip(starts[some], ends[some]):
                free = tuple(x for x in range(8) if x not in GROUPS[int(keys[s] >> 32)])
                stars += _stars(found[s:e], most, free)
            a, b = (np.concatenate([np.empty(0, np.uint64), *x]).view(np.int64) for x in (zip(*stars) if stars else ([], [])))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        rest: list[tuple[np.ndarray, np.ndarray]] = []  # of a posting that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column("posting").to_numpy()
            found = batch.column("fingerprint").to_numpy().view(np.uint64)
            last = int(np.searchsorted(keys, keys[-1]))
            if last or rest and rest[-1][0][0] != keys[0]:
                whole = [*rest, (keys[:last], found[:last])]
                yield links(*(np.concatenate(x) for x in zip(*whole)))
                rest = []
            rest.append((keys[last:], found[last:]))
        if rest:
            yield links(*(np.concatenate(x) for x in zip(*rest)))

    return index.repartition("posting").sortWithinPartitions("posting").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, most: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` is written in hexadecimal; ``component_id`` is the smallest id
    that is reachable over fingerprints with at most ``most`` differing bits.
    Empty texts share the fingerprint zero and link like others.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = component_roots(similar_links(prints, most))
    members = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = members.join(lowest, "root").select("fingerprint", "component_id")
    found = prints.join(classes, "fingerprint")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
