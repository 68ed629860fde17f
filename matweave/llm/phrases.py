"""Document fingerprints from the phrases of a Lempel-Ziv parse.

The parse reads a text once and ends a phrase as soon as it is new, so texts that
compress well together share phrases.  A fingerprint holds the smallest hashes of a
text's phrases; two fingerprints give an estimate of the share of phrases that both
texts have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from matweave.llm.common import small_batches

#: Hashes in a fingerprint; estimates are off by about 1 / sqrt(HASHES) at most.
HASHES = 64


def parse(text: str, known: set[str], phrase: str = "") -> tuple[list[str], str]:
    """Phrases of ``text`` that aren't in ``known`` yet (and now are), and the begun last one."""
    found = []
    for letter in text:
        phrase += letter
        if phrase not in known:
            known.add(phrase)
            found.append(phrase)
            phrase = ""
    return found, phrase


def smallest(phrases: list[str]) -> np.ndarray:
    """The smallest 32-bit hashes of the phrases, ascending."""
    hashes = np.fromiter(map(xxh32_intdigest, phrases), np.uint32, len(phrases))
    hashes.sort()
    return np.unique(hashes[: 2 * HASHES])[:HASHES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases among all phrases of two texts; 1 for two empty texts."""
    union = np.union1d(a, b)[:HASHES]
    return float((np.isin(union, a) & np.isin(union, b)).mean()) if len(union) else 1.0


def written(hashes: np.ndarray) -> str:
    """A fingerprint as text: eight hexadecimal digits for each hash."""
    return hashes.astype(">u4").tobytes().hex()


def in_order_with_next(docs: DataFrame) -> DataFrame:
    """Rows ``id, text`` in ascending order within partitions, each followed by its successor.

    The last document of a partition is followed by a copy of the next partition's
    first one, marked ``guest``; after the last document comes the first again.  Only
    ids decide where partitions begin; each text is moved once.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce("id", F.lit(-(1 << 63))).alias("key"), "id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = docs.agg(F.percentile_approx("key", [i / n for i in range(1, n)] or [0.5], 10 * n)).first()[0] or []
    cuts = sorted(set(cuts))
    slot = F.size(F.filter(F.lit(cuts) if cuts else F.array().cast("array<long>"), lambda c: c <= F.col("key")))
    docs = docs.withColumn("slot", slot)
    heads = sorted(tuple(r) for r in docs.groupBy("slot").agg(F.min("key")).collect())  # one row a partition
    before = dict(zip([key for _, key in heads], [s for s, _ in heads[-1:] + heads[:-1]]))
    firsts = docs.where(F.col("key").isin(list(before))).groupBy("key", "id").agg(F.min("text").alias("text"))
    places = spark.createDataFrame(list(before.items()), "key long, slot int")
    guests = firsts.join(F.broadcast(places), "key").withColumn("guest", F.lit(True))
    rows = docs.withColumn("guest", F.lit(False)).unionByName(guests)
    placed = rows.repartitionById(len(cuts) + 1, F.col("slot")).sortWithinPartitions("guest", "key", "text")
    return placed.select("id", "text", "guest")


def phrase_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of their edited versions, and how alike they are.

    In an edited text the last quarter is replaced by as many characters from the
    beginning of the next document in id order.  Null texts are empty.  Per document:
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited``
    and ``near_next``, the likeness to the next document.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in small_batches(batches, "text"):
            out = []
            ids, texts, guests = (batch.column(x).to_pylist() for x in ("id", "text", "guest"))
            for doc, text, guest in zip(ids, texts, guests):
                kept, known = len(text) - len(text) // 4, set()
                head, begun = parse(text[:kept], known)
                tail, _ = parse(text[kept:], known, begun)
                head = smallest(head)
                own = np.union1d(head, smallest(tail))[:HASHES]
                if last:
                    before, start, known_before, begun_before, head_before, print_before = last
                    quarter = len(before) // 4
                    edited = before[: len(before) - quarter] + text[:quarter]
                    more, _ = parse(text[:quarter], known_before, begun_before)
                    other = np.union1d(head_before, smallest(more))[:HASHES]
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    out.append(
                        (start, len(before), digest, written(print_before), written(other))
                        + (likeness(print_before, other), likeness(print_before, own))
                    )
                known.difference_update(tail)
                last = None if guest else (text, doc, known, begun, head, own)
            if out:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    rows = in_order_with_next(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string"
    return rows.mapInArrow(prints, kinds + ", near_edited double, near_next double")
