"""Near-duplicate documents by SetSketch registers.

A register holds the smallest value that one hash function gives to the members of a set,
as a whole number on a logarithmic scale.  Registers of a union are the larger ones of its
parts, and two sets agree in a register about as often as their similarity says.  Sets that
agree in a whole band of registers are candidates.  How many registers are larger, smaller
and equal gives the likeliest similarity of two sets of known sizes; pairs that it does not
rule out are confirmed on their full sets.

Equal sets are represented by one of them.  The sets of a band value first meet the one
that is most like all of them, which makes a group of similar sets one component.  Only
band values that several components share are left then; their members are compared across
components.  A large group of sets just below the threshold has many such pairs, so a sample
of their members settles nearly all of them on the spot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.llm.common import runs, small_batches, stored, texts_of
from matweave.llm.components import component_roots
from matweave.llm.hashing import byte_codes, mixed_bits, word_hashes

REGISTERS = 256
#: Registers in a band: a pair of similarity 0.85 misses all 32 bands once in 100,000 times.
BAND = 8
#: The scale's base.  A register's value is 20 for a smallest hash of 1 and grows by 1 for each factor below.
BASE = 1.2
#: Estimates spread by about 0.022 around the similarity; pairs this far below the threshold are ruled out.
MARGIN = 0.1
#: Members in a set's sample.  Smaller sets are known whole; for larger ones the sample's similarity spreads by 0.016.
SAMPLE = 512
#: Sets of one band value that a task compares with as many others.
BLOCK = 1000

_CODES = byte_codes(b" \t\n\v\f\r", lower=True)
_FACTORS = np.random.default_rng(13).integers(0, 1 << 31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_hashes(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's runs of ``length`` words (fewer words: all as one), and their numbers."""
    words, counts = word_hashes(texts, _CODES)
    made = np.maximum(counts - length + 1, np.minimum(counts, 1))
    sizes = np.repeat(np.minimum(counts, length), made)
    first = runs(np.cumsum(counts) - counts, made)
    words = np.concatenate([words, np.zeros(length, np.uint64)])
    found = sizes.astype(np.uint64)
    for k in range(length):
        found = found * np.uint64(0x9E3779B97F4A7C15) + np.where(k < sizes, words[first + k], np.uint64(0))
    return mixed_bits(found), made


def registers(members: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A row of registers for each run of ``counts`` (at least 1) members' 64-bit hashes."""
    short = (members >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(counts) - counts
    lowest = np.stack([np.minimum.reduceat(short * factor, starts) for factor in _FACTORS], axis=1)
    # The smallest of n uniform values stands for that of n exponential ones.
    values = -np.log1p(-(lowest + 0.5) / 2.0**32)
    return np.clip(np.floor(21 - np.log(values) / np.log(BASE)), 0, 255).astype(np.uint8)


def likeliest_similarity(larger: np.ndarray, smaller: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that best explains in how many registers the first set is larger or smaller."""
    share = (sizes / (sizes + other_sizes))[:, None]
    tried = np.linspace(0, 1, 101)[None, :] * np.minimum(share / (1 - share), (1 - share) / share)

    def chance(x: np.ndarray) -> np.ndarray:  # that a register is larger, if the set alone has the part x of the union
        return np.clip(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    up, down = chance(share - (1 - share) * tried), chance(1 - share - share * tried)
    equal = np.clip(1 - up - down, 1e-9, 1)
    rest = REGISTERS - larger - smaller
    likelihood = larger[:, None] * np.log(up) + smaller[:, None] * np.log(down) + rest[:, None] * np.log(equal)
    return np.take_along_axis(tried, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def may_reach(least: float, x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets can have the similarity ``least``, by the samples of their members.

    A sample has the ``SAMPLE`` smallest members of a set, sorted.  Up to the end of the shorter-reaching one, both
    sets and so their union are known in full.
    """
    ends = [s[-1] for s in (x, y) if len(s) == SAMPLE]
    if ends:
        x, y = x[x <= min(ends)], y[y <= min(ends)]
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both >= (least - (0.07 if ends else 0.01)) * (len(x) + len(y) - both)


def sketches(docs: DataFrame, length: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id, version`` (hash of the text), ``n_shingles``, ``members`` (digest of the set) and ``sketch``.

    Letters A-Z count as a-z, and words are split at ASCII white space.  Texts without words have no members
    and no sketch.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, made = shingle_hashes(texts_of(batch, "text"), length)
            sets = [np.unique(s) for s in np.split(hashes, np.cumsum(made)[:-1])]
            some = np.flatnonzero(made)
            rows: list[bytes | None] = [None] * len(made)
            if len(some):
                for n, row in zip(some.tolist(), registers(hashes, made[some])):
                    rows[n] = row.tobytes()
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            columns = [batch.column("id"), batch.column("version"), pa.array([len(s) for s in sets], pa.int64())]
            columns += [pa.array(digests, pa.binary()), pa.array(rows, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "version", "n_shingles", "members", "sketch"])

    return _rows(docs, id_col, text_col).mapInArrow(
        sketch, "doc_id long, version long, n_shingles long, members binary, sketch binary"
    )


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(text_col, F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))


def _full_sets(ends: DataFrame, nodes: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Of each ``node`` in ``ends``: the sorted 64-bit hashes of its shingles as ``members``, and their 32-bit ``sample``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, made = shingle_hashes(texts_of(batch, "text"), length)
            sets = [np.unique(s) for s in np.split(hashes, np.cumsum(made)[:-1])]
            samples = [(s[:SAMPLE] >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets]
            columns = [batch.column("node"), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(samples, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "members", "sample"])

    wanted = nodes.select("node", F.col("doc_id").alias("id"), "version").join(ends.distinct(), "node", "left_semi")
    texts = docs.join(wanted, docs["id"].eqNullSafe(wanted["id"]) & (docs["version"] == wanted["version"]))
    # Repeated rows have one text, so any of them serves.
    sets = texts.select("node", "text").mapInArrow(collect, "node long, members binary, sample binary")
    return stored(sets.dropDuplicates(["node"]), "full_sets")


def _on_both(pairs: DataFrame, of: DataFrame, column: str) -> DataFrame:
    """``a, b`` with ``column`` of both as ``x`` and ``y``."""
    x, y = (of.select(F.col("node").alias(end), F.col(column).alias(name)) for end, name in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets share at least ``percent`` in a hundred of their members."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                alike.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return stored(_on_both(pairs, sets, "members").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"), "links")


def _candidates(rows: DataFrame, prints: DataFrame, least: float, hubs: bool) -> DataFrame:
    """Pairs ``a, b`` of different components that share a band value and that their registers do not rule out.

    ``rows``: ``key, band, node, root``; ``prints``: ``node, n_shingles, sketch, sample``.  The sets of a frequent value are
    dealt into blocks.  With ``hubs``, one set of each block, the closest to its middle, is compared with the others;
    otherwise each task compares all of two blocks, sets that share several bands are compared in the first, and
    samples rule out further pairs.  So no task gets all of a value.
    """
    blocks = rows.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node", "key"), F.col("blocks"))
    others = F.array(own) if hubs else F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)
    cells = F.transform(others, lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    columns = [F.explode(cells).alias("cell"), own.alias("block"), "band", "node", "root", "n_shingles", "sketch", "sample"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            regs = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
            node, root, sizes, block = (table[c].to_numpy() for c in ("node", "root", "n_shingles", "block"))
            cell = table["cell"].combine_chunks()
            i, j, band = cell.field("i")[0].as_py(), cell.field("j")[0].as_py(), table["band"][0].as_py()
            samples = [np.frombuffer(s or b"", np.uint32) for s in table["sample"].to_pylist()]
            middle = np.sort(regs, axis=0)[len(regs) // 2]
            tried = [int((regs == middle).sum(axis=1).argmax())] if hubs else np.flatnonzero(block == i).tolist()
            found = []
            for n in tried:
                near = (root != root[n]) & (block == j) & (hubs | (node > node[n]) | (i != j))
                near &= np.minimum(sizes, sizes[n]) >= least * np.maximum(sizes, sizes[n])
                near = np.flatnonzero(near)
                if not hubs:
                    shared = (regs[near] == regs[n]).reshape(len(near), REGISTERS // BAND, BAND).all(axis=2)
                    near = near[shared.argmax(axis=1) == band]
                up, down = (regs[n] > regs[near]).sum(axis=1), (regs[n] < regs[near]).sum(axis=1)
                near = near[likeliest_similarity(up, down, np.full(len(near), sizes[n]), sizes[near]) >= least - MARGIN]
                if not hubs:
                    near = near[np.array([may_reach(least, samples[n], samples[m]) for m in near.tolist()], bool)]
                found.append(np.stack([np.full(len(near), node[n]), node[near]]))
            a, b = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    dealt = rows.join(blocks, "key").join(prints, "node").select("key", *columns)
    sorted_rows = dealt.repartition("key", "cell").sortWithinPartitions("key", "cell")
    return sorted_rows.mapInArrow(compare, "a long, b long").distinct()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each key and cell of sorted batches."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        cell = batch.column("cell")
        keys = np.stack([batch.column("key").to_numpy(), cell.field("i").to_numpy(), cell.field("j").to_numpy()])
        cuts = [0, *(np.flatnonzero((np.diff(keys, axis=1) != 0).any(axis=0)) + 1).tolist(), len(batch)]
        for start, stop in zip(cuts, cuts[1:]):
            if rest and tuple(keys[:, start]) != last:
                yield pa.Table.from_batches(rest)
                rest = []
            last = tuple(keys[:, start])
            rest.append(batch.slice(start, stop - start))
    if rest:
        yield pa.Table.from_batches(rest)


def near_duplicates(
    docs: DataFrame, percent: int = 85, length: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Two texts are linked if their sets of ``length``-word shingles have at least ``percent`` in a hundred of
    their joint members in common.  ``component_id`` is the smallest id that is reachable over links; the row
    of that id is kept.  Texts without words are linked with nothing.  Rows with equal ids stay rows of their
    own; rows without an id are linked like others, give no component an id, and are never kept.
    """
    least = percent / 100
    rows = _rows(docs, id_col, text_col)
    prints = stored(sketches(docs, length, id_col, text_col), "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")).alias("first")
    sets = prints.where("n_shingles > 0").groupBy("members", "n_shingles", "sketch").agg(first)
    nodes = stored(
        sets.select(F.monotonically_increasing_id().alias("node"), "first.doc_id", "first.version", "n_shingles", "members", "sketch"),
        "distinct_sets",
    )
    band = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda k: F.xxhash64(k, F.substring("sketch", k * BAND + 1, F.lit(BAND))))
    bands = stored(nodes.select("node", F.posexplode(band).alias("band", "key")), "bands")
    shared = bands.groupBy("key").agg(F.count("*").alias("times")).where("times > 1").select("key")
    met = stored(bands.join(shared, "key", "left_semi"), "shared_bands")
    prints_of = nodes.select("node", "n_shingles", "sketch", F.lit(None).cast("binary").alias("sample"))
    pairs = stored(_candidates(met.withColumn("root", F.col("node")), prints_of, least, hubs=True), "likely_pairs")
    sets = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), nodes, rows, length)
    links = _confirmed(pairs, sets, percent)

    roots = component_roots(links)
    placed = stored(met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed")
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    apart = stored(placed.join(mixed, "key", "left_semi"), "mixed_bands")
    sets = _full_sets(apart.select("node"), nodes, rows, length)
    sampled = nodes.select("node", "n_shingles", "sketch").join(sets.select("node", "sample"), "node")
    pairs = stored(_candidates(apart, sampled, least, hubs=False), "likely_pairs")
    links = links.unionByName(_confirmed(pairs, sets, percent))

    roots = component_roots(links)
    members = nodes.select("node", "members", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = members.join(lowest, "root").select("members", "component_id")
    found = prints.select("doc_id", "n_shingles", "members").join(classes, "members", "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    found = found.select("doc_id", "n_shingles", own.alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
