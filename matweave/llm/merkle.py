"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

The rows of each group are the leaves of a tree; the groups' roots are the leaves of a
last tree, whose root stands for the whole dataset.  Every node is labelled with the
interval of leaf ranks it covers.  Nodes of one level cover intervals of one width, so a
node's parent is found by an equality of interval numbers, one level at a time; within
the parent's interval, whatever the node does not cover belongs to its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matweave.llm.common import stored

#: Consecutive nodes under one parent.
FANOUT = 3


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values: each as its UTF-8 length, a colon and the text, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _with_intervals(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``lo, hi``, the interval of a leaf's rank in its tree, and ``size``, the tree's leaves.

    Rows are dealt by ranges of tree and order, so a large tree spreads over many tasks;
    only each range's numbers of leaves are added up in one place for each tree.
    """
    placed = stored(leaves.repartitionByRange("tree", *order).withColumn("_range", F.spark_partition_id()), "leaves")
    counts = placed.groupBy(F.col("_range").alias("_of"), F.col("tree").alias("_tree")).agg(F.count("*").alias("_rows"))
    tree = Window.partitionBy("_tree")
    earlier = tree.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.withColumns(
        {"_base": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)), "size": F.sum("_rows").over(tree)}
    )
    place = F.row_number().over(Window.partitionBy("_range", "tree").orderBy(*order))
    found = placed.withColumn("_place", place).join(bases, (F.col("_range") == F.col("_of")) & (F.col("tree") == F.col("_tree")))
    hi = F.col("_base") + F.col("_place")
    return found.withColumns({"lo": hi - 1, "hi": hi}).drop("_range", "_of", "_tree", "_rows", "_base", "_place")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes above the leaves, level by level: ``tree, size, lo, hi, children, digest``."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, width = [], 1
    below = leaves.select("tree", "size", "lo", "hi", "digest")
    while width < largest:
        width *= FANOUT
        child = F.struct("lo", "hi", "digest")
        up = below.where("hi - lo < size").groupBy("tree", "size", F.expr(f"lo div {width}").alias("_at"))
        up = up.agg(F.sort_array(F.collect_list(child)).alias("children"))  # at most FANOUT
        below = stored(
            up.select(
                "tree",
                "size",
                F.col("children")[0]["lo"].alias("lo"),
                F.array_max("children.hi").alias("hi"),
                "children",
                F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
            ),
            "nodes",
        )
        levels.append(below)
    return levels


def _with_paths(leaves: DataFrame, levels: list[DataFrame], above: DataFrame | None) -> DataFrame:
    """Add ``top``, the digest of a leaf's tree, and ``path``: from the leaf up, its siblings' digests.

    ``path`` holds for each level the digests to the left and to the right, joined.  ``above`` goes on
    from each tree's top: columns ``tree``, ``path`` and any others, which the leaves get too.
    """
    if above is None:
        above = leaves.select("tree").distinct().withColumn("path", F.expr("cast(array() as array<struct<l:string,r:string>>)"))
    above = above.withColumnRenamed("tree", "_tree")
    extra = [c for c in above.columns if c != "_tree"]
    parents = None
    for level in range(len(levels), -1, -1):
        nodes = levels[level - 1] if level else leaves
        tops = nodes.where("hi - lo = size").join(above, F.col("tree") == F.col("_tree")).drop("_tree")
        found = tops.withColumn("top", F.col("digest"))
        if parents is not None:
            number = F.expr(f"lo div {FANOUT ** (level + 1)}")
            up = parents.select(
                F.col("tree").alias("_tree"), number.alias("_at"), F.col("children").alias("_family"), "top", *extra
            )
            inner = nodes.where("hi - lo < size").join(up, (F.col("tree") == F.col("_tree")) & (number == F.col("_at")))
            sides = F.struct(
                F.array_join(F.expr("filter(_family, c -> c.hi <= lo).digest"), "").alias("l"),
                F.array_join(F.expr("filter(_family, c -> c.lo >= hi).digest"), "").alias("r"),
            )
            inner = inner.withColumn("path", F.concat(F.array(sides), "path")).drop("_tree", "_at", "_family")
            found = found.unionByName(inner)
        parents = found
    return parents


def manifest(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows with columns ``tree`` and ``digest``.

    Leaves are sorted by ``order`` (nulls first) within their ``tree`` (a text that isn't null), trees by
    name.  While a tree has several nodes, every ``FANOUT`` consecutive ones get a parent: the SHA-256 of
    their digests.  A lone leaf is its tree's root.  No rows give no rows.
    """
    leaves = stored(_with_intervals(rows, order), "ranked")
    levels = _levels(leaves)
    tops = [nodes.where("hi - lo = size").select("tree", "digest") for nodes in [leaves, *levels]]
    roots = tops[0]
    for more in tops[1:]:
        roots = roots.unionByName(more)
    trees = roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    trees = stored(_with_intervals(trees, ["name"]), "trees")
    placed = _with_paths(trees, _levels(trees), None)
    above = placed.select(F.col("name").alias("tree"), "path", F.col("top").alias("root"))
    found = _with_paths(leaves, levels, stored(above, "tree_paths"))
    return found.withColumnRenamed("top", "subroot").drop("lo", "hi", "size")


def folded(digest: str | Column, path: str | Column = "path") -> Column:
    """The root that a row's digest leads to along its path; it differs if the row has changed."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda own, side: F.sha2(F.concat(side["l"], own, side["r"]), 256))


def proof_report(docs: DataFrame) -> DataFrame:
    """A manifest of ``docs`` by source, tried on texts of which half have lost their line breaks.

    Returns per document its digest (``leaf``), its source's and the dataset's root, the SHA-256 of its
    siblings' digests up to the root, and the root that the tried text leads to, with ``verified`` if
    that is the dataset's.  The tried half has ids whose decimal CRC-32 is even.  A null source is a
    group of its own, the first; rows with equal ids are ordered by their digests, and null ids come
    first and are never changed.  Further columns don't count.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    tried = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        row_digest(*fields, "text").alias("digest"),
        row_digest(*fields, tried).alias("tried"),
        F.monotonically_increasing_id().alias("row"),
    )
    found = manifest(stored(rows, "digests"), ["doc_id", "digest", "row"])
    siblings = F.array_join(F.transform("path", lambda side: F.concat(side["l"], side["r"])), "")
    return found.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded("tried").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
