"""Sparse matrix products: join on the inner index, multiply, sum per cell.

``C[i, j] = sum_k A[i, k] * B[k, j]`` is an equi-join of the entries of A and B
on ``k`` followed by a grouped sum on ``(i, j)``.  Spark plans this as one
shuffle per side on ``k`` (or a broadcast when a side is small), a fused
join-multiply-partial-sum stage, and one shuffle of partial sums on ``(i, j)``.

The work of a product follows the number of partial products at each inner
index, ``m_k * n_k``, not the input size.  One inner index can hold a large
share of all entries (a hot column), which would put all of its pairs in one
task.  :func:`skew_join` therefore estimates each key's rows first (from a
small sample, since only keys near the per-task budget matter) and splits heavy
keys into a grid of salted buckets: the rows of a heavy key on each side are
spread over ``s_left`` and ``s_right`` buckets by a deterministic hash, and each
row is copied to the buckets of the other side it must meet, so every pair is
formed exactly once.  Light keys get a single bucket and are not copied.  The
table of heavy keys is bounded by ``max_hot_keys``, so broadcasting it is safe;
keys beyond the bound simply take the unsalted path, which is still exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matweave.functions.parsing import positive_zero
from matweave.operators.blocks import block_cells
from matweave.session import work_root


#: From this size on, a product or sum of two values may leave the range of doubles.
HUGE = 1e140
#: Most tasks that the terms of one product are dealt to.
MAX_TASKS = 20_000


@dataclass(frozen=True)
class SkewPolicy:
    """When and how finely a join key is split across tasks.

    A key is heavy when one side has more than ``rows_per_task`` rows for it or
    it produces more than ``pairs_per_task`` pairs.  A heavy key's rows are
    split so that each task receives about ``rows_per_task`` rows per side and
    forms about ``pairs_per_task`` pairs, with at most ``max_splits`` buckets
    per side.  ``max_hot_keys`` bounds the broadcast table of heavy keys.
    """

    rows_per_task: int = 100_000
    pairs_per_task: int = 4_000_000
    max_splits: int = 4096
    max_hot_keys: int = 20_000
    enabled: bool = True
    #: Most terms of a product that one task sums into cells.
    terms_per_task: int = 1_000_000
    #: Most terms of a block of rows in a large product.  A row with more is not kept in one task.
    #: A block's task holds up to one copied entry for each term.
    terms_per_block: int = 4_000_000
    #: Expected sampled rows of a key at the heavy threshold; keys are counted
    #: on a sample of fraction ``min(1, sample_hits / rows_per_task)``.
    sample_hits: int = 1000
    seed: int = 29

    @property
    def sample_fraction(self) -> float:
        return min(1.0, self.sample_hits / self.rows_per_task)


DEFAULT_POLICY = SkewPolicy()


def key_counts(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Per join key: rows on the left, rows on the right and pairs formed.

    Columns ``k``, ``left_rows``, ``right_rows``, ``pairs``.  Both sides' keys go
    through one aggregation over their union, combined per task before a single
    shuffle.
    """
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    keys = left.select(F.col(left_key).alias("k"), one.alias("l"), zero.alias("r")).unionByName(
        right.select(F.col(right_key).alias("k"), zero.alias("l"), one.alias("r"))
    )
    counted = keys.groupBy("k").agg(F.sum("l").alias("left_rows"), F.sum("r").alias("right_rows"))
    return counted.withColumn("pairs", F.col("left_rows") * F.col("right_rows"))


def _sampled_counts(left: DataFrame, right: DataFrame, left_key: str, right_key: str, policy: SkewPolicy) -> DataFrame:
    """Per-key row counts estimated from a Bernoulli sample of both sides.

    Only keys near or above ``rows_per_task`` rows matter for splitting, and
    at the default fraction such a key has about ``sample_hits`` sampled rows,
    so its estimate is within a few percent.  Counting a sample instead of every
    row keeps this pass from shuffling one row per distinct key and task when
    keys are many.  A key may have rows on a side without any in the sample; it
    counts as one sampled row there, so a hot key that meets few partners is still
    split by its pairs.  Bucket counts only spread work: any estimate gives the
    exact join.
    """
    f = policy.sample_fraction
    if f >= 1.0:
        return key_counts(left, right, left_key, right_key)
    ls = left.select(left_key).sample(fraction=f, seed=policy.seed)
    rs = right.select(right_key).sample(fraction=f, seed=policy.seed + 1)
    counts = key_counts(ls, rs, left_key, right_key)
    scale = F.lit(1.0 / f)
    est_l = F.round(F.greatest("left_rows", F.lit(1)) * scale).cast("bigint")
    est_r = F.round(F.greatest("right_rows", F.lit(1)) * scale).cast("bigint")
    return counts.select("k", est_l.alias("left_rows"), est_r.alias("right_rows"), (est_l * est_r).alias("pairs"))


def _heavy_keys(counts: DataFrame, policy: SkewPolicy, split_right: bool) -> DataFrame:
    """Bounded table ``(_hk, _ls, _rs)`` of heavy keys and their bucket counts."""
    ln = F.col("left_rows").cast("double")
    rn = F.col("right_rows").cast("double")
    rows = float(policy.rows_per_task)
    pairs = float(policy.pairs_per_task)
    cap = F.lit(policy.max_splits)
    ls = F.least(cap, F.greatest(F.lit(1), F.ceil(ln / rows)))
    rs = F.least(cap, F.greatest(F.lit(1), F.ceil(rn / rows))) if split_right else F.lit(1)
    # Extra splits on the larger side when the pairs per bucket are still too many.
    extra = F.greatest(F.lit(1), F.ceil(ln * rn / (ls * rs * pairs)))
    left_larger = (ln >= rn) | F.lit(not split_right)
    ls2 = F.when(left_larger, F.least(cap, ls * extra)).otherwise(ls)
    rs2 = F.when(left_larger, rs).otherwise(F.least(cap, rs * extra))
    heavy = counts.where(
        (F.greatest(ln, rn) > rows) | (ln * rn > pairs)
    ).select(
        F.col("k").alias("_hk"),
        ls2.cast("int").alias("_ls"),
        rs2.cast("int").alias("_rs"),
        (ln * rn + ln + rn).alias("_weight"),
    )
    return (
        heavy.where(F.col("_hk").isNotNull())
        .orderBy(F.desc("_weight"))
        .limit(policy.max_hot_keys)
        .drop("_weight")
    )


def split_plan(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, policy: SkewPolicy = DEFAULT_POLICY
) -> DataFrame:
    """The keys :func:`skew_join` would split, with exact row and pair counts.

    Columns ``k``, ``left_rows``, ``right_rows``, ``pairs``, ``left_buckets``,
    ``right_buckets``: an inner join of exact per-key counts with the bounded
    heavy-key table computed from the same counts.
    """
    counts = key_counts(left, right, left_key, right_key)
    heavy = _heavy_keys(counts, policy, True).select(
        F.col("_hk").alias("k"), F.col("_ls").alias("left_buckets"), F.col("_rs").alias("right_buckets")
    )
    return counts.join(F.broadcast(heavy), "k")


def _spread(cols: list[str]) -> Column:
    return F.xxhash64(*[F.col(c) for c in cols])


def skew_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    policy: SkewPolicy = DEFAULT_POLICY,
    spread_left: list[str] | None = None,
    spread_right: list[str] | None = None,
    measured: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Equi-join ``left[left_key] == right[right_key]`` with heavy keys split.

    Column names of the two sides must not overlap.  ``how`` is ``inner``,
    ``left_semi`` or ``left_anti``; for the last two only the left side is split
    (every left row must still see all right rows of its key).  ``spread_*``
    name the columns hashed to pick a row's bucket; they should identify rows
    (a line id), so that many copies of one entry still spread out.  ``measured``
    holds frames with the same keys whose rows are counted instead, when the sides
    themselves are costly to compute.
    """
    cond = F.col(left_key) == F.col(right_key)
    if not policy.enabled:
        return left.join(right, cond, how)
    split_right = how == "inner"
    # At most max_hot_keys rows: safe to bring to the driver and broadcast.
    heavy_df = _heavy_keys(_sampled_counts(*(measured or (left, right)), left_key, right_key, policy), policy, split_right)
    hot = heavy_df.collect()
    if not hot:
        return left.join(right, cond, how)
    heavy = F.broadcast(left.sparkSession.createDataFrame(hot, heavy_df.schema))
    spread_left = spread_left or left.columns
    spread_right = spread_right or right.columns

    ls = F.coalesce(F.col("_ls"), F.lit(1))
    rs = F.coalesce(F.col("_rs"), F.lit(1))
    lbucket = F.pmod(_spread(spread_left), ls)
    rbucket = F.pmod(_spread(spread_right), rs)

    lsalted = (
        left.join(heavy, F.col(left_key) == F.col("_hk"), "left")
        .withColumn(
            "_lsalt",
            F.explode(F.transform(F.sequence(F.lit(0), rs - 1), lambda x: lbucket * rs + x)),
        )
        .drop("_hk", "_ls", "_rs")
    )
    rsalted = (
        right.join(heavy, F.col(right_key) == F.col("_hk"), "left")
        .withColumn(
            "_rsalt",
            F.explode(F.transform(F.sequence(F.lit(0), ls - 1), lambda y: y * rs + rbucket)),
        )
        .drop("_hk", "_ls", "_rs")
    )
    cond = (F.col(left_key) == F.col(right_key)) & (F.col("_lsalt") == F.col("_rsalt"))
    joined = lsalted.join(rsalted, cond, how)
    drop = ["_lsalt"] if how in ("left_semi", "left_anti") else ["_lsalt", "_rsalt"]
    return joined.drop(*drop)


def _as_left(a: DataFrame, id_col: str | None) -> DataFrame:
    cols = [F.col("i"), F.col("j").alias("k"), F.col("v").alias("lv")]
    if id_col:
        cols.insert(0, F.col(id_col).alias("m_line_id"))
    return a.select(*cols)


def _as_right(b: DataFrame, id_col: str | None) -> DataFrame:
    cols = [F.col("i").alias("rk"), F.col("j"), F.col("v").alias("rv")]
    if id_col:
        cols.insert(0, F.col(id_col).alias("n_line_id"))
    return b.select(*cols)


def join_pairs(
    a: DataFrame,
    b: DataFrame,
    a_id: str | None = None,
    b_id: str | None = None,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Every pair of an A entry ``(i, k, lv)`` and a B entry ``(k, j, rv)``.

    Both inputs are coordinate DataFrames with ``i``, ``j``, ``v``.  Returns
    ``i, j, k, lv, rv, term`` with ``term = lv * rv`` (IEEE arithmetic), plus
    ``m_line_id`` / ``n_line_id`` when id columns are named.  Repeated entries
    form separate pairs.
    """
    left = _as_left(a, a_id)
    right = _as_right(b, b_id)
    pairs = skew_join(
        left,
        right,
        "k",
        "rk",
        "inner",
        policy,
        spread_left=["m_line_id"] if a_id else None,
        spread_right=["n_line_id"] if b_id else None,
    )
    out = []
    if a_id:
        out.append("m_line_id")
    if b_id:
        out.append("n_line_id")
    return pairs.select(
        *out, "i", "j", "k", "lv", "rv", (F.col("lv") * F.col("rv")).alias("term")
    )


def join_inner(a: DataFrame, b: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Pairs ``(i, j, k, lv, rv)`` of A entries keyed by column and B entries keyed by row."""
    return join_pairs(a, b, policy=policy).select("i", "j", "k", "lv", "rv")


def join_outer(a: DataFrame, b: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Full outer pairs on the inner index: matched pairs plus each unmatched entry
    with nulls for the other side (null keys never match).

    Built as the inner pairs plus two anti-joins against the other side's
    distinct keys, so heavy keys are split as in :func:`join_pairs`; a plain
    full outer join cannot split a heavy key.
    """
    pairs = join_inner(a, b, policy)
    a_keys = a.select(F.col("j").alias("_ak")).where(F.col("_ak").isNotNull()).distinct()
    b_keys = b.select(F.col("i").alias("_bk")).where(F.col("_bk").isNotNull()).distinct()
    left = _as_left(a, None)
    right = _as_right(b, None)
    lone_a = skew_join(left, b_keys, "k", "_bk", "left_anti", policy).select(
        "i", F.lit(None).cast(b.schema["j"].dataType).alias("j"), "k", "lv", F.lit(None).cast("double").alias("rv")
    )
    lone_b = skew_join(right, a_keys, "rk", "_ak", "left_anti", policy).select(
        F.lit(None).cast(a.schema["i"].dataType).alias("i"), "j", F.col("rk").alias("k"),
        F.lit(None).cast("double").alias("lv"), "rv",
    )
    return pairs.unionByName(lone_a).unionByName(lone_b)


def partial_products(pairs: DataFrame) -> DataFrame:
    """Each pair's product addressed to its output cell: ``(i, j, v = lv * rv)``."""
    return pairs.select("i", "j", (F.col("lv") * F.col("rv")).alias("v"))


def sort_cells(coo: DataFrame) -> DataFrame:
    """Cells in ascending numeric ``(i, j)`` order (range-partitioned sort)."""
    return coo.orderBy("i", "j")


def sort_cells_text(coo: DataFrame) -> DataFrame:
    """Cells in the order of their text key ``i,j`` (``10,0`` before ``2,0``)."""
    key = F.concat(F.col("i").cast("string"), F.lit(","), F.col("j").cast("string"))
    return coo.orderBy(key)


def sum_cells(terms: DataFrame, value: str = "v") -> DataFrame:
    """Group by cell and sum; ``-0.0`` is reported as ``0.0``.

    An all-null group sums to null.  The sum is computed partially before the
    shuffle on ``(i, j)``.
    """
    return terms.groupBy("i", "j").agg(positive_zero(F.sum(value)).alias("v"))


def merge_copies(coo: DataFrame) -> DataFrame:
    """Entries ``(i, j, v)`` with the values of a repeated coordinate added where a product allows it.

    Values of one sign distribute over a product.  Values of different signs, zeros, NaN and
    infinities stay apart, as they may give NaN with an infinite partner; so do values from
    ``HUGE`` on, whose sum may leave the range of doubles.
    """
    huge = F.abs("v") >= HUGE  # NaN is larger than any number
    kind = F.when(huge, F.col("v").cast("double")).otherwise(F.signum("v"))
    merged = coo.groupBy("i", "j", kind.alias("_kind")).agg(F.sum("v").alias("_sum"), F.count("*").cast("int").alias("_n"))
    finite_huge = (F.abs("_kind") >= HUGE) & (F.abs("_kind") < float("inf"))
    values = F.when(finite_huge, F.array_repeat(F.col("_kind").cast(merged.schema["_sum"].dataType), F.col("_n")))
    return merged.select("i", "j", F.explode(values.otherwise(F.array("_sum"))).alias("v"))


def deal_terms(terms: DataFrame, a: DataFrame, b: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """The ``terms`` of ``A . B``, dealt by their cell ``(i, j)`` to as many tasks as their number needs.

    Without it, the tasks that sum a product grow with it.  Small products are left as they are.  So are
    those in which a cell may have more terms than one task should take: there a grouped sum had better
    combine terms before it sends them.  With distinct coordinates, a cell has at most as many terms as its
    row of A or its column of B has entries; this is estimated from a sample.
    """
    number = key_counts(a, b, "j", "i").agg(F.sum(F.col("pairs").cast("double"))).first()[0] or 0
    if number <= policy.terms_per_task:
        return terms
    f = policy.sample_fraction
    longest = [
        side.select(axis).sample(fraction=f, seed=policy.seed).groupBy(axis).count().agg(F.max("count")).first()[0] or 0
        for side, axis in ((a, "i"), (b, "j"))
    ]
    if min(longest) > policy.terms_per_task * f:
        return terms
    return terms.repartition(min(ceil(number / policy.terms_per_task), MAX_TASKS), "i", "j")


def cell_terms(
    a: DataFrame, b: DataFrame, policy: SkewPolicy = DEFAULT_POLICY, a_merged: bool = False
) -> DataFrame:
    """Terms ``(i, j, v)`` whose sums are the cells of ``A . B``, dealt by :func:`deal_terms`.

    Copies of a coordinate are merged before the join (``a_merged``: A has none), so few terms of a
    cell are left to combine.
    """
    left, right = _as_left(a if a_merged else merge_copies(a), None), _as_right(merge_copies(b), None)
    measured = _as_left(a, None), _as_right(b, None)
    # A merge join forms the terms of an entry of A together, so sums don't depend on which side is read first.
    pairs = skew_join(left.hint("merge"), right, "k", "rk", "inner", policy, measured=measured)
    return deal_terms(pairs.select("i", "j", (F.col("lv") * F.col("rv")).alias("v")), a, b, policy)


def _plain_doubles(*operands: DataFrame) -> bool:
    """Whether all entries have whole numbers as indices and doubles as values, and none is null."""
    if any([a.schema[c].dataType.typeName() for c in "ijv"] != ["long", "long", "double"] for a in operands):
        return False
    return all(a.where("i is null or j is null or v is null").isEmpty() for a in operands)


def _terms_by_row(a: DataFrame, b: DataFrame, policy: SkewPolicy) -> tuple[float, list[int]]:
    """Terms of ``A . B``, and the rows with more than a block should have; estimated from a sample of A."""
    f = policy.sample_fraction
    lengths = b.groupBy(F.col("i").alias("rk")).agg(F.count("*").alias("n"))
    met = a.select("i", "j").sample(fraction=f, seed=policy.seed).join(lengths, F.col("j") == F.col("rk"))
    rows = met.groupBy("i").agg((F.sum("n") / f).alias("terms"), F.count("*").alias("hits"))
    long = (F.col("terms") > policy.terms_per_block) & (F.col("hits") >= 10)
    total, long_rows = rows.agg(F.sum("terms"), F.collect_list(F.when(long, F.col("i")))).first()
    return total or 0.0, long_rows


def block_number(terms: float, policy: SkewPolicy = DEFAULT_POLICY) -> int:
    """Blocks of rows for a product with so many terms: at least two dozen, unless they were very small."""
    size = min(policy.terms_per_block, max(policy.terms_per_task, terms / 24))
    return max(1, min(MAX_TASKS, ceil(terms / size)))


def row_block(index: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(index), F.lit(blocks)).cast("int").alias("block")


def multiply(
    a: DataFrame,
    b: DataFrame,
    a_id: str | None = None,
    b_id: str | None = None,
    policy: SkewPolicy = DEFAULT_POLICY,
    a_merged: bool = False,
    upper: bool = False,
) -> DataFrame:
    """Sparse product ``A . B`` as ``(i, j, v)``; with ``upper``, only its cells with ``i <= j``.

    Duplicate coordinates add, cells that sum to zero stay, entries without a
    partner give nothing, and no shape is needed.  ``a_id`` and ``b_id`` may name
    id columns of the operands; they don't change the product.

    The terms of a small product are moved to their cells.  A large one is summed in blocks
    of rows (:mod:`matweave.operators.blocks`), except for rows too long for one task.
    """
    total, long_rows = _terms_by_row(a, b, policy)
    wanted = "i <= j" if upper else "true"
    if total <= policy.terms_per_task or not _plain_doubles(a, b):
        return sum_cells(cell_terms(a, b, policy, a_merged).where(wanted))
    blocks = block_number(total / 2 if upper else total, policy)
    left, right = _as_left(a if a_merged else merge_copies(a), None), _as_right(merge_copies(b), None)
    measured = _as_left(a, None), _as_right(b, None)
    spread = left.where(~F.col("i").isin(long_rows)) if long_rows else left
    spread = spread.select(row_block("i", blocks), "*")
    needed = spread.groupBy("block", "k").agg(F.min("i").alias("low")) if upper else spread.select("block", "k").distinct()
    copies = skew_join(needed, right, "k", "rk", policy=policy, measured=measured)
    if upper:  # no row of the block has a wanted cell before its first index
        copies = copies.where("j >= low")
    cells = block_cells(spread, copies, blocks).where(wanted)
    if not long_rows:
        return cells
    pairs = skew_join(left.where(F.col("i").isin(long_rows)), right, "k", "rk", policy=policy, measured=measured)
    return cells.unionByName(sum_cells(pairs.where(wanted).select("i", "j", (F.col("lv") * F.col("rv")).alias("v"))))


def column_gram(a: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """``Aᵀ . A`` as ``(i, j, v)``.  It is symmetric, so cells off the diagonal are summed once and returned twice."""
    half = multiply(transpose(a), a, policy=policy, upper=True)
    cell, mirrored = F.struct("i", "j", "v"), F.struct(F.col("j").alias("i"), F.col("i").alias("j"), "v")
    both = F.when(F.col("i") < F.col("j"), F.array(cell, mirrored)).otherwise(F.array(cell))
    return half.select(F.explode(both).alias("c")).select("c.i", "c.j", "c.v")


def multiply_chain(
    a: DataFrame,
    b: DataFrame,
    c: DataFrame,
    policy: SkewPolicy = DEFAULT_POLICY,
    a_id: str | None = None,
    b_id: str | None = None,
    c_id: str | None = None,
) -> DataFrame:
    """``(A . B) . C``; the intermediate product is summed before the second join.

    Summing ``A . B`` per cell first keeps the second join proportional to the
    cells of ``A . B`` rather than to the number of three-entry chains.  The
    intermediate product is checkpointed (to the session's checkpoint folder):
    the second join reads it twice, once to measure its keys and once to join.
    """
    work_root(a.sparkSession)
    ab = multiply(a, b, a_id, b_id, policy).checkpoint(eager=True)
    return multiply(ab, c, policy=policy, a_merged=True)


def transpose(a: DataFrame) -> DataFrame:
    """Swap ``i`` and ``j`` of a coordinate DataFrame, keeping other columns."""
    others = [c for c in a.columns if c not in ("i", "j")]
    return a.select(F.col("j").alias("i"), F.col("i").alias("j"), *others)


def distinct_count_sketch(a: DataFrame, b: DataFrame, lg_k: int = 15, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Estimated number of distinct rows in each column of ``A . B``: ``j, estimate``.

    Column ``j`` of the product has a row ``i`` exactly when some inner index ``k``
    links an entry ``A[i, k]`` to ``B[k, j]``.  Every inner index keeps a sketch of
    its rows; the sketches are joined to ``B``'s entries and united per column.
    Both steps combine within tasks first, and the product is never formed.  The
    relative error is about ``1.04 / sqrt(2 ** lg_k)``, 0.6% by default.
    """
    sketch = a.groupBy(F.col("j").alias("k")).agg(F.hll_sketch_agg("i", lg_k).alias("rows"))
    cols = b.select(F.col("i").alias("bk"), "j").distinct()
    linked = skew_join(sketch, cols, "k", "bk", "inner", policy)
    return linked.groupBy("j").agg(F.hll_sketch_estimate(F.hll_union_agg("rows")).cast("double").alias("estimate"))
