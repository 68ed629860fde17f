"""Line-quality and entry-level jobs compared with their reference SQL."""

import math

import pytest

from matweave.functions.formatting import shortest_text
from matweave.plans import entries as En


def test_quantiles_within_one_percent_rank(spark, small_dir):
    import collections

    from matweave.sources.tables import matrix_entries

    rows = matrix_entries(spark, small_dir, "M").groupBy("i").count().collect()
    counts = sorted(r["count"] for r in rows)
    r = len(counts)
    got = En.approx_entries_per_row_quantiles(spark, small_dir).collect()
    assert [g.q for g in got] == list(En.ROW_QUANTILES)
    for g in got:
        at_most = sum(1 for c in counts if c <= g.value)
        below = sum(1 for c in counts if c < g.value)
        assert g.value in collections.Counter(counts)
        assert at_most >= (g.q - 0.01) * r and below <= (g.q + 0.01) * r


@pytest.mark.parametrize("sample_rows", [200_000, 500])
def test_heavy_inner_indices_guarantee(spark, odd_dir, sample_rows):
    from matweave.sources.tables import matrix_entries

    rows = matrix_entries(spark, odd_dir, "M").groupBy("j").count().collect()
    freq = {r["j"]: r["count"] for r in rows}
    n = sum(freq.values())
    got = {r.k: r["count"] for r in En.approx_heavy_inner_indices(spark, odd_dir, sample_rows=sample_rows).collect()}
    for k, f in freq.items():
        if f >= 0.01 * n:
            assert k in got
        if f < 0.005 * n:
            assert k not in got
    for k, c in got.items():
        assert abs(c - freq[k]) <= 0.001 * n


@pytest.mark.parametrize(
    "value,text",
    [(3.0, "3.0"), (-0.25, "-0.25"), (1e7, "1.0E7"), (2.5e-4, "2.5E-4"), (0.0, "0.0"), (1e23, "1.0E23"),
     (0.001, "0.001"), (9999999.0, "9999999.0"), (123456789.5, "1.234567895E8"), (float("nan"), "NaN"),
     (float("-inf"), "-Infinity"), (0.1 + 0.2, "0.30000000000000004")],
)
def test_shortest_text(value, text):
    assert shortest_text(value) == text
    if math.isfinite(value):
        assert float(text) == value


def test_export_reads_back_to_the_same_entries(spark, odd_dir):
    lines = En.export_coordinate_text(spark, odd_dir)
    texts = [r.line for r in lines.collect()]
    assert all(" " not in t and '"' not in t for t in texts)
    from matweave.operators.entries import consolidate
    from matweave.sources.tables import matrix_entries

    want = {(r.i, r.j): r.v for r in consolidate(matrix_entries(spark, odd_dir, "M")).collect()}
    got = {}
    for t in texts:
        i, j, v = t.split(",")
        got[(int(i), int(j))] = float(v)
    assert got.keys() == want.keys()
    for key, v in want.items():
        assert (math.isnan(v) and math.isnan(got[key])) or got[key] == v
