"""Labelled-matrix jobs: reference SQL, and a brute-force check of near misses."""

import collections

import pytest

from matweave.plans import labels as Lb

CASES = [
    (Lb.label_index_mapping, Lb.LABEL_INDEX_MAPPING_SQL),
    (Lb.matmul_labelled_inner, Lb.MATMUL_LABELLED_INNER_SQL),
    (Lb.matmul_outer_labels, Lb.MATMUL_OUTER_LABELS_SQL),
    (Lb.matmul_labelled_by_ids, Lb.MATMUL_LABELLED_BY_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_reference_sql(spark, check_sql, odd_dir, job, sql):
    check_sql(job(spark, odd_dir), sql, odd_dir)


def test_near_miss_labels_brute_force(spark, odd_dir):
    from table_checks import duck

    con = duck(odd_dir)
    lines = con.execute("SELECT matrix, line FROM coo_lines WHERE matrix IN ('LM', 'LN')").fetchall()
    counts = {"LM": collections.Counter(), "LN": collections.Counter()}
    for matrix, line in lines:
        parts = line.split(",")
        pos = 1 if matrix == "LM" else 0
        if len(parts) > pos and parts[pos] != "":
            counts[matrix][parts[pos]] += 1
    want = set()
    for side, other in (("LM", "LN"), ("LN", "LM")):
        other_norms = {Lb.normal_form(x) for x in counts[other]}
        for label, n in counts[side].items():
            if label not in counts[other] and Lb.normal_form(label) in other_norms:
                want.add((side, label, Lb.normal_form(label), n))
    got = {tuple(r) for r in Lb.near_miss_labels(spark, odd_dir).collect()}
    assert got == want
    assert want, "the odd tables hold near-miss labels"


def test_normal_form():
    # made-up labels: a composed and a decomposed accent, a trailing no-break space
    assert Lb.normal_form("Caf\u00e9") == Lb.normal_form("CAFE\u0301") == "caf\u00e9"
    assert Lb.normal_form("x\u00a0") == "x"
