"""DuckDB SQL fragments that restate the line rules, for checking the jobs.

The jobs' reference SQL (constants ending in ``_SQL`` beside each job) runs in
DuckDB over views named after the tables.  These fragments define the common
common table expressions:

* ``checked``  every ``coo_lines`` row with the strict rule's ``valid``, ``i``, ``j``, ``v``
* ``entries``  valid lines of ``M``, ``N`` and ``G``
"""

# ASCII white space trimmed from fields, as a DuckDB expression.
WS = "' ' || chr(9) || chr(13) || chr(10)"

INT_RE = "'[+-]?[0-9]+'"
NUM_RE = "'(?i)[+-]?(?:(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:e[+-]?[0-9]+)?|[+-]?infinity|nan)'"


def checked_cte(source: str = "coo_lines", sep_split: str = "string_split(line, ',')") -> str:
    """CTE ``checked``: rows of ``source`` with the strict rule applied."""
    return f"""
checked AS (
  SELECT *,
    coalesce(nf >= 3
      AND regexp_full_match(fi, {INT_RE}) AND TRY_CAST(fi AS BIGINT) IS NOT NULL
      AND regexp_full_match(fj, {INT_RE}) AND TRY_CAST(fj AS BIGINT) IS NOT NULL
      AND regexp_full_match(fv, {NUM_RE}) AND TRY_CAST(fv AS DOUBLE) IS NOT NULL, false) AS valid,
    TRY_CAST(fi AS BIGINT) AS pi, TRY_CAST(fj AS BIGINT) AS pj, TRY_CAST(fv AS DOUBLE) AS pv
  FROM (
    SELECT *, len(f) AS nf,
      trim(f[1], {WS}) AS fi, trim(f[2], {WS}) AS fj, trim(f[3], {WS}) AS fv
    FROM (SELECT *, {sep_split} AS f FROM {source})
  )
)"""


CHECKED = "WITH" + checked_cte()

ENTRIES = (
    CHECKED
    + """,
entries AS (
  SELECT line_id, matrix, path, line_no, ingested_at, pi AS i, pj AS j, pv AS v
  FROM checked WHERE valid AND matrix IN ('M', 'N', 'G')
)"""
)

KEYED = "WITH" + checked_cte("keyed_lines", "regexp_split_to_array(line, '[,' || chr(9) || ']')")

# Product M . N of the valid entries, -0.0 reported as 0.0.
PRODUCT = (
    ENTRIES
    + """,
prod AS (
  SELECT m.i, n.j, CASE WHEN sum(m.v * n.v) = 0 THEN 0.0 ELSE sum(m.v * n.v) END AS v
  FROM entries m JOIN entries n ON m.j = n.i
  WHERE m.matrix = 'M' AND n.matrix = 'N'
  GROUP BY m.i, n.j
)"""
)
