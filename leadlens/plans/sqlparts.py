"""Fragments of DuckDB SQL that state, independently of Spark, what the jobs compute.

They are assembled into the SQL constants of each plan module and
used by the tests to check the Spark results.  Tables are read as views named
``old_leads``, ``new_leads``, ``car_sales`` and ``csv_drops``.  DuckDB lists are
1-based, so feature ``i`` is ``features[i + 1]``.
"""

from __future__ import annotations

from leadlens.specs import LEADS, SALES, TableSpec

_EDGES = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, {_EDGES}, '', 'g')"


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def code_sql(col: str, spec: TableSpec) -> str:
    whens = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in spec.dictionary.items())
    return f"CASE {trim_sql(col)} {whens} ELSE '0' END"


def clean_select(spec: TableSpec, table: str) -> str:
    cols = []
    for c in spec.columns:
        if c in spec.categories:
            cols.append(f"{code_sql(c, spec)} AS {c}")
        else:
            cols.append(f"CASE WHEN {c} = 'NA' THEN '0' ELSE {c} END AS {c}")
    return f"SELECT {', '.join(cols)} FROM {table}"


def features_sql(spec: TableSpec) -> str:
    parts = [f"COALESCE(CAST({trim_sql(c)} AS DOUBLE), 0.0)" for c in spec.features]
    return "[" + ", ".join(parts) + "]"


def decode_sql(value: str, decoder: dict[float, str]) -> str:
    whens = " ".join(f"WHEN {v!r} THEN {_quote(label)}" for v, label in decoder.items())
    return f"CASE {value} {whens} ELSE NULL END"


def item_sql(features: str = "features") -> str:
    fields = []
    for i, c in enumerate(SALES.features):
        value = f"{features}[{i + 1}]"
        fields.append(f"'{c}': " + (decode_sql(value, SALES.decoders[c]) if c in SALES.categories else value))
    return "{" + ", ".join(fields) + "}"


def is_train_sql(key: str, seed: int = 1) -> str:
    return f"(CAST('0x' || substr(md5('{seed}:' || COALESCE({key}, '')), 1, 8) AS BIGINT) % 100 < 80)"


def distance_sql(a: str, b: str, dim: int) -> str:
    return " + ".join(f"({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}])" for i in range(1, dim + 1))


CLEAN_LEADS = clean_select(LEADS, "old_leads")
CLEAN_NEW_LEADS = clean_select(LEADS, "new_leads")
CLEAN_SALES = clean_select(SALES, "car_sales")
LEAD_FEATURES = features_sql(LEADS)
SALES_FEATURES = features_sql(SALES)
LEAD_COLUMNS = ", ".join(LEADS.columns)

# Cleaned tables, labelled rows and fixed centres as common table expressions.
BASE_CTES = f"""
cl AS ({CLEAN_LEADS}),
cn AS ({CLEAN_NEW_LEADS}),
cs AS ({CLEAN_SALES}),
conv AS (SELECT {', '.join('l.' + c for c in LEADS.columns)} FROM cl l JOIN cs s ON l.customer_id = s.customer_id),
unconv AS (SELECT DISTINCT * FROM cl l
           WHERE NOT EXISTS (SELECT 1 FROM cs s WHERE s.customer_id = l.customer_id)),
labeled AS (SELECT *, 1.0::DOUBLE AS label FROM conv UNION ALL SELECT *, 0.0::DOUBLE AS label FROM unconv),
lf AS (SELECT customer_id, {LEAD_FEATURES} AS features, label FROM labeled),
scored AS (SELECT features[2] / 100.0 AS score, label, {is_train_sql('customer_id')} AS is_train FROM lf),
sf AS (SELECT customer_id, sale_ref, {SALES_FEATURES} AS features, {is_train_sql('sale_ref')} AS is_train FROM cs),
cvf AS (SELECT customer_id, {LEAD_FEATURES} AS features, {is_train_sql('customer_id')} AS is_train FROM conv),
lead_centres AS (
  SELECT row_number() OVER (ORDER BY first_id NULLS LAST, features) - 1 AS cluster, features AS center
  FROM (SELECT features, MIN(TRY_CAST(customer_id AS BIGINT)) AS first_id FROM cvf GROUP BY features)
  ORDER BY first_id NULLS LAST, features LIMIT 7),
sales_centres AS (
  SELECT row_number() OVER (ORDER BY first_ref NULLS LAST, features) - 1 AS cluster, features AS center
  FROM (SELECT features, MIN(TRY_CAST(sale_ref AS BIGINT)) AS first_ref FROM sf GROUP BY features)
  ORDER BY first_ref NULLS LAST, features LIMIT 7),
lead_vec_cluster AS (
  SELECT v.features, min({{'d': {distance_sql('v.features', 'c.center', len(LEADS.features))}, 'c': c.cluster}}).c AS cluster
  FROM (SELECT DISTINCT features FROM cvf UNION SELECT {LEAD_FEATURES} FROM cn) v, lead_centres c
  GROUP BY v.features),
sales_vec_cluster AS (
  SELECT v.features, min({{'d': {distance_sql('v.features', 'c.center', len(SALES.features))}, 'c': c.cluster}}).c AS cluster
  FROM (SELECT DISTINCT features FROM sf) v, sales_centres c
  GROUP BY v.features)
"""


def with_base(select: str) -> str:
    """A full query: the base expressions, then ``select``."""
    return f"WITH {BASE_CTES.strip()}\n{select.strip()}"


def confusion_sql(source: str = "scored") -> str:
    return f"""
counts AS (SELECT score AS threshold,
                  SUM(CASE WHEN label > 0.5 THEN 1 ELSE 0 END) AS pos,
                  SUM(CASE WHEN label > 0.5 THEN 0 ELSE 1 END) AS neg
           FROM {source} GROUP BY score),
conf AS (SELECT threshold, pos, neg,
                SUM(pos) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
                SUM(neg) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
                SUM(pos) OVER () AS P, SUM(neg) OVER () AS N,
                row_number() OVER (ORDER BY threshold DESC) AS point
         FROM counts),
m AS (SELECT threshold, tp, fp, P, N, point, pos, neg,
             tp::DOUBLE / (tp + fp) AS precision,
             CASE WHEN P = 0 THEN 0.0 ELSE tp::DOUBLE / P END AS recall,
             CASE WHEN N = 0 THEN 0.0 ELSE fp::DOUBLE / N END AS fpr,
             tp - pos AS tp0, fp - neg AS fp0
      FROM conf)
"""


ROC_AREA = """
(COALESCE(SUM((fpr - CASE WHEN N = 0 THEN 0.0 ELSE fp0::DOUBLE / N END)
     * (recall + CASE WHEN P = 0 THEN 0.0 ELSE tp0::DOUBLE / P END) / 2.0), 0.0)
 + COALESCE(MAX((1.0 - CASE WHEN N > 0 THEN 1.0 ELSE 0.0 END) * (CASE WHEN P > 0 THEN 1.0 ELSE 0.0 END + 1.0) / 2.0), 0.5))
"""

PR_AREA = """
COALESCE(SUM((recall - CASE WHEN P = 0 THEN 0.0 ELSE tp0::DOUBLE / P END)
     * (precision + CASE WHEN tp0 + fp0 = 0 THEN 1.0 ELSE tp0::DOUBLE / (tp0 + fp0) END) / 2.0), 0.0)
"""
