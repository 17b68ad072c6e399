"""Reference SQL (DuckDB dialect) for queries whose result SQL can state directly, over the
tables registered as views under their own names. Tests run each statement and compare it
with the Spark job of the same name. The boosted model is evaluated here by a recursive walk
of the node table, independent of the library's evaluator."""

from __future__ import annotations

CATEGORICAL_LIST = "SEX, EDUCATION, MARRIAGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6"
NUMERIC_LIST = (
    "LIMIT_BAL, AGE, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, "
    "PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6"
)
FEATURE_LIST = (
    "LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, "
    "BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, "
    "PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6"
)

SPLIT_EXPR = (
    "CASE WHEN CAST('0x' || substr(md5('12345:' || CAST(ID AS VARCHAR)), 1, 8) AS BIGINT) "
    "/ 4294967296.0 < 0.7 THEN 'train' ELSE 'valid' END"
)

SEEDED_SPLIT_SQL = f"SELECT ID, {SPLIT_EXPR} AS split FROM credit_train"

SPLIT_COUNTS_SQL = f"""
WITH t AS (
  SELECT ID, DEFAULT_PAYMENT_NEXT_MONTH AS y, {SPLIT_EXPR} AS split FROM credit_train
  UNION ALL SELECT ID, DEFAULT_PAYMENT_NEXT_MONTH, 'test' FROM credit_test
), s(split) AS (VALUES ('train'), ('valid'), ('test'))
SELECT s.split, CAST(count(t.ID) AS BIGINT) AS rows, CAST(count(t.y) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE t.y = 1) AS BIGINT) AS defaults,
       CAST(count(DISTINCT t.ID) AS BIGINT) AS distinct_ids
FROM s LEFT JOIN t USING (split) GROUP BY s.split
"""

CATEGORICAL_LEVELS_SQL = f"""
WITH tr AS (SELECT * FROM credit_train WHERE {SPLIT_EXPR} = 'train'),
long AS (
  UNPIVOT (SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in CATEGORICAL_LIST.split(", "))} FROM tr)
  ON {CATEGORICAL_LIST} INTO NAME feature VALUE level
), counts AS (SELECT feature, level, count(*) AS n FROM long GROUP BY feature, level)
SELECT feature, level,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY CAST(level AS DOUBLE)) - 1 AS INTEGER) AS level_index,
       CAST(n AS BIGINT) AS train_rows
FROM counts
"""

COLUMN_EDIT_SQL = "SELECT * REPLACE (CAST(0 AS INTEGER) AS PAY_0) FROM credit_test"

FIRST_RECORD_SQL = "SELECT * FROM credit_test WHERE ID = (SELECT min(ID) FROM credit_test)"

APPEND_ROWS_SQL = (
    "SELECT *, 'train' AS source FROM credit_train UNION ALL SELECT *, 'test' AS source FROM credit_test"
)

BILL_TOTAL_SQL = (
    "SELECT ID, BILL_AMT1 + BILL_AMT2 + BILL_AMT3 + BILL_AMT4 + BILL_AMT5 + BILL_AMT6 AS total_bill "
    "FROM credit_test"
)

CSV_ROUND_TRIP_SQL = "SELECT * FROM credit_train"

PREPARED_CREDIT_SQL = f"""
SELECT *, 'train' AS source, {SPLIT_EXPR} AS split FROM credit_train WHERE DEFAULT_PAYMENT_NEXT_MONTH IS NOT NULL
UNION ALL
SELECT *, 'test' AS source, 'test' AS split FROM credit_test WHERE DEFAULT_PAYMENT_NEXT_MONTH IS NOT NULL
"""

LEVEL_GRID_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in CATEGORICAL_LIST.split(", "))} FROM credit_test)
  ON {CATEGORICAL_LIST} INTO NAME feature VALUE value
), d AS (SELECT DISTINCT feature, value FROM long)
SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY CAST(value AS DOUBLE)) - 1 AS INTEGER) AS grid_pos,
       value
FROM d
"""

DECILE_GRID_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_LIST.split(", "))} FROM credit_test)
  ON {NUMERIC_LIST} INTO NAME feature VALUE x
), q AS (
  SELECT feature, quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS pts
  FROM long GROUP BY feature
)
SELECT feature, CAST(i - 1 AS INTEGER) AS grid_pos, pts[i] AS value_num
FROM q, range(1, 12) r(i)
"""

# ---- the logistic model -------------------------------------------------------------------
_GLM_TERMS = f"""
t AS (SELECT row_number() OVER () AS rid, * FROM credit_test),
cat AS (
  UNPIVOT (SELECT rid, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in CATEGORICAL_LIST.split(", "))} FROM t)
  ON {CATEGORICAL_LIST} INTO NAME feature VALUE level
),
numeric_wide AS (SELECT rid, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_LIST.split(", "))} FROM t),
num AS (SELECT * FROM numeric_wide UNPIVOT INCLUDE NULLS (x FOR feature IN ({NUMERIC_LIST}))),
terms AS (
  SELECT cat.rid, cat.feature, coalesce(c.coefficient, 0) AS v
  FROM cat LEFT JOIN glm_coefficients c ON c.feature = cat.feature AND c.level = cat.level
  UNION ALL
  SELECT num.rid, num.feature, c.coefficient * coalesce(num.x, c.impute_value)
  FROM num JOIN glm_coefficients c ON c.feature = num.feature AND c.level IS NULL
),
intercept AS (SELECT coalesce(sum(coefficient), 0) AS b FROM glm_coefficients WHERE feature = 'intercept' AND level IS NULL),
margins AS (SELECT rid, sum(v) + (SELECT b FROM intercept) AS margin FROM terms GROUP BY rid)
"""

GLM_SCORES_SQL = f"""
WITH {_GLM_TERMS}
SELECT t.ID, m.margin, 1 - 1 / (1 + exp(-m.margin)) AS p0, 1 / (1 + exp(-m.margin)) AS p1,
       CAST(1 / (1 + exp(-m.margin)) >= 0.5 AS INTEGER) AS predict
FROM t JOIN margins m USING (rid)
"""

GLM_PROBABILITY_SQL = f"""
WITH {_GLM_TERMS}
SELECT t.ID, m.margin, 1 / (1 + exp(-m.margin)) AS p1 FROM t JOIN margins m USING (rid)
"""

_GLM_PAY0_CURVES = f"""
WITH {_GLM_TERMS},
grid AS (
  SELECT value, CAST(row_number() OVER (ORDER BY CAST(value AS DOUBLE)) - 1 AS INTEGER) AS grid_pos
  FROM (SELECT DISTINCT CAST(PAY_0 AS VARCHAR) AS value FROM credit_test WHERE PAY_0 IS NOT NULL)
),
own AS (SELECT rid, v FROM terms WHERE feature = 'PAY_0'),
curves AS (
  SELECT t.ID, g.grid_pos, g.value,
         1 / (1 + exp(-(m.margin - coalesce(own.v, 0) + coalesce(c.coefficient, 0)))) AS p1
  FROM t JOIN margins m USING (rid) LEFT JOIN own USING (rid) CROSS JOIN grid g
  LEFT JOIN glm_coefficients c ON c.feature = 'PAY_0' AND c.level = g.value
)
"""

GLM_PAY0_ICE_SQL = _GLM_PAY0_CURVES + "SELECT ID, grid_pos, value, p1 FROM curves"

GLM_PAY0_DEPENDENCE_SQL = _GLM_PAY0_CURVES + """
SELECT 'PAY_0' AS feature, grid_pos, value, avg(p1) AS mean_p1, stddev_samp(p1) AS stddev_p1,
       stddev_samp(p1) / sqrt(count(*)) AS std_error, CAST(count(*) AS BIGINT) AS n
FROM curves GROUP BY grid_pos, value
"""

COEFFICIENT_REPORT_SQL = """
WITH k AS (
  SELECT feature, level, coefficient, exp(coefficient) AS odds_ratio,
         CASE WHEN feature = 'intercept' AND level IS NULL THEN 'intercept'
              WHEN level IS NOT NULL THEN 'level' ELSE 'per_unit' END AS kind
  FROM glm_coefficients
)
SELECT *, CASE WHEN kind = 'level' THEN CAST(row_number() OVER (PARTITION BY feature, kind ORDER BY coefficient DESC, level) AS INTEGER) END AS rank
FROM k
"""

# ---- the boosted model --------------------------------------------------------------------
_VALUE_BY_NAME = "CASE n.feature " + " ".join(
    f"WHEN '{c}' THEN CAST(r.{c} AS DOUBLE)" for c in FEATURE_LIST.split(", ")
) + " END"

_GO_LEFT = f"""
CASE WHEN n.threshold IS NOT NULL THEN
       CASE WHEN {_VALUE_BY_NAME} IS NULL THEN n.na_left
            WHEN n.left_inclusive THEN {_VALUE_BY_NAME} <= n.threshold
            ELSE {_VALUE_BY_NAME} < n.threshold END
     ELSE
       CASE WHEN {_VALUE_BY_NAME} IS NULL THEN n.na_left
            WHEN list_contains(n.left_levels, CAST(CAST({_VALUE_BY_NAME} AS BIGINT) AS VARCHAR)) THEN true
            WHEN list_contains(n.right_levels, CAST(CAST({_VALUE_BY_NAME} AS BIGINT) AS VARCHAR)) THEN false
            ELSE n.na_left END
END
"""


def _tree_walk(rows: str) -> str:
    """CTEs `walk` and `margins(rid, margin)` for a relation `rows` with a `rid` column."""
    return f"""
trees AS (SELECT DISTINCT tree_id FROM gbm_nodes),
walk(rid, tree_id, node_id) AS (
  SELECT r.rid, trees.tree_id, 0 FROM {rows} r CROSS JOIN trees
  UNION ALL
  SELECT w.rid, w.tree_id, CASE WHEN {_GO_LEFT} THEN n.left_id ELSE n.right_id END
  FROM walk w JOIN gbm_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN {rows} r ON r.rid = w.rid
  WHERE n.left_id IS NOT NULL
),
margins AS (
  SELECT w.rid, sum(n.value) AS margin FROM walk w
  JOIN gbm_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.left_id IS NULL GROUP BY w.rid
)
"""


GBM_SCORES_SQL = f"""
WITH RECURSIVE t AS (SELECT row_number() OVER () AS rid, * FROM credit_test),
{_tree_walk("t")}
SELECT t.ID, m.margin, 1 - 1 / (1 + exp(-m.margin)) AS p0, 1 / (1 + exp(-m.margin)) AS p1,
       CAST(1 / (1 + exp(-m.margin)) >= 0.5 AS INTEGER) AS predict
FROM t JOIN margins m USING (rid)
"""

ATTACHED_SCORES_SQL = f"""
WITH RECURSIVE t AS (SELECT row_number() OVER () AS rid, * FROM credit_test),
{_tree_walk("t")}
SELECT t.* EXCLUDE (rid), 1 / (1 + exp(-m.margin)) AS p1 FROM t JOIN margins m USING (rid)
"""

_GBM_PAY0_CURVES = f"""
WITH RECURSIVE base AS (SELECT row_number() OVER () AS row_id, * FROM credit_test),
grid AS (
  SELECT value, CAST(row_number() OVER (ORDER BY CAST(value AS DOUBLE)) - 1 AS INTEGER) AS grid_pos
  FROM (SELECT DISTINCT CAST(PAY_0 AS VARCHAR) AS value FROM credit_test WHERE PAY_0 IS NOT NULL)
),
t AS (
  SELECT row_number() OVER () AS rid, b.row_id, g.grid_pos, g.value, b.* EXCLUDE (row_id, PAY_0),
         CAST(g.value AS INTEGER) AS PAY_0
  FROM base b CROSS JOIN grid g
),
{_tree_walk("t")},
curves AS (SELECT t.ID, t.grid_pos, t.value, 1 / (1 + exp(-m.margin)) AS p1 FROM t JOIN margins m USING (rid))
"""

GBM_PAY0_ICE_SQL = _GBM_PAY0_CURVES + "SELECT ID, grid_pos, value, p1 FROM curves"

GBM_PAY0_DEPENDENCE_SQL = _GBM_PAY0_CURVES + """
SELECT 'PAY_0' AS feature, grid_pos, value, avg(p1) AS mean_p1, stddev_samp(p1) AS stddev_p1,
       stddev_samp(p1) / sqrt(count(*)) AS std_error, CAST(count(*) AS BIGINT) AS n
FROM curves GROUP BY grid_pos, value
"""

GBM_TEST_THRESHOLDS_SQL = f"""
WITH RECURSIVE t AS (SELECT row_number() OVER () AS rid, * FROM credit_test WHERE DEFAULT_PAYMENT_NEXT_MONTH IS NOT NULL),
{_tree_walk("t")},
s AS (SELECT round(1 / (1 + exp(-m.margin)), 9) AS s, t.DEFAULT_PAYMENT_NEXT_MONTH AS y FROM t JOIN margins m USING (rid)),
per AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM s GROUP BY s),
cum AS (
  SELECT s, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
         sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM per
)
SELECT s AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(N - fp AS BIGINT) AS tn,
       CAST(P - tp AS BIGINT) AS fn, tp / (tp + fp) AS precision,
       CASE WHEN P > 0 THEN tp / P END AS recall,
       CASE WHEN 2 * tp + fp + (P - tp) > 0 THEN 2.0 * tp / (2 * tp + fp + (P - tp)) END AS f1
FROM cum
"""

GBM_SPLIT_METRICS_SQL = f"""
WITH RECURSIVE t AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT 'valid' AS split, * FROM credit_train WHERE {SPLIT_EXPR} = 'valid' AND DEFAULT_PAYMENT_NEXT_MONTH IS NOT NULL
    UNION ALL SELECT 'test', * FROM credit_test WHERE DEFAULT_PAYMENT_NEXT_MONTH IS NOT NULL)
),
{_tree_walk("t")},
s AS (
  SELECT t.split, CAST(t.DEFAULT_PAYMENT_NEXT_MONTH AS DOUBLE) AS y, 1 / (1 + exp(-m.margin)) AS p
  FROM t JOIN margins m USING (rid)
),
loss AS (
  SELECT split, count(*) AS rows, count(*) FILTER (WHERE y = 1) AS positives, avg((p - y) ^ 2) AS mse,
         avg(-(y * ln(least(greatest(p, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS logloss
  FROM s GROUP BY split
),
per AS (
  SELECT split, round(p, 9) AS s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
  FROM s GROUP BY split, round(p, 9)
),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY split ORDER BY s DESC) AS cpos,
               sum(neg) OVER (PARTITION BY split ORDER BY s DESC) AS cneg FROM per),
rk AS (
  SELECT split, sum(neg * (cpos - pos) + 0.5 * pos * neg) AS auc_num, sum(pos * cpos / (cpos + cneg)) AS ap_num
  FROM cum GROUP BY split
),
g(split) AS (VALUES ('valid'), ('test'))
SELECT g.split, CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(positives, 0) AS BIGINT) AS positives,
       mse, sqrt(mse) AS rmse, logloss,
       CASE WHEN positives > 0 AND rows - positives > 0 THEN auc_num / (positives * (rows - positives)) END AS auc,
       CASE WHEN positives > 0 AND rows - positives > 0 THEN 2 * auc_num / (positives * (rows - positives)) - 1 END AS gini,
       CASE WHEN positives > 0 THEN ap_num / positives END AS average_precision
FROM g LEFT JOIN loss USING (split) LEFT JOIN rk USING (split)
"""

_REQUESTS = """
req AS (
  SELECT request_id, arg_min(a, received_at) AS a FROM applications a GROUP BY request_id
),
t AS (SELECT row_number() OVER () AS rid, a.* FROM (SELECT unnest(a) FROM req) a)
"""

REQUEST_SCORES_SQL = f"""
WITH RECURSIVE {_REQUESTS},
{_tree_walk("t")}
SELECT t.request_id, t.ID, t.applied_at, t.received_at, lower(trim(t.channel)) AS channel, m.margin,
       1 / (1 + exp(-m.margin)) AS p1, CAST(1 / (1 + exp(-m.margin)) >= 0.5 AS INTEGER) AS predict
FROM t JOIN margins m USING (rid)
"""

SPLIT_IMPORTANCE_SQL = f"""
WITH f(feature) AS (VALUES {", ".join(f"('{c}')" for c in FEATURE_LIST.split(", "))}),
s AS (SELECT feature, sum(coalesce(gain, 0) * cover) AS imp FROM gbm_nodes WHERE left_id IS NOT NULL GROUP BY feature),
i AS (SELECT f.feature, coalesce(s.imp, 0.0) AS importance FROM f LEFT JOIN s USING (feature))
SELECT feature, importance, importance / max(importance) OVER () AS scaled, importance / sum(importance) OVER () AS share,
       CAST(row_number() OVER (ORDER BY importance DESC, feature) AS INTEGER) AS rank
FROM i
"""

ORACLES = {
    "seeded_split": SEEDED_SPLIT_SQL,
    "split_counts": SPLIT_COUNTS_SQL,
    "categorical_encode": CATEGORICAL_LEVELS_SQL,
    "column_edit": COLUMN_EDIT_SQL,
    "record_lookup": FIRST_RECORD_SQL,
    "append_rows": APPEND_ROWS_SQL,
    "row_sum": BILL_TOTAL_SQL,
    "csv_scan": CSV_ROUND_TRIP_SQL,
    "load_credit_tables": PREPARED_CREDIT_SQL,
    "level_grid": LEVEL_GRID_SQL,
    "quantile_grid": DECILE_GRID_SQL,
    "glm_predict": GLM_SCORES_SQL,
    "sigmoid": GLM_PROBABILITY_SQL,
    "glm_ice_curves": GLM_PAY0_ICE_SQL,
    "glm_partial_dependence": GLM_PAY0_DEPENDENCE_SQL,
    "glm_coefficient_report": COEFFICIENT_REPORT_SQL,
    "gbm_predict": GBM_SCORES_SQL,
    "attach_predictions": ATTACHED_SCORES_SQL,
    "ice_curves": GBM_PAY0_ICE_SQL,
    "partial_dependence": GBM_PAY0_DEPENDENCE_SQL,
    "threshold_metrics": GBM_TEST_THRESHOLDS_SQL,
    "binary_metrics": GBM_SPLIT_METRICS_SQL,
    "score_applications_batch": REQUEST_SCORES_SQL,
    "variable_importance": SPLIT_IMPORTANCE_SQL,
}
