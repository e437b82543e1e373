"""SQL in the DuckDB dialect stating what the monitoring jobs return."""

PRED_CTE = """
p AS (
  SELECT log_id, ts, received_at, level, service, request_id, user_id, model_version, status_code,
         CASE WHEN latency_ms < 0 THEN NULL ELSE latency_ms END AS latency_ms,
         prediction.class AS predicted_class, prediction.confidence AS confidence,
         coalesce(prediction IS NOT NULL AND prediction.class IS NOT NULL AND prediction.class <> 'UNKNOWN'
                  AND prediction.confidence BETWEEN 0 AND 1, false) AS valid,
         input_chars
  FROM prediction_logs QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
"""
CUT = "TIMESTAMPTZ '2026-03-16 00:00:00+00'"
LABELS_CTE = PRED_CTE + """,
lab AS (
  SELECT request_id, arg_max(true_class, (labelled_at, feedback_id)) AS label
  FROM feedback_labels WHERE true_class IS NOT NULL GROUP BY request_id),
pairs AS (SELECT p.*, lab.label FROM p JOIN lab USING (request_id) WHERE p.valid)
"""

INGEST_PREDICTION_LOGS_SQL = "WITH " + PRED_CTE + """
SELECT log_id, ts, received_at, level, service, request_id, user_id, model_version, status_code,
       latency_ms, predicted_class, confidence, valid FROM p"""

LOG_TRIAGE_SQL = "WITH " + PRED_CTE + """
SELECT service, level, count(*) AS events, count(DISTINCT request_id) AS requests,
       count(DISTINCT user_id) AS users, min(ts) AS first_ts, max(ts) AS last_ts
FROM p WHERE level IN ('WARNING', 'ERROR', 'CRITICAL') GROUP BY service, level"""

LATENCY_PERCENTILES_SQL = "WITH " + PRED_CTE + """
SELECT service, model_version, date_trunc('hour', ts) AS hour, count(*) AS requests,
       quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
       quantile_cont(latency_ms, 0.99) AS p99
FROM p WHERE latency_ms IS NOT NULL GROUP BY ALL"""

TRAFFIC_SUMMARY_SQL = "WITH " + PRED_CTE + """
SELECT service, date_trunc('hour', ts) AS hour, count(*) AS requests, count(*) / 3600.0 AS rps,
       count(DISTINCT user_id) AS users, count(*) FILTER (WHERE status_code >= 500) AS errors,
       (count(*) FILTER (WHERE status_code >= 500)) / count(*) AS error_rate,
       count(*) FILTER (WHERE status_code = 429) AS rate_limited
FROM p GROUP BY ALL"""

PREDICTION_MIX_SQL = "WITH " + PRED_CTE + """,
h AS (SELECT service, date_trunc('hour', ts) AS hour, count(*) AS n_all,
             count(*) FILTER (WHERE NOT valid) AS n_invalid, count(*) FILTER (WHERE valid) AS n_valid
      FROM p GROUP BY ALL),
c AS (SELECT service, date_trunc('hour', ts) AS hour, predicted_class, count(*) AS rows,
             avg(confidence) AS mean_confidence FROM p WHERE valid GROUP BY ALL),
m AS (SELECT c.*, c.rows / h.n_valid AS share, h.n_invalid / h.n_all AS invalid_rate FROM c JOIN h USING (service, hour)),
ph AS (SELECT service, hour, lag(hour) OVER (PARTITION BY service ORDER BY hour) AS prev FROM h WHERE n_valid > 0)
SELECT m.service, m.hour, m.predicted_class, m.rows, m.share, m.mean_confidence, m.invalid_rate,
       m.share - m2.share AS share_change
FROM m JOIN ph USING (service, hour)
LEFT JOIN m m2 ON m2.service = m.service AND m2.hour = ph.prev AND m2.predicted_class = m.predicted_class"""

SLO_COMPLIANCE_SQL = "WITH " + PRED_CTE + """,
e AS (
  SELECT service, date_trunc('day', ts) AS day, o.objective, o.target,
         CASE o.objective WHEN 'fast_200' THEN coalesce(latency_ms < 200, false)
                          WHEN 'fast_100' THEN coalesce(latency_ms < 100, false)
                          WHEN 'confident' THEN valid AND coalesce(confidence > 0.8, false)
                          ELSE valid END AS good
  FROM p CROSS JOIN (VALUES ('fast_200', 0.999), ('fast_100', 0.99), ('confident', 0.95),
                            ('valid_prediction', 0.999)) o(objective, target)),
g AS (SELECT service, day, objective, target::DOUBLE AS target, count(*) AS total,
             count(*) FILTER (WHERE good) AS good FROM e GROUP BY ALL)
SELECT service, day, objective, target, total, good, good / total AS sli, good / total >= target AS met,
       (1 - good / total) / (1 - target) AS budget_used FROM g"""

SUSTAINED_ALERTS_SQL = "WITH " + PRED_CTE + """,
m AS (SELECT service, date_trunc('minute', ts) AS minute,
             (count(*) FILTER (WHERE status_code >= 500)) / count(*) AS rate FROM p GROUP BY ALL),
b AS (SELECT *, epoch(minute) // 60 - row_number() OVER (PARTITION BY service ORDER BY minute) AS run
      FROM m WHERE rate > 0.01),
r AS (SELECT service, min(minute) AS start, max(minute) + INTERVAL 1 MINUTE AS "end", count(*) AS minutes,
             max(rate) AS peak_rate FROM b GROUP BY service, run)
SELECT * FROM r WHERE minutes >= 5"""

DRIFT_PSI_SQL = "WITH " + PRED_CTE + f""",
v AS (SELECT service, ts < {CUT} AS is_base, confidence FROM p WHERE valid),
e AS (SELECT service, quantile_cont(confidence, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
      FROM v WHERE is_base GROUP BY service),
s AS (SELECT service, count(*) FILTER (WHERE is_base) AS base_rows, count(*) FILTER (WHERE NOT is_base) AS current_rows
      FROM v GROUP BY service HAVING base_rows > 0 AND current_rows > 0),
bn AS (SELECT v.service, v.is_base, len(list_filter(e.edges, lambda x: x < v.confidence)) AS bin
       FROM v JOIN e USING (service)),
c AS (SELECT service, bin, count(*) FILTER (WHERE is_base) AS nb, count(*) FILTER (WHERE NOT is_base) AS nc
      FROM bn GROUP BY ALL),
g AS (SELECT s.*, b.bin, greatest(coalesce(c.nb, 0) / s.base_rows, 1e-6) AS q,
             greatest(coalesce(c.nc, 0) / s.current_rows, 1e-6) AS pp
      FROM s CROSS JOIN range(10) b(bin) LEFT JOIN c ON c.service = s.service AND c.bin = b.bin)
SELECT service, base_rows, current_rows, sum((pp - q) * ln(pp / q)) AS psi FROM g GROUP BY ALL"""

DRIFT_KS_SQL = "WITH " + PRED_CTE + f""",
l AS (SELECT service, ts < {CUT} AS is_base, 'latency_ms' AS column_name, latency_ms AS v FROM p WHERE latency_ms IS NOT NULL
      UNION ALL
      SELECT service, ts < {CUT}, 'confidence', confidence FROM p WHERE confidence IS NOT NULL),
pv AS (SELECT service, column_name, v, count(*) FILTER (WHERE is_base) AS nb, count(*) FILTER (WHERE NOT is_base) AS nc
       FROM l GROUP BY ALL),
cum AS (SELECT *, sum(nb) OVER w AS cb, sum(nc) OVER w AS cc, sum(nb) OVER g AS base_rows, sum(nc) OVER g AS current_rows
        FROM pv WINDOW w AS (PARTITION BY service, column_name ORDER BY v ROWS UNBOUNDED PRECEDING),
                       g AS (PARTITION BY service, column_name)),
d AS (SELECT *, abs(cb / base_rows - cc / current_rows) AS d FROM cum WHERE base_rows > 0 AND current_rows > 0)
SELECT service, column_name, base_rows::BIGINT AS base_rows, current_rows::BIGINT AS current_rows,
       max(d) AS ks, arg_min(v, (-abs(cb * current_rows - cc * base_rows), v)) AS at_value
FROM d GROUP BY ALL"""

DRIFT_SUMMARY_SQL = "WITH " + PRED_CTE + f""",
b AS (SELECT *, ts < {CUT} AS is_base FROM p),
s AS (SELECT service,
        avg(latency_ms) FILTER (WHERE is_base) AS latency_base, avg(latency_ms) FILTER (WHERE NOT is_base) AS latency_current,
        avg(confidence) FILTER (WHERE is_base) AS confidence_base, avg(confidence) FILTER (WHERE NOT is_base) AS confidence_current,
        coalesce(list(DISTINCT model_version) FILTER (WHERE is_base), []) AS vb,
        coalesce(list(DISTINCT model_version) FILTER (WHERE NOT is_base), []) AS vc,
        coalesce(list(DISTINCT predicted_class) FILTER (WHERE is_base AND predicted_class IS NOT NULL), []) AS cb,
        coalesce(list(DISTINCT predicted_class) FILTER (WHERE NOT is_base AND predicted_class IS NOT NULL), []) AS cc
      FROM b GROUP BY service)
SELECT service, latency_base, latency_current, confidence_base, confidence_current,
       list_sort(list_filter(vc, lambda x: NOT list_contains(vb, x))) AS new_versions,
       list_sort(list_filter(vb, lambda x: NOT list_contains(vc, x))) AS vanished_versions,
       list_sort(list_filter(cc, lambda x: NOT list_contains(cb, x))) AS new_classes,
       list_sort(list_filter(cb, lambda x: NOT list_contains(cc, x))) AS vanished_classes
FROM s"""

PERFORMANCE_DRIFT_SQL = "WITH " + LABELS_CTE + f""",
a AS (SELECT p.*, lab.label FROM p LEFT JOIN lab USING (request_id) WHERE p.valid),
d AS (SELECT service, date_trunc('day', ts) AS day, count(*) AS predictions, count(label) AS labelled,
             count(*) FILTER (WHERE label = predicted_class) AS ok FROM a GROUP BY ALL),
bl AS (SELECT service, sum(ok) / nullif(sum(labelled), 0) AS baseline_accuracy FROM d WHERE day < {CUT} GROUP BY service)
SELECT d.service, d.day, d.predictions, d.labelled, d.labelled / d.predictions AS coverage,
       d.ok / nullif(d.labelled, 0) AS accuracy, bl.baseline_accuracy,
       d.ok / nullif(d.labelled, 0) - bl.baseline_accuracy AS delta
FROM d LEFT JOIN bl USING (service)"""

CONFUSION_MATRIX_SQL = "WITH " + LABELS_CTE + """
SELECT service, label AS true_class, predicted_class, count(*) AS count FROM pairs GROUP BY ALL"""

CLASSIFICATION_REPORT_SQL = "WITH " + LABELS_CTE + """,
cls AS (SELECT service, label AS class FROM pairs UNION SELECT service, predicted_class FROM pairs),
per AS (
  SELECT c.service, c.class,
         (SELECT count(*) FROM pairs x WHERE x.service = c.service AND x.label = c.class) AS support,
         (SELECT count(*) FROM pairs x WHERE x.service = c.service AND x.predicted_class = c.class) AS predicted,
         (SELECT count(*) FROM pairs x WHERE x.service = c.service AND x.predicted_class = c.class AND x.label = c.class) AS correct
  FROM cls c),
m AS (SELECT service, class, support, correct / nullif(predicted, 0) AS precision, correct / nullif(support, 0) AS recall FROM per),
f AS (SELECT *, CASE WHEN precision IS NULL OR recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
t AS (SELECT service, count(*) AS pairs, count(*) FILTER (WHERE label = predicted_class) AS ok FROM pairs GROUP BY service),
allrows AS (
  SELECT service, class, precision, recall, f1, support FROM f
  UNION ALL
  SELECT f.service, 'macro avg', avg(precision), avg(recall), avg(f1), any_value(t.pairs) FROM f JOIN t USING (service) GROUP BY f.service
  UNION ALL
  SELECT f.service, 'weighted avg',
         sum(precision * support) / nullif(sum(support) FILTER (WHERE precision IS NOT NULL), 0),
         sum(recall * support) / nullif(sum(support) FILTER (WHERE recall IS NOT NULL), 0),
         sum(f1 * support) / nullif(sum(support) FILTER (WHERE f1 IS NOT NULL), 0), any_value(t.pairs)
  FROM f JOIN t USING (service) GROUP BY f.service)
SELECT a.service, a.class, a.precision, a.recall, a.f1, a.support::BIGINT AS support, t.ok / t.pairs AS accuracy
FROM allrows a JOIN t USING (service)"""

COMPARE_VARIANTS_SQL = "WITH " + PRED_CTE + """,
l AS (SELECT service, model_version, 'latency_ms' AS metric, latency_ms AS v FROM p WHERE latency_ms IS NOT NULL
      UNION ALL SELECT service, model_version, 'confidence', confidence FROM p WHERE valid AND confidence IS NOT NULL),
m AS (SELECT service, metric, model_version, count(*) AS n, avg(v) AS mean, var_samp(v) AS var FROM l GROUP BY ALL HAVING count(*) >= 2),
j AS (SELECT k.service, k.metric, k.model_version AS candidate, k.n AS n_candidate, c.n AS n_control,
             k.mean AS mean_candidate, c.mean AS mean_control, k.mean - c.mean AS diff,
             sqrt(c.var / c.n + k.var / k.n) AS se
      FROM m k JOIN m c ON c.service = k.service AND c.metric = k.metric AND c.model_version = 'v2.1'
      WHERE k.model_version <> 'v2.1')
SELECT service, metric, candidate, n_candidate, n_control, mean_candidate, mean_control, diff,
       CASE WHEN se = 0 THEN NULL ELSE diff / se END AS welch_t,
       coalesce(CASE WHEN metric = 'latency_ms' THEN diff / nullif(se, 0) > 2 ELSE diff / nullif(se, 0) < -2 END, false) AS worse
FROM j"""

LATENCY_HISTOGRAM_SQL = "WITH " + PRED_CTE + """,
b AS (SELECT service, CASE WHEN latency_ms >= 500 THEN 20 ELSE floor(latency_ms / 25)::INT END AS bin
      FROM p WHERE latency_ms IS NOT NULL),
g AS (SELECT s.service, r.bin::INT AS bin, count(b.bin) AS count
      FROM (SELECT DISTINCT service FROM b) s CROSS JOIN range(21) r(bin)
      LEFT JOIN b ON b.service = s.service AND b.bin = r.bin GROUP BY ALL)
SELECT service, bin, (bin * 25)::DOUBLE AS lower_ms, count, count / sum(count) OVER (PARTITION BY service) AS share,
       sum(count) OVER (PARTITION BY service ORDER BY bin) / sum(count) OVER (PARTITION BY service) AS cumulative_share
FROM g"""

PROFILE_COLUMNS_SQL = """
WITH l AS (SELECT 'latency_ms' AS column_name, latency_ms::DOUBLE AS v FROM prediction_logs
           UNION ALL SELECT 'input_chars', input_chars::DOUBLE FROM prediction_logs
           UNION ALL SELECT 'confidence', prediction.confidence FROM prediction_logs)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing, avg(v) AS mean,
       quantile_cont(v, 0.5) AS median, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM l GROUP BY column_name"""

FLAG_OUTLIERS_SQL = "WITH " + PRED_CTE + """,
q AS (SELECT service, quantile_cont(latency_ms, 0.25) AS q1, quantile_cont(latency_ms, 0.75) AS q3
      FROM p WHERE latency_ms IS NOT NULL GROUP BY service),
f AS (SELECT service, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT log_id, service, latency_ms, lower_fence, upper_fence,
       CASE WHEN latency_ms < lower_fence THEN 'low' ELSE 'high' END AS side
FROM p JOIN f USING (service) WHERE latency_ms < lower_fence OR latency_ms > upper_fence"""

IMPUTE_MISSING_SQL = "WITH " + PRED_CTE + f""",
fit AS (SELECT * FROM p WHERE ts < {CUT}),
st AS (SELECT (SELECT quantile_cont(latency_ms, 0.5) FROM fit) AS med,
              (SELECT round(avg(input_chars))::INT FROM fit) AS mean_chars,
              (SELECT user_id FROM fit WHERE user_id IS NOT NULL GROUP BY user_id
               ORDER BY count(*) DESC, user_id COLLATE "C" LIMIT 1) AS mode_user)
SELECT log_id, coalesce(latency_ms, med) AS latency_ms, coalesce(input_chars, mean_chars)::INT AS input_chars,
       coalesce(user_id, mode_user) AS user_id FROM p CROSS JOIN st"""

ONE_HOT_SQL = "WITH " + PRED_CTE + """,
s AS (SELECT service, (row_number() OVER (ORDER BY count(*) DESC, service COLLATE "C") - 1)::INT AS i,
             count(*) OVER () AS k FROM p GROUP BY service),
v AS (SELECT model_version, (row_number() OVER (ORDER BY count(*) DESC, model_version COLLATE "C") - 1)::INT AS i,
             count(*) OVER () AS k FROM p GROUP BY model_version)
SELECT log_id, s.i AS service_index, list_transform(range(s.k), lambda x: CASE WHEN x = s.i THEN 1 ELSE 0 END)::INT[] AS service_onehot,
       v.i AS version_index, list_transform(range(v.k), lambda x: CASE WHEN x = v.i THEN 1 ELSE 0 END)::INT[] AS version_onehot
FROM p JOIN s USING (service) JOIN v USING (model_version)"""

SCALE_FEATURES_SQL = "WITH " + PRED_CTE + f""",
st AS (SELECT avg(latency_ms) AS ml, stddev_samp(latency_ms) AS sl, min(latency_ms) AS lo_l, max(latency_ms) AS hi_l,
              avg(input_chars) AS mc, stddev_samp(input_chars) AS sc, min(input_chars) AS lo_c, max(input_chars) AS hi_c
       FROM p WHERE ts < {CUT})
SELECT log_id, (latency_ms - ml) / nullif(sl, 0) AS latency_z, (latency_ms - lo_l) / nullif(hi_l - lo_l, 0) AS latency_mm,
       (input_chars - mc) / nullif(sc, 0) AS chars_z, (input_chars - lo_c) / nullif(hi_c - lo_c, 0) AS chars_mm
FROM p CROSS JOIN st"""

FIT_LINEAR_LATENCY_SQL = "WITH " + PRED_CTE + f""",
c AS (SELECT regr_slope(latency_ms, input_chars) AS b, regr_intercept(latency_ms, input_chars) AS a FROM p WHERE ts < {CUT})
SELECT log_id, CASE WHEN ts < {CUT} THEN 'train' ELSE 'test' END AS split, latency_ms, a + b * input_chars AS predicted
FROM p CROSS JOIN c WHERE input_chars IS NOT NULL"""

REGRESSION_METRICS_SQL = "WITH " + FIT_LINEAR_LATENCY_SQL.replace("WITH ", "", 1).replace(
    "\nSELECT log_id, CASE", ",\nf AS (SELECT log_id, CASE", 1) + """),
g AS (SELECT * FROM f WHERE latency_ms IS NOT NULL AND predicted IS NOT NULL)
SELECT split, count(*) AS rows, avg(abs(latency_ms - predicted)) AS mae, avg((latency_ms - predicted) ^ 2) AS mse,
       sqrt(avg((latency_ms - predicted) ^ 2)) AS rmse,
       1 - sum((latency_ms - predicted) ^ 2) / nullif(var_pop(latency_ms) * count(*), 0) AS r2
FROM g GROUP BY split"""

USER_FEATURE_TABLE_SQL = "WITH " + PRED_CTE + """,
a AS (SELECT user_id, count(*) AS requests, (count(*) FILTER (WHERE status_code >= 500)) / count(*) AS error_rate,
             avg(latency_ms) AS mean_latency, min(ts) AS f1, max(ts) AS l1 FROM p WHERE user_id IS NOT NULL GROUP BY user_id),
c AS (SELECT user_id, count(*) AS calls, sum(prompt_tokens + completion_tokens) AS tokens, min(started_at) AS f2,
             max(started_at) AS l2 FROM llm_calls WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(a.user_id, c.user_id) AS user_id, coalesce(requests, 0) AS requests, error_rate, mean_latency,
       coalesce(calls, 0) AS calls, coalesce(tokens, 0)::BIGINT AS tokens,
       least(f1, f2) AS first_seen, greatest(l1, l2) AS last_seen
FROM a FULL JOIN c ON a.user_id = c.user_id"""

METRIC_ROLLUP_SQL = """
WITH s AS (SELECT *, lag(value) OVER (PARTITION BY name, tags ORDER BY ts, sample_id) AS prev
           FROM metric_samples WHERE value IS NOT NULL),
g AS (SELECT name, tags, kind, date_trunc('hour', ts) AS hour, count(*) AS samples,
             sum(CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END) AS inc,
             arg_max(value, (ts, sample_id)) AS lst, min(value) AS mn, max(value) AS mx, avg(value) AS mean_v
      FROM s GROUP BY ALL)
SELECT name, tags, kind, hour, samples,
       CASE WHEN kind = 'counter' THEN inc END AS increase, CASE WHEN kind = 'counter' THEN inc / 3600 END AS rate,
       CASE WHEN kind = 'gauge' THEN lst END AS last, CASE WHEN kind = 'gauge' THEN mn END AS min,
       CASE WHEN kind = 'gauge' THEN mx END AS max, CASE WHEN kind = 'gauge' THEN mean_v END AS mean
FROM g"""

METRIC_ANOMALIES_SQL = """
WITH s AS (SELECT sample_id, name, ts, value,
             count(value) OVER w AS n, avg(value) OVER w AS baseline_mean, stddev_samp(value) OVER w AS baseline_sd
           FROM metric_samples WHERE kind = 'gauge' AND value IS NOT NULL
           WINDOW w AS (PARTITION BY name, tags ORDER BY epoch_us(ts) RANGE BETWEEN 21600000000 PRECEDING AND 1 PRECEDING))
SELECT sample_id, name, ts, value, baseline_mean, baseline_sd, (value - baseline_mean) / baseline_sd AS z
FROM s WHERE n >= 10 AND baseline_sd > 0 AND abs((value - baseline_mean) / baseline_sd) > 3"""

TRACE_SUMMARY_SQL = """
WITH s AS (SELECT s.*, (epoch_us(end_ts) - epoch_us(start_ts)) AS dur,
                  s.parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM spans q WHERE q.span_id = s.parent_id) AS orphan
           FROM spans s)
SELECT trace_id, (max(epoch_us(end_ts)) - min(epoch_us(start_ts))) / 1000.0 AS latency_ms, count(*) AS spans,
       count(*) FILTER (WHERE status = 'error') AS errors,
       arg_min(service, (-dur, span_id)) AS slowest_service, arg_min(name, (-dur, span_id)) AS slowest_name,
       count(*) FILTER (WHERE orphan) AS orphans,
       CASE WHEN count(*) FILTER (WHERE parent_id IS NULL) = 1 THEN max(service) FILTER (WHERE parent_id IS NULL) END AS root_service
FROM s GROUP BY trace_id"""

SERVICE_DEPENDENCIES_SQL = """
SELECT p.service AS caller, c.service AS callee, count(*) AS calls, count(DISTINCT c.trace_id) AS traces,
       avg((epoch_us(c.end_ts) - epoch_us(c.start_ts)) / 1000.0) AS avg_ms
FROM spans c JOIN spans p ON c.parent_id = p.span_id GROUP BY ALL"""
