"""SQL in the DuckDB dialect for the final tables of the streaming jobs."""

from sparktext.plans.monitoring_sql import PRED_CTE, SUSTAINED_ALERTS_SQL

STREAM_PREDICTION_METRICS_SQL = "WITH " + PRED_CTE + """
SELECT service, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, count(*) AS requests,
       count(*) / 300.0 AS rps, count(*) FILTER (WHERE status_code >= 500) AS errors,
       (count(*) FILTER (WHERE status_code >= 500)) / count(*) AS error_rate, avg(latency_ms) AS mean_latency,
       0::BIGINT AS dropped
FROM p GROUP BY ALL"""

STREAM_LABEL_JOIN_SQL = "WITH " + PRED_CTE + """
SELECT p.log_id, f.feedback_id, p.service, p.ts, p.predicted_class, f.true_class, f.labelled_at,
       p.predicted_class = f.true_class AS correct
FROM p JOIN feedback_labels f ON f.request_id = p.request_id
 AND f.labelled_at >= p.ts AND f.labelled_at <= p.ts + INTERVAL 7 DAY"""

STREAM_ALERTS_SQL = SUSTAINED_ALERTS_SQL
