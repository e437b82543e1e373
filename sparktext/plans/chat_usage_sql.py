"""SQL in the DuckDB dialect stating what the chat-call jobs return."""

COST_CTE = """
pr AS (SELECT DISTINCT model, valid_from, input_per_1k, output_per_1k, cached_per_1k FROM model_prices),
iv AS (SELECT *, lead(valid_from) OVER (PARTITION BY model ORDER BY valid_from) AS valid_to FROM pr),
c AS (SELECT l.*, iv.valid_from AS price_from,
             (((l.prompt_tokens - l.cached_tokens) * iv.input_per_1k + l.cached_tokens * iv.cached_per_1k
               + l.completion_tokens * iv.output_per_1k) / 1000)::DECIMAL(20, 9) AS cost
      FROM llm_calls l LEFT JOIN iv ON iv.model = l.model AND iv.valid_from <= l.started_at
           AND (iv.valid_to IS NULL OR l.started_at < iv.valid_to))
"""

LLM_CALL_COST_SQL = "WITH " + COST_CTE + "SELECT call_id, model, price_from, cost FROM c"

LLM_COST_ROLLUP_SQL = "WITH " + COST_CTE + """
SELECT CASE grouping(started_at::DATE, model, user_id) WHEN 0 THEN 'user' WHEN 1 THEN 'model' WHEN 3 THEN 'day' ELSE 'total' END AS level,
       started_at::DATE AS day, model, user_id, count(*) AS calls, count(DISTINCT conversation_id) AS conversations,
       sum(prompt_tokens)::BIGINT AS prompt_tokens, sum(completion_tokens)::BIGINT AS completion_tokens,
       sum(cost)::DECIMAL(30, 9) AS cost
FROM c GROUP BY ROLLUP (started_at::DATE, model, user_id)"""

CONVERSATION_SUMMARY_SQL = "WITH " + COST_CTE + """
SELECT conversation_id, count(*) AS calls, count(*) FILTER (WHERE status <> 'ok') AS failed,
       count(*) FILTER (WHERE truncated) AS truncated, count(*) FILTER (WHERE feedback = -1) AS negative,
       sum(prompt_tokens::BIGINT + completion_tokens)::BIGINT AS tokens, sum(cost)::DECIMAL(30, 9) AS cost,
       sum((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS wait_s,
       list(status ORDER BY turn DESC, started_at DESC, call_id DESC)[1] AS last_status
FROM c GROUP BY conversation_id"""

LLM_LATENCY_SQL = """
WITH c AS (SELECT model, started_at::DATE AS day, completion_tokens,
                  (epoch_us(first_token_at) - epoch_us(started_at)) / 1e6 AS ttft,
                  (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS total,
                  ((epoch_us(ended_at) - epoch_us(first_token_at)) / 1e6) / nullif(completion_tokens, 0) AS tpot
           FROM llm_calls WHERE status = 'ok')
SELECT model, day, count(*) AS calls, quantile_cont(ttft, 0.5) AS p50_ttft, quantile_cont(ttft, 0.95) AS p95_ttft,
       quantile_cont(total, 0.95) AS p95_total, avg(tpot) AS mean_tpot,
       sum(completion_tokens) / nullif(sum(total), 0) AS tokens_per_second
FROM c GROUP BY ALL"""

LLM_CONTEXT_USAGE_SQL = """
SELECT model, started_at::DATE AS day, count(*) AS calls, avg(prompt_tokens) AS mean_prompt_tokens,
       avg(prompt_tokens / context_window) AS mean_context_share, max(prompt_tokens / context_window) AS max_context_share,
       avg(truncated::INT) AS truncation_rate, avg((cached_tokens > 0)::INT) AS cache_hit_rate,
       sum(cached_tokens) / nullif(sum(prompt_tokens), 0) AS cached_share
FROM llm_calls GROUP BY ALL"""

LLM_QUALITY_PROXIES_SQL = """
SELECT model, prompt_version, started_at::DATE AS day, count(*) AS calls,
       (count(*) FILTER (WHERE status <> 'ok')) / count(*) AS failure_rate,
       (count(*) FILTER (WHERE status = 'ok' AND completion_tokens < 5)) / nullif(count(*) FILTER (WHERE status = 'ok'), 0) AS too_short_rate,
       (count(*) FILTER (WHERE status = 'ok' AND completion_tokens > 2000)) / nullif(count(*) FILTER (WHERE status = 'ok'), 0) AS too_long_rate,
       (count(*) FILTER (WHERE status = 'ok' AND flagged)) / nullif(count(*) FILTER (WHERE status = 'ok'), 0) AS flagged_rate,
       (count(*) FILTER (WHERE feedback = -1)) / nullif(count(feedback), 0) AS negative_rate
FROM llm_calls GROUP BY ALL"""

REDACT_PROMPTS_SQL = """
WITH a AS (SELECT call_id, prompt AS t0, len(regexp_extract_all(prompt, 'key_[0-9a-f]{16}')) AS n1,
                  regexp_replace(prompt, 'key_[0-9a-f]{16}', '[SECRET]', 'g') AS t1 FROM llm_calls),
b AS (SELECT *, len(regexp_extract_all(t1, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')) AS n2,
             regexp_replace(t1, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}', '[EMAIL]', 'g') AS t2 FROM a),
c AS (SELECT *, len(regexp_extract_all(t2, '[0-9]{4} [0-9]{4} [0-9]{4} [0-9]{4}')) AS n3,
             regexp_replace(t2, '[0-9]{4} [0-9]{4} [0-9]{4} [0-9]{4}', '[CARD]', 'g') AS t3 FROM b),
d AS (SELECT *, len(regexp_extract_all(t3, '\\+[0-9](?: ?[0-9]){6,}')) AS n4,
             regexp_replace(t3, '\\+[0-9](?: ?[0-9]){6,}', '[PHONE]', 'g') AS t4 FROM c)
SELECT call_id, t4 AS prompt_redacted, coalesce(n1 + n2 + n3 + n4, 0)::INT AS redactions FROM d"""

CORRELATIONS_SQL = """
WITH c AS (SELECT turn::DOUBLE AS turn, prompt_tokens::DOUBLE AS prompt_tokens, completion_tokens::DOUBLE AS completion_tokens,
                  cached_tokens::DOUBLE AS cached_tokens, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration
           FROM llm_calls),
l AS (SELECT a.n AS a, b.n AS b, a.i AS ia, b.i AS ib FROM
        (VALUES (0, 'turn'), (1, 'prompt_tokens'), (2, 'completion_tokens'), (3, 'cached_tokens'), (4, 'duration')) a(i, n),
        (VALUES (0, 'turn'), (1, 'prompt_tokens'), (2, 'completion_tokens'), (3, 'cached_tokens'), (4, 'duration')) b(i, n)
      WHERE a.i < b.i),
v AS (SELECT l.a, l.b, [c.turn, c.prompt_tokens, c.completion_tokens, c.cached_tokens, c.duration][l.ia + 1] AS x,
             [c.turn, c.prompt_tokens, c.completion_tokens, c.cached_tokens, c.duration][l.ib + 1] AS y FROM l, c)
SELECT a, b, regr_count(y, x) AS rows,
       CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM v GROUP BY a, b"""
