"""SQL in the DuckDB dialect stating what the pooled scorers, the
predictions and the evaluation jobs return. Weights are rebuilt from md5."""

from sparktext.plans.corpus_sql import TOKENS_CTE, UNIT
from sparktext.plans.sequences_sql import BIGRAM_REVIEWS_SQL


def W(name: str, i: str, j: str) -> str:
    return "(" + UNIT.format(s=f"'1234:{name}:' || {i} || ':' || {j}") + " - 0.5)"


BOW_CTE = TOKENS_CTE + f""",
occ AS (SELECT o.review_id, coalesce(v.id, 0) AS id
        FROM (SELECT review_id, unnest(tokens) AS token FROM toks) o LEFT JOIN vocab v USING (token)),
e AS (SELECT v.id, d, CASE WHEN v.id = 1 THEN 0.0 ELSE {W('emb', 'v.id', 'd')} END AS e FROM vocab v, range(300) r(d)),
fc AS (SELECT c, d, {W('fc', 'c', 'd')} AS w FROM range(2) a(c), range(300) r(d)),
pj AS (SELECT e.id, fc.c, sum(e.e * fc.w) AS p FROM e JOIN fc USING (d) GROUP BY ALL),
mm AS (SELECT occ.review_id, pj.c, avg(pj.p) AS m FROM occ JOIN pj USING (id) GROUP BY ALL),
bb AS (SELECT c, {W('fc_b', 'c', '0')} AS b FROM range(2) a(c)),
bow AS (SELECT t.review_id,
               [(SELECT b FROM bb WHERE c = 0) + coalesce((SELECT m FROM mm WHERE mm.review_id = t.review_id AND c = 0), 0),
                (SELECT b FROM bb WHERE c = 1) + coalesce((SELECT m FROM mm WHERE mm.review_id = t.review_id AND c = 1), 0)] AS logits
        FROM toks t)
"""

SCORE_BOW_SQL = "WITH " + BOW_CTE + "SELECT review_id, logits FROM bow"

PRED_CTE = BOW_CTE + """,
pr AS (SELECT review_id, CASE WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS predicted,
              1 / (exp(logits[1] - greatest(logits[1], logits[2])) + exp(logits[2] - greatest(logits[1], logits[2]))) AS probability,
              logits FROM bow)
"""

PREDICT_SENTIMENT_SQL = "WITH " + PRED_CTE + "SELECT review_id, predicted::INT AS predicted, probability FROM pr"

EVALUATE_SCORES_SQL = "WITH " + PRED_CTE + """,
r AS (SELECT t.split, t.review_id, len(t.tokens) AS length,
             (row_number() OVER (PARTITION BY t.split ORDER BY len(t.tokens), t.review_id) - 1) // 64 AS batch_id,
             greatest(pr.logits[1], pr.logits[2]) + ln(exp(pr.logits[1] - greatest(pr.logits[1], pr.logits[2]))
               + exp(pr.logits[2] - greatest(pr.logits[1], pr.logits[2]))) - pr.logits[t.label + 1] AS loss,
             (pr.predicted = t.label)::DOUBLE AS ok
      FROM toks t JOIN pr USING (review_id)),
b AS (SELECT split, batch_id, count(*) AS n, avg(loss) AS l, avg(ok) AS a FROM r GROUP BY ALL)
SELECT split, 'row' AS weighting, count(*) AS rows, count(DISTINCT batch_id) AS batches, avg(loss) AS loss, avg(ok) AS accuracy
FROM r GROUP BY split
UNION ALL
SELECT split, 'batch', sum(n)::BIGINT, count(*), avg(l), avg(a) FROM b GROUP BY split"""

RANKING_AUC_SQL = "WITH " + PRED_CTE + """,
s AS (SELECT t.split, t.label, round(CASE WHEN pr.predicted = 1 THEN pr.probability ELSE 1 - pr.probability END, 12) AS score
      FROM toks t JOIN pr USING (review_id)),
g AS (SELECT split, score, count(*) FILTER (WHERE label = 1) AS tp, count(*) FILTER (WHERE label = 0) AS fp FROM s GROUP BY ALL),
c AS (SELECT *, sum(tp) OVER w AS ctp, sum(fp) OVER w AS cfp, sum(tp) OVER (PARTITION BY split) AS pos,
             sum(fp) OVER (PARTITION BY split) AS neg
      FROM g WINDOW w AS (PARTITION BY split ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
SELECT split, pos::BIGINT AS positives, neg::BIGINT AS negatives,
       CASE WHEN pos > 0 AND neg > 0 THEN sum(tp * ((neg - cfp) + 0.5 * fp)) / (pos * neg) END AS roc_auc,
       CASE WHEN pos > 0 THEN sum(tp / pos * ctp / (ctp + cfp)) END AS average_precision
FROM c GROUP BY split, pos, neg"""

BIGRAM_SCORE_CTE = BIGRAM_REVIEWS_SQL.replace(
    "\nSELECT g.review_id, g.split, g.grams, coalesce(ids.ids, []::INT[]) AS ids FROM g LEFT JOIN ids USING (review_id)",
    f""",
bo AS (SELECT o.review_id, coalesce(v.id, 0) AS id FROM occ o LEFT JOIN vocab v ON o.token = v.token),
be AS (SELECT v.id, d, CASE WHEN v.id = 1 THEN 0.0 ELSE {W('bg_emb', 'v.id', 'd')} END AS e FROM vocab v, range(100) r(d)),
bp AS (SELECT be.id, sum(be.e * {W('bg_fc', '0', 'be.d')}) AS p FROM be GROUP BY be.id),
bm AS (SELECT bo.review_id, avg(bp.p) AS m FROM bo JOIN bp USING (id) GROUP BY bo.review_id),
bz AS (SELECT g.review_id, g.split, {W('bg_fc_b', '0', '0')} + coalesce(bm.m, 0) AS logit
       FROM g LEFT JOIN bm USING (review_id))""")

SCORE_BIGRAM_BOW_SQL = BIGRAM_SCORE_CTE + "\nSELECT review_id, logit FROM bz"

EVALUATE_BINARY_SCORES_SQL = BIGRAM_SCORE_CTE.replace(
    "bz AS (SELECT g.review_id, g.split,", "bz AS (SELECT g.review_id, g.split, (SELECT label FROM clean_reviews c WHERE c.review_id = g.review_id) AS label,") + """
SELECT split, count(*) AS rows, avg(greatest(logit, 0) - logit * label + ln(1 + exp(-abs(logit)))) AS loss,
       avg(((logit > 0)::INT = label)::DOUBLE) AS accuracy
FROM bz GROUP BY split"""
