"""SQL in the DuckDB dialect stating what the word-vector jobs return."""

from sparktext.plans.corpus_sql import TOKENS_CTE, UNIT

CLEAN_CTE = """
chk AS (
  SELECT word_id, word, vector,
         CASE WHEN vector IS NULL THEN 'null_vector' WHEN len(vector) <> 50 THEN 'bad_dimension'
              WHEN len(list_filter(vector, lambda x: x IS NULL OR isnan(x))) > 0 THEN 'bad_value'
              WHEN regexp_matches(word, '\\s') THEN 'space_in_word' END AS reason
  FROM word_vectors),
v AS (
  SELECT word_id, word, vector FROM chk WHERE reason IS NULL
  QUALIFY word_id = min(word_id) OVER (PARTITION BY word)),
vd AS (SELECT word_id, word, list_transform(vector, lambda x: x::DOUBLE) AS vec FROM v)
"""

DIST = "sqrt(list_sum(list_transform(list_zip({a}, {b}), lambda p: (p[1] - p[2]) ^ 2)))"

LOAD_WORD_VECTORS_SQL = "WITH " + CLEAN_CTE + "SELECT word_id, word, vector FROM v"

NEAREST_WORDS_SQL = "WITH " + CLEAN_CTE + f""",
q AS (SELECT DISTINCT vd.word AS query, vd.vec AS target FROM spelling_pairs s JOIN vd ON vd.word = s.correct),
d AS (SELECT q.query, c.word, c.word_id, {DIST.format(a='c.vec', b='q.target')} AS distance FROM q CROSS JOIN vd c),
r AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY distance, word_id) AS rank FROM d)
SELECT query, rank::INT AS rank, word, distance FROM r WHERE rank <= 10"""

WORD_ANALOGIES_SQL = "WITH " + CLEAN_CTE + f""",
t AS (SELECT s.pair_id, a.word_id AS ia, b.word_id AS ib, c.word_id AS ic,
             list_transform(list_zip(list_zip(b.vec, a.vec), c.vec), lambda p: p[1][1] - p[1][2] + p[2]) AS target
      FROM spelling_pairs s JOIN spelling_pairs s2 ON s2.pair_id = s.pair_id + 1
      JOIN vd a ON a.word = s.correct JOIN vd b ON b.word = s.misspelt JOIN vd c ON c.word = s2.correct),
d AS (SELECT t.pair_id, x.word, x.word_id, {DIST.format(a='x.vec', b='t.target')} AS distance
      FROM t CROSS JOIN vd x WHERE x.word_id NOT IN (t.ia, t.ib, t.ic)),
r AS (SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY distance, word_id) AS rank FROM d)
SELECT pair_id, rank::INT AS rank, word, distance FROM r WHERE rank <= 5"""

OFFSET_CTE = CLEAN_CTE + """,
pv AS (SELECT list_transform(list_zip(c.vec, m.vec), lambda p: p[1] - p[2]) AS d
       FROM spelling_pairs s JOIN vd c ON c.word = s.correct JOIN vd m ON m.word = s.misspelt),
e AS (SELECT i, avg(d[i]) AS m FROM pv, range(1, 51) r(i) GROUP BY i),
o AS (SELECT (SELECT count(*) FROM pv) AS pairs,
             CASE WHEN (SELECT count(*) FROM pv) > 0 THEN (SELECT list(m ORDER BY i) FROM e) END AS "offset")
"""

SPELLING_OFFSET_SQL = "WITH " + OFFSET_CTE + 'SELECT pairs, "offset" FROM o'

CORRECT_SPELLINGS_SQL = "WITH " + OFFSET_CTE + f""",
q AS (SELECT DISTINCT vd.word AS query, list_transform(list_zip(vd.vec, o."offset"), lambda p: p[1] + p[2]) AS target
      FROM spelling_pairs s JOIN vd ON vd.word = s.misspelt CROSS JOIN o WHERE o."offset" IS NOT NULL),
d AS (SELECT q.query, c.word, c.word_id, {DIST.format(a='c.vec', b='q.target')} AS distance FROM q CROSS JOIN vd c),
r AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY distance, word_id) AS rank FROM d)
SELECT query, rank::INT AS rank, word, distance FROM r WHERE rank <= 10"""

ALIGN_CTE = TOKENS_CTE + "," + CLEAN_CTE + """,
al AS (SELECT vocab.id, vocab.token, vd.vec IS NOT NULL AND vocab.token NOT IN ('<unk>', '<pad>') AS found,
              CASE WHEN vd.vec IS NOT NULL AND vocab.token NOT IN ('<unk>', '<pad>') THEN vd.vec
                   ELSE list_transform(range(50), lambda x: 0.0::DOUBLE) END AS vector
       FROM vocab LEFT JOIN vd ON vd.word = vocab.token)
"""

ALIGN_VOCAB_VECTORS_SQL = "WITH " + ALIGN_CTE + "SELECT id, token, found, vector FROM al"

MEAN_POOL_REVIEWS_SQL = "WITH " + ALIGN_CTE + """,
occ AS (SELECT review_id, unnest(tokens) AS token FROM toks),
ids AS (SELECT o.review_id, coalesce(vocab.id, 0) AS id FROM occ o LEFT JOIN vocab ON vocab.token = o.token),
s AS (SELECT ids.review_id, i, sum(al.vector[i]) AS x FROM ids JOIN al ON al.id = ids.id, range(1, 51) r(i)
      GROUP BY ids.review_id, i),
p AS (SELECT review_id, list(x ORDER BY i) AS s FROM s GROUP BY review_id)
SELECT t.review_id,
       CASE WHEN len(t.tokens) = 0 THEN list_transform(range(50), lambda x: 0.0::DOUBLE)
            ELSE list_transform(p.s, lambda x: x / len(t.tokens)) END AS pooled
FROM toks t LEFT JOIN p USING (review_id)"""

KNN_CLASSIFY_EMBEDDINGS_SQL = f"""
WITH e AS (SELECT vec_id, label, list_transform(embedding, lambda x: x::DOUBLE) AS v,
                  {UNIT.format(s="'1234:knn:' || vec_id")} < 0.2 AS is_test FROM embeddings),
q AS (SELECT vec_id, label, v FROM e WHERE is_test),
c AS (SELECT vec_id, label, v FROM e WHERE NOT is_test AND v IS NOT NULL AND label IS NOT NULL),
d AS (SELECT q.vec_id, c.label AS cl, c.vec_id AS cid, {DIST.format(a='q.v', b='c.v')} AS dist
      FROM q JOIN c ON q.v IS NOT NULL),
k AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY dist, cid) <= 5),
t AS (SELECT vec_id, cl, count(*) AS n FROM k GROUP BY ALL),
p AS (SELECT vec_id, arg_min(cl, (-n, cl)) AS predicted FROM t GROUP BY vec_id)
SELECT q.vec_id, q.label, p.predicted FROM q LEFT JOIN p USING (vec_id)"""
