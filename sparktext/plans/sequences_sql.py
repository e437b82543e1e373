"""SQL in the DuckDB dialect stating what the sequence jobs return."""

from sparktext.plans.corpus_sql import BASIC_TOKENS, CLEAN_REVIEWS_CTE, TOKENS_CTE, UNIT

SHUFFLE_BATCHES_SQL = "WITH " + CLEAN_REVIEWS_CTE + f""",
r AS (SELECT e.epoch::INT AS epoch, c.review_id,
             row_number() OVER (PARTITION BY e.epoch ORDER BY {UNIT.format(s="'1234:' || e.epoch || ':' || c.review_id")},
                                c.review_id) - 1 AS p
      FROM clean_reviews c CROSS JOIN range(5) e(epoch) WHERE c.split = 'train')
SELECT epoch, review_id, (p // 512)::BIGINT AS batch_id, (p % 512)::INT AS pos_in_batch FROM r"""

BUCKET_BATCHES_SQL = "WITH " + TOKENS_CTE + """,
r AS (SELECT split, review_id, len(tokens)::INT AS length,
             (row_number() OVER (PARTITION BY split ORDER BY len(tokens), review_id) - 1) // 64 AS batch_id FROM toks)
SELECT split, review_id, batch_id::BIGINT AS batch_id,
       (row_number() OVER (PARTITION BY split, batch_id ORDER BY length DESC, review_id) - 1)::INT AS pos_in_batch, length
FROM r"""

SORTED_BATCHES_SQL = "WITH " + TOKENS_CTE + """,
r AS (SELECT split, review_id,
             row_number() OVER (PARTITION BY split ORDER BY tokens, review_id) - 1 AS p FROM toks)
SELECT split, review_id, (p // 64)::BIGINT AS batch_id, (p % 64)::INT AS pos_in_batch FROM r"""

PAD_COLLATE_SQL = "WITH " + TOKENS_CTE + """,
occ AS (SELECT review_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM toks),
ids AS (SELECT o.review_id, list(coalesce(v.id, 0)::INT ORDER BY o.pos) AS ids
        FROM occ o LEFT JOIN vocab v ON o.token = v.token GROUP BY o.review_id),
e AS (SELECT t.review_id, t.split, t.label, coalesce(i.ids, []::INT[]) AS ids, len(t.tokens)::INT AS length
      FROM toks t LEFT JOIN ids i USING (review_id)),
b AS (SELECT *, (row_number() OVER (PARTITION BY split ORDER BY length, review_id) - 1) // 64 AS batch_id FROM e),
p AS (SELECT *, row_number() OVER (PARTITION BY split, batch_id ORDER BY length DESC, review_id) AS pos,
             max(len(ids)) OVER (PARTITION BY split, batch_id) AS w FROM b)
SELECT split, batch_id::BIGINT AS batch_id,
       list(list_concat(ids, list_transform(range(w - len(ids)), lambda x: 1)) ORDER BY pos) AS ids,
       list(label::INT ORDER BY pos) AS labels, list(length ORDER BY pos) AS lengths
FROM p GROUP BY split, batch_id"""

BIGRAM_REVIEWS_SQL = "WITH " + CLEAN_REVIEWS_CTE + f""",
t AS (SELECT review_id, split, {BASIC_TOKENS.format(t='text')} AS tokens FROM clean_reviews),
pr AS (SELECT review_id, split, tokens,
              list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]) AS pairs FROM t),
g AS (SELECT review_id, split,
             list_concat(tokens, list_filter(pairs, lambda x, i: list_position(pairs, x) = i)) AS grams FROM pr),
f AS (SELECT x AS token, count(*) AS freq FROM (SELECT unnest(grams) AS x FROM g WHERE split = 'train') GROUP BY x),
vocab AS (SELECT token, (row_number() OVER (ORDER BY freq DESC, token COLLATE "C") + 1)::INT AS id
          FROM f WHERE token NOT IN ('<unk>', '<pad>') QUALIFY id < 25002
          UNION ALL SELECT '<unk>', 0 UNION ALL SELECT '<pad>', 1),
occ AS (SELECT review_id, unnest(grams) AS token, generate_subscripts(grams, 1) AS pos FROM g),
ids AS (SELECT o.review_id, list(coalesce(v.id, 0)::INT ORDER BY o.pos) AS ids
        FROM occ o LEFT JOIN vocab v ON o.token = v.token GROUP BY o.review_id)
SELECT g.review_id, g.split, g.grams, coalesce(ids.ids, []::INT[]) AS ids FROM g LEFT JOIN ids USING (review_id)"""
