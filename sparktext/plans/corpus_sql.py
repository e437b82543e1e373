"""SQL in the DuckDB dialect (tables registered as views by name) stating
what the corpus jobs return."""

UNIT = "('0x' || substr(md5({s}), 1, 8))::BIGINT / 4294967296.0"

CLEAN_REVIEWS_CTE = f"""
clean_reviews AS (
  SELECT review_id,
         CASE WHEN split = 'test' THEN 'test'
              WHEN {UNIT.format(s="'1234:split:' || review_id")} < 0.75 THEN 'train'
              ELSE 'valid' END AS split,
         text,
         CASE WHEN lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) = 'pos' THEN 1 ELSE 0 END AS label
  FROM reviews
  WHERE split IN ('train', 'test') AND text IS NOT NULL AND NOT regexp_matches(text, '^\\s*$')
    AND lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) IN ('pos', 'neg'))
"""

BASIC_TOKENS = ("regexp_extract_all(replace(replace(lower({t}), '\"', ''), '<br />', ' '), "
                "'[''.,()!?]|[^\\s''.,()!?;:]+')")

TOKENS_CTE = CLEAN_REVIEWS_CTE + f""",
toks AS (
  SELECT review_id, split, label, {BASIC_TOKENS.format(t='text')}[1:256] AS tokens FROM clean_reviews),
freqs AS (
  SELECT t AS token, count(*) AS freq FROM (SELECT unnest(tokens) AS t FROM toks WHERE split = 'train') GROUP BY t),
vocab AS (
  SELECT 0 AS id, '<unk>' AS token, coalesce((SELECT freq FROM freqs WHERE token = '<unk>'), 0) AS freq
  UNION ALL
  SELECT 1, '<pad>', coalesce((SELECT freq FROM freqs WHERE token = '<pad>'), 0)
  UNION ALL
  SELECT (row_number() OVER (ORDER BY freq DESC, token COLLATE "C") + 1)::INT, token, freq
  FROM freqs WHERE freq >= 5 AND token NOT IN ('<unk>', '<pad>'))
"""

LOAD_REVIEW_CORPUS_SQL = "WITH " + CLEAN_REVIEWS_CTE + """
SELECT review_id, split, text, label::INT AS label FROM clean_reviews"""

CORPUS_SPLIT_SUMMARY_SQL = "WITH " + CLEAN_REVIEWS_CTE + """,
q_labels AS (
  SELECT coarse AS label_name, (row_number() OVER (ORDER BY count(*) DESC, coarse COLLATE "C") - 1) AS label_id
  FROM questions WHERE split = 'train' GROUP BY coarse),
both_c AS (
  SELECT 'reviews' AS corpus, split, label AS lab FROM clean_reviews
  UNION ALL
  SELECT 'questions', q.split, l.label_id FROM questions q LEFT JOIN q_labels l ON q.coarse = l.label_name),
g AS (SELECT corpus, split, count(*) AS examples, count(DISTINCT lab) AS classes FROM both_c GROUP BY corpus, split)
SELECT corpus, split, examples, classes, examples / sum(examples) OVER (PARTITION BY corpus) AS share FROM g"""

LOAD_QUESTION_CORPUS_SQL = """
WITH l AS (
  SELECT coarse AS label_name, (row_number() OVER (ORDER BY count(*) DESC, coarse COLLATE "C") - 1)::INT AS label_id
  FROM questions WHERE split = 'train' GROUP BY coarse)
SELECT question_id, split, text, coarse AS label_name, l.label_id
FROM questions q LEFT JOIN l ON q.coarse = l.label_name"""

TOKEN_FREQUENCIES_SQL = "WITH " + TOKENS_CTE + """
SELECT token, freq, row_number() OVER (ORDER BY freq DESC, token COLLATE "C") AS rank FROM freqs"""

REVIEW_VOCAB_SQL = "WITH " + TOKENS_CTE + """
SELECT id::INT AS id, token, freq::BIGINT AS freq FROM vocab"""

REVIEW_VOCAB_COVERAGE_SQL = "WITH " + TOKENS_CTE + """,
occ AS (SELECT split, review_id, unnest(tokens) AS token FROM toks),
per_split AS (
  SELECT o.split, count(*) AS tokens, count(*) FILTER (WHERE v.token IS NULL) AS unknown
  FROM occ o LEFT JOIN vocab v ON o.token = v.token GROUP BY o.split),
docs AS (SELECT split, count(*) AS documents FROM toks GROUP BY split)
SELECT d.split, d.documents, coalesce(p.tokens, 0) AS tokens, coalesce(p.unknown, 0) AS unknown,
       CASE WHEN coalesce(p.tokens, 0) = 0 THEN NULL ELSE p.unknown / p.tokens END AS unknown_share
FROM docs d LEFT JOIN per_split p USING (split)"""

ENCODE_REVIEWS_SQL = "WITH " + TOKENS_CTE + """,
occ AS (SELECT review_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM toks),
ids AS (
  SELECT o.review_id, list(coalesce(v.id, 0)::INT ORDER BY o.pos) AS ids
  FROM occ o LEFT JOIN vocab v ON o.token = v.token GROUP BY o.review_id)
SELECT t.review_id, t.split, t.label::INT AS label, t.tokens, len(t.tokens)::INT AS length,
       coalesce(i.ids, []::INT[]) AS ids
FROM toks t LEFT JOIN ids i USING (review_id)"""

DECODE_IDS_SQL = "WITH " + TOKENS_CTE + """
SELECT t.review_id, coalesce(d.decoded, []::VARCHAR[]) AS decoded
FROM toks t LEFT JOIN (
  SELECT o.review_id, list(CASE WHEN v.token IS NULL THEN '<unk>' ELSE o.token END ORDER BY o.pos) AS decoded
  FROM (SELECT review_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM toks) o
  LEFT JOIN vocab v ON o.token = v.token GROUP BY o.review_id) d USING (review_id)"""

CNN_INPUTS_SQL = "WITH " + TOKENS_CTE + """,
occ AS (SELECT review_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM toks),
ids AS (
  SELECT o.review_id, list(coalesce(v.id, 0)::INT ORDER BY o.pos) AS ids
  FROM occ o LEFT JOIN vocab v ON o.token = v.token GROUP BY o.review_id),
j AS (SELECT t.review_id, coalesce(i.ids, []::INT[]) AS ids, len(t.tokens)::INT AS length
      FROM toks t LEFT JOIN ids i USING (review_id))
SELECT review_id,
       CASE WHEN len(ids) >= 5 THEN ids ELSE list_concat(ids, list_transform(range(5 - len(ids)), lambda x: 1)) END AS ids_padded,
       length
FROM j"""

LABEL_VOCAB_ENCODE_SQL = """
WITH l AS (
  SELECT coarse AS label_name, (row_number() OVER (ORDER BY count(*) DESC, coarse COLLATE "C") - 1)::INT AS label_id
  FROM questions WHERE split = 'train' GROUP BY coarse)
SELECT question_id, l.label_id FROM questions q JOIN l ON q.coarse = l.label_name"""

CLASS_BALANCE_SQL = """
WITH c AS (SELECT split, coarse AS label, count(*) AS count FROM questions GROUP BY split, coarse)
SELECT split, label, count, count / sum(count) OVER (PARTITION BY split) AS share FROM c"""

CASED_TOKEN_FREQUENCIES_SQL = "WITH " + CLEAN_REVIEWS_CTE + r""",
t AS (SELECT unnest(regexp_extract_all(text, '''\p{L}+|[\p{L}\p{N}]+|[^\s\p{L}\p{N}]')) AS token
      FROM clean_reviews WHERE split = 'train'),
f AS (SELECT token, count(*) AS freq FROM t GROUP BY token)
SELECT token, freq, row_number() OVER (ORDER BY freq DESC, token COLLATE "C") AS rank FROM f"""

TOKENIZED_REVIEWS_SQL = "WITH " + TOKENS_CTE + """
SELECT review_id, split, label::INT AS label, tokens FROM toks"""

REVIEW_REJECTS_SQL = """
SELECT review_id, split,
       CASE WHEN text IS NULL THEN 'null_text'
            WHEN regexp_matches(text, '^\\s*$') THEN 'blank_text'
            ELSE 'bad_label' END AS reason
FROM reviews
WHERE split IN ('train', 'test')
  AND (text IS NULL OR regexp_matches(text, '^\\s*$') OR label IS NULL
       OR lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) NOT IN ('pos', 'neg'))"""

QUESTION_VOCAB_COVERAGE_SQL = f"""
WITH q AS (SELECT question_id, split, {BASIC_TOKENS.format(t='text')} AS tokens FROM questions),
f AS (SELECT t AS token, count(*) AS freq FROM (SELECT unnest(tokens) AS t FROM q WHERE split = 'train') GROUP BY t),
vocab AS (SELECT token FROM f WHERE freq >= 2 UNION SELECT '<unk>' UNION SELECT '<pad>'),
occ AS (SELECT split, unnest(tokens) AS token FROM q),
per_split AS (
  SELECT o.split, count(*) AS tokens, count(*) FILTER (WHERE v.token IS NULL) AS unknown
  FROM occ o LEFT JOIN vocab v ON o.token = v.token GROUP BY o.split),
docs AS (SELECT split, count(*) AS documents FROM q GROUP BY split)
SELECT d.split, d.documents, coalesce(p.tokens, 0) AS tokens, coalesce(p.unknown, 0) AS unknown,
       CASE WHEN coalesce(p.tokens, 0) = 0 THEN NULL ELSE p.unknown / p.tokens END AS unknown_share
FROM docs d LEFT JOIN per_split p USING (split)"""
