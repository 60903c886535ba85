"""Shared building blocks of the SQL statements that state job results (DuckDB dialect).

The views are the tables of a data folder, under their own names. The
blocks restate the classifier's rules in SQL, independently of the Spark
code: documents are lines with a tab, tokens are the pieces of the body
between ASCII white space with non-word characters deleted, and classes are
topic codes without a parent, matched as substrings.
"""

CORPUS_CTES = r"""
WITH classes AS (SELECT code AS label FROM topic_codes WHERE parent IS NULL),
train_docs AS (
  SELECT file_path, byte_offset,
         substr(line, 1, strpos(line, chr(9)) - 1) AS labels,
         substr(line, strpos(line, chr(9)) + 1) AS text
  FROM train_lines WHERE strpos(line, chr(9)) > 0),
train_tok AS (
  SELECT *, list_filter(string_split_regex(
           regexp_replace(text, '[^A-Za-z0-9_ \t\n\r\x0B\f]+', '', 'g'),
           '[ \t\n\r\x0B\f]+'), lambda x: x <> '') AS tokens
  FROM train_docs),
test_docs AS (
  SELECT file_path, byte_offset,
         substr(line, 1, strpos(line, chr(9)) - 1) AS labels,
         substr(line, strpos(line, chr(9)) + 1) AS text
  FROM test_lines WHERE strpos(line, chr(9)) > 0),
test_tok AS (
  SELECT *, list_filter(string_split_regex(
           regexp_replace(text, '[^A-Za-z0-9_ \t\n\r\x0B\f]+', '', 'g'),
           '[ \t\n\r\x0B\f]+'), lambda x: x <> '') AS tokens
  FROM test_docs),
assigned AS (
  SELECT d.file_path, d.byte_offset, d.tokens, c.label
  FROM train_tok d JOIN classes c ON contains(d.labels, c.label)),
occurrences AS (SELECT label, unnest(tokens) AS token FROM assigned),
term_counts AS (SELECT label, token, count(*)::BIGINT AS n FROM occurrences GROUP BY label, token),
vocab AS (SELECT DISTINCT unnest(tokens) AS token FROM train_tok),
stats AS (
  SELECT c.label,
         (SELECT count(*) FROM assigned a WHERE a.label = c.label)::BIGINT AS class_docs,
         (SELECT coalesce(sum(len(a.tokens)), 0) FROM assigned a WHERE a.label = c.label)::BIGINT AS class_tokens,
         (SELECT count(*) FROM train_docs)::BIGINT AS total_docs,
         (SELECT count(*) FROM vocab)::BIGINT AS vocab_size,
         (SELECT count(*) FROM classes)::DOUBLE AS k
  FROM classes c)
"""

SCORING_CTES = CORPUS_CTES + r""",
test_terms AS (
  SELECT file_path, byte_offset, labels, token, count(*)::BIGINT AS tf
  FROM (SELECT file_path, byte_offset, labels, unnest(tokens) AS token FROM test_tok)
  GROUP BY ALL),
candidates AS (SELECT t.*, c.label FROM test_terms t CROSS JOIN classes c),
looked_up AS (
  SELECT c.*, coalesce(tc.n, 0)::BIGINT AS n
  FROM candidates c LEFT JOIN term_counts tc USING (label, token)),
likelihoods AS (
  SELECT l.*, ln((l.n + 1.0 / s.vocab_size) / (s.class_tokens + 1.0)) AS log_lik
  FROM looked_up l JOIN stats s USING (label)),
priors AS (SELECT label, ln((class_docs + 1.0 / k) / (total_docs + 1.0)) AS log_prior FROM stats),
scores AS (
  SELECT l.file_path, l.byte_offset, l.labels, l.label,
         any_value(p.log_prior) + sum(l.tf * l.log_lik) AS score
  FROM likelihoods l JOIN priors p USING (label)
  GROUP BY l.file_path, l.byte_offset, l.labels, l.label),
preds AS (
  SELECT file_path, byte_offset, labels,
         arg_min(label, (-score, label)) AS predicted, max(score) AS score
  FROM scores GROUP BY file_path, byte_offset, labels),
hits AS (SELECT *, contains(labels, predicted) AS hit FROM preds)
"""


# Whole-code matching: labels split at commas, each code trimmed.
_CODES = (r"string_split_regex(regexp_replace({x}, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'), "
          r"'[ \t\n\r\x0B\f]*,[ \t\n\r\x0B\f]*')")

BY_CODE_SCORING_CTES = (
    SCORING_CTES
    .replace("JOIN classes c ON contains(d.labels, c.label)",
             "JOIN classes c ON list_contains(" + _CODES.format(x="d.labels") + ", c.label)")
    .replace("contains(labels, predicted) AS hit",
             "list_contains(" + _CODES.format(x="labels") + ", predicted) AS hit"))

SUBTOPIC_SCORING_CTES = BY_CODE_SCORING_CTES.replace(
    "WITH classes AS (SELECT code AS label FROM topic_codes WHERE parent IS NULL)",
    "WITH classes AS (SELECT code AS label FROM topic_codes "
    "WHERE parent IN (SELECT code FROM topic_codes WHERE parent IS NULL))")

ACCURACY_SELECT = """
SELECT count_if(hit)::BIGINT AS correct, count(*)::BIGINT AS total,
       CASE WHEN count(*) > 0 THEN count_if(hit) / count(*) END::DOUBLE AS accuracy
FROM hits
"""

REPORT_SELECT = """
SELECT correct, total, accuracy,
       CASE WHEN total > 0 THEN 'Percent correct: ' || correct || '/' || total || ' = '
            || CAST(100.0 * correct / total AS VARCHAR) || '%' END AS report
FROM (""" + ACCURACY_SELECT + ")"

CROSS_VALIDATION_SQL = r"""
WITH classes AS (SELECT code AS label FROM topic_codes WHERE parent IS NULL),
numbered AS (
  SELECT file_path, byte_offset, line,
         (row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) % 5)::BIGINT AS fold
  FROM train_lines),
tok AS (
  SELECT file_path, byte_offset, fold, labels, list_filter(string_split_regex(
           regexp_replace(text, '[^A-Za-z0-9_ \t\n\r\x0B\f]+', '', 'g'),
           '[ \t\n\r\x0B\f]+'), lambda x: x <> '') AS tokens
  FROM (SELECT file_path, byte_offset, fold,
               substr(line, 1, strpos(line, chr(9)) - 1) AS labels,
               substr(line, strpos(line, chr(9)) + 1) AS text
        FROM numbered WHERE strpos(line, chr(9)) > 0)),
folds AS (SELECT range::BIGINT AS f FROM range(5)),
tr AS (SELECT fo.f, t.* FROM folds fo JOIN tok t ON t.fold <> fo.f),
assigned AS (SELECT tr.f, tr.tokens, c.label FROM tr JOIN classes c ON contains(tr.labels, c.label)),
tc AS (SELECT f, label, token, count(*)::BIGINT AS n
       FROM (SELECT f, label, unnest(tokens) AS token FROM assigned) GROUP BY ALL),
per_class AS (SELECT f, label, count(*) AS class_docs, sum(len(tokens)) AS class_tokens
              FROM assigned GROUP BY f, label),
per_fold AS (SELECT f, count(*) AS total_docs FROM tr GROUP BY f),
vocab AS (SELECT f, count(DISTINCT token) AS vocab_size
          FROM (SELECT f, unnest(tokens) AS token FROM tr) GROUP BY f),
stats AS (
  SELECT fo.f, c.label, coalesce(pc.class_docs, 0) AS class_docs,
         coalesce(pc.class_tokens, 0) AS class_tokens, pf.total_docs, v.vocab_size,
         (SELECT count(*) FROM classes)::DOUBLE AS k
  FROM folds fo CROSS JOIN classes c
  LEFT JOIN per_class pc ON pc.f = fo.f AND pc.label = c.label
  JOIN per_fold pf ON pf.f = fo.f JOIN vocab v ON v.f = fo.f),
terms AS (
  SELECT fold AS f, file_path, byte_offset, labels, token, count(*)::BIGINT AS tf
  FROM (SELECT fold, file_path, byte_offset, labels, unnest(tokens) AS token FROM tok
        WHERE len(tokens) > 0) GROUP BY ALL),
scores AS (
  SELECT t.f, t.file_path, t.byte_offset, t.labels, s.label,
         any_value(ln((s.class_docs + 1.0 / s.k) / (s.total_docs + 1.0)))
         + sum(t.tf * ln((coalesce(tc.n, 0) + 1.0 / s.vocab_size) / (s.class_tokens + 1.0))) AS score
  FROM terms t JOIN stats s ON s.f = t.f
  LEFT JOIN tc ON tc.f = t.f AND tc.label = s.label AND tc.token = t.token
  GROUP BY t.f, t.file_path, t.byte_offset, t.labels, s.label),
preds AS (
  SELECT f, file_path, byte_offset, labels, arg_min(label, (-score, label)) AS predicted
  FROM scores GROUP BY f, file_path, byte_offset, labels)
SELECT fo.f AS fold, pf.total_docs::BIGINT AS train_docs,
       count_if(contains(p.labels, p.predicted))::BIGINT AS correct,
       count(p.predicted)::BIGINT AS total,
       CASE WHEN count(p.predicted) > 0
            THEN count_if(contains(p.labels, p.predicted)) / count(p.predicted) END::DOUBLE AS accuracy
FROM folds fo JOIN per_fold pf ON pf.f = fo.f LEFT JOIN preds p ON p.f = fo.f
GROUP BY fo.f, pf.total_docs
"""
