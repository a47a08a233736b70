"""Reference SQL (DuckDB dialect) stating what the exact jobs return.

Every statement reads the input tables registered as views under their own
names (``letter_manifest``, ``letter_files``, ``experiment_grid``) and starts
from ``LETTER_CORPUS_SQL``, the corpus build written as common table
expressions.  The tests run these statements in DuckDB and compare them with
the Spark jobs row for row.
"""

from __future__ import annotations

from epistle.functions.stopwords import english_stop_words
from epistle.functions.text import ASCII_PUNCTUATION


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


# White space as the Spark jobs define it (RE2 has no Unicode \s).
WS = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"
NON_WS = r"[^\s\p{Z}\x0b\x1c-\x1f\x85]"
TOKEN = r"[\p{L}\p{N}_]+(?:[-.'][\p{L}\p{N}_]+)*|" + NON_WS
ENUM = r"\n([0-9]{1,2})\." + WS + r"[a-zA-Z]"

LETTER_CORPUS_SQL = r"""
WITH m AS (
  SELECT DISTINCT pk_id, split,
    CASE WHEN trim(category) = '' THEN NULL ELSE upper(trim(category)) END AS category,
    CASE WHEN trim(master_tree) = '' THEN NULL ELSE master_tree END AS master_tree,
    CASE WHEN trim(file_type) = '' THEN NULL ELSE lower(trim(file_type)) END AS file_type
  FROM letter_manifest
),
conflict AS (SELECT pk_id FROM m GROUP BY pk_id HAVING count(*) > 1),
accepted AS (SELECT * FROM m WHERE pk_id NOT IN (SELECT pk_id FROM conflict)),
rejected AS (SELECT * FROM m WHERE pk_id IN (SELECT pk_id FROM conflict)),
f0 AS (SELECT DISTINCT ON (path, modified) path, modified, text FROM letter_files),
f1 AS (
  SELECT path, modified, text,
    CASE WHEN regexp_matches(path, '^(train|test)_set/([0-9]+)\.[tT][xX][tT]$')
         THEN TRY_CAST(regexp_extract(path, '^(train|test)_set/([0-9]+)', 2) AS BIGINT) END AS fpk,
    regexp_extract(path, '^(train|test)_set/', 1) AS fs
  FROM f0
),
f2 AS (SELECT path, modified, text, fpk, CASE WHEN fpk IS NOT NULL THEN fs END AS fsplit FROM f1),
ranked AS (
  SELECT *, CASE WHEN fpk IS NOT NULL THEN
    row_number() OVER (PARTITION BY fsplit, fpk ORDER BY modified DESC, path ASC) END AS rk
  FROM f2
),
winners AS (SELECT fsplit AS split, fpk AS pk_id, path, modified, text FROM ranked WHERE rk = 1),
corpus AS (
  SELECT a.pk_id, a.split, a.category, a.master_tree, a.file_type,
    regexp_replace(regexp_replace(w.text, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS text
  FROM accepted a JOIN winners w ON a.split = w.split AND a.pk_id = w.pk_id
),
short AS (SELECT * FROM corpus WHERE length(text) < 35000),
trainable AS (
  SELECT * FROM short WHERE category IN (SELECT category FROM short WHERE split = 'train' AND category IS NOT NULL)
),
feats AS (
  SELECT pk_id, split, category, file_type, text,
    length(text)::BIGINT AS letter_length,
    len(regexp_extract_all(text, '""" + NON_WS + r"""+'))::BIGINT AS word_count,
    regexp_extract_all(text, '""" + ENUM + r"""', 1) AS items,
    contains(lower(text), 'united states securities and exchange commission')
      OR contains(lower(text), 'washington, d.c. 20549-4628')
      OR contains(lower(text), 'division of corporation finance') AS sec_header_presence,
    contains(lower(text), 'response :') OR contains(lower(text), 'responses :') AS response_presence,
    contains(lower(text), 'we have reviewed your filing and have the following comments.')
      OR contains(lower(text), 'after reviewing your response to these comments, we may have additional comments.')
      AS cl_sentence_presence
  FROM corpus
),
raw AS (
  SELECT pk_id, split, category, file_type, letter_length, word_count,
    letter_length::DOUBLE / (word_count + 1) AS word_density,
    len(items) > 0 AS enumeration_presence, len(items)::BIGINT AS enumeration_count,
    len(items) <> len(list_distinct(items)) AS enumeration_repeated,
    sec_header_presence, response_presence, cl_sentence_presence
  FROM feats
),
toks AS (
  SELECT pk_id, category, regexp_extract_all(lower(text), '""" + TOKEN.replace("'", "''") + r"""') AS tokens FROM corpus
)
"""

_RAW_COLS = ("letter_length, word_count, word_density, enumeration_presence, enumeration_count, "
             "enumeration_repeated, sec_header_presence, response_presence, cl_sentence_presence")

_PUNCT_AND_STOP = ", ".join(_quote(w) for w in sorted(set(english_stop_words()) | set(ASCII_PUNCTUATION)))

_BODIES = {
    "ingest_letter_corpus": "SELECT pk_id, split, category, master_tree, file_type, text FROM corpus",
    "corpus_quarantine": """
      SELECT 'manifest' AS source, pk_id, split, NULL::VARCHAR AS path, NULL::TIMESTAMP AS modified,
             'conflicting_manifest' AS reason FROM rejected
      UNION ALL
      SELECT 'manifest', pk_id, split, NULL, NULL, 'missing_file' FROM accepted a
        WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.split = a.split AND w.pk_id = a.pk_id)
      UNION ALL
      SELECT 'file', NULL, NULL, path, modified::TIMESTAMP, 'bad_path' FROM ranked WHERE fpk IS NULL
      UNION ALL
      SELECT 'file', fpk, fsplit, path, modified::TIMESTAMP, 'superseded' FROM ranked WHERE rk > 1
      UNION ALL
      SELECT 'file', w.pk_id, w.split, w.path, w.modified::TIMESTAMP,
             CASE WHEN EXISTS (SELECT 1 FROM rejected r WHERE r.split = w.split AND r.pk_id = w.pk_id)
                  THEN 'conflicting_manifest' ELSE 'unlisted_file' END
        FROM winners w
        WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.split = w.split AND a.pk_id = w.pk_id)
    """,
    "drop_long_documents": "SELECT pk_id, split, category, master_tree, file_type, text FROM short",
    "untrainable_classes": """
      SELECT DISTINCT category FROM short WHERE split = 'test' AND category IS NOT NULL
      EXCEPT SELECT DISTINCT category FROM short WHERE split = 'train' AND category IS NOT NULL
    """,
    "drop_untrainable_classes": "SELECT pk_id, split, category, master_tree, file_type, text FROM trainable",
    "head_letters": """
      SELECT pk_id, split, category, master_tree, file_type, text FROM trainable WHERE split = 'train'
      ORDER BY pk_id LIMIT 1000
    """,
    "clean_corpus_export": "SELECT pk_id, category, file_type, split || '_set/' AS path FROM trainable",
    "extract_raw_features": f"SELECT pk_id, {_RAW_COLS} FROM raw",
    "phrase_presence": "SELECT pk_id, contains(lower(text), 'financial statements') AS present FROM corpus",
    "class_phrase_flags": """
      SELECT pk_id,
        contains(lower(text), 'defense in any proceeding initiated by') AS acak_defense,
        contains(lower(text), 'or any person under') AS acak_any_person,
        contains(lower(text), 'from taking any action') AS acak_taking_action,
        contains(lower(text), 'financial statements') AS cl_financial_statements,
        contains(lower(text), 'branch chief') AS fl_branch_chief,
        contains(lower(text), 'chief financial') AS fl_chief_financial,
        contains(lower(text), 'financial officer') AS fl_financial_officer,
        contains(lower(text), '10-k for') AS fl_10k_for,
        contains(lower(text), 'form 10-k') AS fl_form_10k
      FROM corpus
    """,
    "combined_phrase_flags": """
      SELECT pk_id,
        contains(lower(text), 'defense in any proceeding initiated by') AND contains(lower(text), 'or any person under') AS acak_12,
        contains(lower(text), 'defense in any proceeding initiated by') AND contains(lower(text), 'from taking any action') AS acak_13,
        contains(lower(text), 'defense in any proceeding initiated by') AND contains(lower(text), 'or any person under')
          AND contains(lower(text), 'from taking any action') AS acak_123
      FROM corpus
    """,
    "line_break_counts": "SELECT pk_id, (length(text) - length(replace(text, chr(10), '')))::BIGINT AS line_breaks FROM corpus",
    "truncate_letters": "SELECT pk_id, substring(text, 1, 15000) AS text_head FROM corpus",
    "strip_non_ascii": r"SELECT pk_id, regexp_replace(text, '[^\x00-\x7F]', '', 'g') AS text_ascii FROM corpus",
    "tokenize_letters": "SELECT pk_id, regexp_extract_all(text, '" + TOKEN.replace("'", "''") + "') AS tokens FROM corpus",
    "remove_stop_words": f"""
      SELECT pk_id, array_to_string(list_filter(tokens, lambda t: t NOT IN ({_PUNCT_AND_STOP})), ' ') AS text_filtered
      FROM toks
    """,
    "describe_corpus": """
      WITH long AS (
        SELECT 'split' AS column_name, split AS value FROM corpus UNION ALL
        SELECT 'category', category FROM corpus UNION ALL
        SELECT 'master_tree', master_tree FROM corpus UNION ALL
        SELECT 'file_type', file_type FROM corpus
      ),
      counts AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
      names AS (SELECT * FROM (VALUES ('split'), ('category'), ('master_tree'), ('file_type')) t(column_name))
      SELECT nm.column_name,
        coalesce((SELECT sum(n) FROM counts c WHERE c.column_name = nm.column_name), 0)::BIGINT AS n_filled,
        (SELECT count(*) FROM counts c WHERE c.column_name = nm.column_name)::BIGINT AS n_distinct,
        (SELECT value FROM counts c WHERE c.column_name = nm.column_name ORDER BY n DESC, value LIMIT 1) AS top,
        coalesce((SELECT n FROM counts c WHERE c.column_name = nm.column_name ORDER BY n DESC, value LIMIT 1), 0)::BIGINT AS top_n
      FROM names nm
    """,
    "class_distribution": """
      SELECT category, count(*)::BIGINT AS n,
        round_even(count(*) * 100.0 / sum(count(*)) OVER () * 100, 0) / 100 AS pct
      FROM corpus WHERE category IS NOT NULL GROUP BY category
    """,
    "length_tail_report": """
      WITH lim(limit_chars) AS (VALUES (35000::BIGINT), (40000::BIGINT))
      SELECT limit_chars,
        (SELECT count(*) FROM raw WHERE letter_length > limit_chars)::BIGINT AS n_over,
        round_even((SELECT count(*) FROM raw WHERE letter_length > limit_chars) * 100.0 / (SELECT count(*) FROM raw) * 100, 0) / 100 AS pct,
        coalesce((SELECT list_sort(list(DISTINCT category)) FROM raw WHERE letter_length > limit_chars AND category IS NOT NULL), []::VARCHAR[]) AS classes
      FROM lim
    """,
    "repeated_enumerations_by_class": """
      WITH per AS (
        SELECT category, count(*) FILTER (WHERE enumeration_repeated)::BIGINT AS n_repeated
        FROM raw WHERE category IS NOT NULL AND enumeration_presence GROUP BY category
      )
      SELECT category, n_repeated,
        CASE WHEN sum(n_repeated) OVER () = 0 THEN NULL
             ELSE round_even(n_repeated * 100.0 / sum(n_repeated) OVER () * 100, 0) / 100 END AS pct
      FROM per
    """,
    "word_frequencies": "SELECT t AS term, count(*)::BIGINT AS n FROM (SELECT unnest(tokens) AS t FROM toks) GROUP BY t",
    "bigram_frequencies": """
      WITH pairs AS (
        SELECT category, tokens[i] AS w1, tokens[i + 1] AS w2
        FROM (SELECT category, tokens, unnest(range(1, len(tokens))) AS i FROM toks WHERE len(tokens) >= 2)
      )
      SELECT '*' AS scope, w1, w2, count(*)::BIGINT AS n FROM pairs GROUP BY w1, w2
      UNION ALL
      SELECT category, w1, w2, count(*)::BIGINT FROM pairs WHERE category IS NOT NULL GROUP BY category, w1, w2
    """,
    "top_bigrams_by_class": """
      WITH pairs AS (
        SELECT category, tokens[i] AS w1, tokens[i + 1] AS w2
        FROM (SELECT category, tokens, unnest(range(1, len(tokens))) AS i FROM toks WHERE len(tokens) >= 2)
      ),
      c AS (SELECT category, w1, w2, count(*)::BIGINT AS n FROM pairs WHERE category IS NOT NULL GROUP BY 1, 2, 3),
      r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, w1, w2)::INTEGER AS rank FROM c)
      SELECT category, rank, w1, w2, n FROM r WHERE rank <= 20
    """,
    "encode_labels": """
      SELECT category, (row_number() OVER (ORDER BY category) - 1)::INTEGER AS label
      FROM (SELECT DISTINCT category FROM trainable WHERE split = 'train')
    """,
    "holdout_splits": """
      WITH t AS (SELECT pk_id FROM trainable WHERE split = 'train'),
      h AS (
        SELECT s::INTEGER AS seed, pk_id,
          ('0x' || substring(md5(s::VARCHAR || ':' || pk_id::VARCHAR), 1, 8))::BIGINT AS h
        FROM t, range(0, 5) r(s)
      ),
      roles AS (SELECT *, CASE WHEN h % 100 < 20 THEN 'holdout' ELSE 'fit' END AS role FROM h)
      SELECT seed, pk_id, role, row_number() OVER (PARTITION BY seed, role ORDER BY h, pk_id)::BIGINT AS rank FROM roles
    """,
    "value_counts_by_class": """
      SELECT 'enumeration_count' AS feature, category, enumeration_count AS value, count(*)::BIGINT AS n
      FROM raw WHERE category IS NOT NULL GROUP BY category, enumeration_count
    """,
    "constant_baseline": "SELECT pk_id, category, 'RL' AS prediction FROM trainable WHERE split = 'test'",
    "flag_support": """
      WITH f AS (
        SELECT category,
          contains(lower(text), 'defense in any proceeding initiated by') AS a1,
          contains(lower(text), 'or any person under') AS a2,
          contains(lower(text), 'from taking any action') AS a3
        FROM corpus
      ),
      s AS (SELECT count(*) FILTER (WHERE a1) AS f1, count(*) FILTER (WHERE a2) AS f2, count(*) FILTER (WHERE a3) AS f3,
                   count(*) FILTER (WHERE a1 AND a2) AS f12, count(*) FILTER (WHERE a1 AND a3) AS f13,
                   count(*) FILTER (WHERE a1 AND a2 AND a3) AS f123,
                   count(*) FILTER (WHERE category = 'ACAK') AS cs FROM f)
      SELECT 'acak_defense' AS flag, f1::BIGINT AS n_true, cs::BIGINT AS class_size FROM s UNION ALL
      SELECT 'acak_any_person', f2, cs FROM s UNION ALL
      SELECT 'acak_taking_action', f3, cs FROM s UNION ALL
      SELECT 'acak_12', f12, cs FROM s UNION ALL
      SELECT 'acak_13', f13, cs FROM s UNION ALL
      SELECT 'acak_123', f123, cs FROM s
    """,
}

# value_counts_by_class also covers the frequent-term hit counts, which need
# the corpus-wide extreme terms; the reference statement states the
# enumeration_count part, checked separately in the tests.
PARTIAL = {"value_counts_by_class"}


def _compose(body: str) -> str:
    """Append a statement to the corpus CTEs; its own WITH list continues theirs."""
    text = body.strip()
    if text.upper().startswith("WITH "):
        return LETTER_CORPUS_SQL + ", " + text[5:]
    return LETTER_CORPUS_SQL + text


def reference_sql() -> dict[str, str]:
    """``{job name: SQL}`` for every job with a complete reference statement."""
    return {name: _compose(body) for name, body in _BODIES.items() if name not in PARTIAL}


def partial_sql() -> dict[str, str]:
    """Statements that state one part of a job's rows (used by the tests only)."""
    return {name: _compose(_BODIES[name]) for name in PARTIAL}
