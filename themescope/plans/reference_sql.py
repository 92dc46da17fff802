"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes the same table as the job of the same name in
``jobs`` over views named after the warehouse tables.  They are written the
straightforward way (row-level self-joins, window functions), independently of
the Spark formulation, and the tests compare the two.  Parameters the jobs
derive from the data (the tenant, its latest posting date) are derived the
same way here.
"""

from __future__ import annotations

from themescope.functions.emoji import EMOJI_PATTERN
from themescope.schema import ASCII_PUNCTUATION, TRIM_CHARS, WHITESPACE, WHITESPACE_CLASS


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


WS = _lit(WHITESPACE)
TRIM = _lit(TRIM_CHARS)
PUNCT = _lit(ASCII_PUNCTUATION)
EMOJI = _lit(EMOJI_PATTERN)
WSPLIT = _lit(WHITESPACE_CLASS + "+")
TOKEN = _lit(r"[\p{L}\p{N}_]{2,}")
SPAN_COLS = (
    "comment_unique_key, theme, span_ord, theme_text, theme_start_char, theme_end_char, "
    "theme_start_token, theme_end_token"
)

TENANT_CTE = """
tenant AS (
  SELECT up_id AS t FROM comment_facts WHERE up_id > 0
  GROUP BY up_id ORDER BY count(*) DESC, up_id LIMIT 1
)"""

TENANT_ROWS_CTE = TENANT_CTE + """,
trows AS (
  SELECT c.comment_unique_key, CAST(f.posted_date AS DATE) AS posted_date, c.cleaned_comment
  FROM cleaned_comments c JOIN comment_facts f ON c.comment_unique_key = f.comment_unique_key
  WHERE f.up_id = (SELECT t FROM tenant) AND c.cleaned_comment IS NOT NULL
)"""

JOIN_COMMENTS_FACTS_SQL = """
SELECT c.comment_unique_key, c.cleaned_comment, f.up_id, f.posted_date, f.loaded_at
FROM cleaned_comments c JOIN comment_facts f ON c.comment_unique_key = f.comment_unique_key
"""

FILTER_TENANT_COMMENTS_SQL = "WITH" + TENANT_ROWS_CTE + "\nSELECT * FROM trows"

RANK_BY_RECENCY_SQL = (
    "WITH"
    + TENANT_ROWS_CTE
    + """
SELECT *, ROW_NUMBER() OVER (ORDER BY posted_date DESC NULLS FIRST, comment_unique_key) AS rn FROM trows"""
)

LATEST_COMMENTS_SQL = (
    "WITH"
    + TENANT_ROWS_CTE
    + """
SELECT comment_unique_key, posted_date, cleaned_comment FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY posted_date DESC NULLS FIRST, comment_unique_key) AS rn FROM trows
) WHERE rn <= 10000"""
)

LATEST_COMMENTS_ALL_TENANTS_SQL = """
SELECT up_id, comment_unique_key, posted_date, cleaned_comment FROM (
  SELECT f.up_id, c.comment_unique_key, CAST(f.posted_date AS DATE) AS posted_date, c.cleaned_comment,
         ROW_NUMBER() OVER (PARTITION BY f.up_id
                            ORDER BY CAST(f.posted_date AS DATE) DESC NULLS FIRST, c.comment_unique_key) AS rn
  FROM cleaned_comments c JOIN comment_facts f ON c.comment_unique_key = f.comment_unique_key
  WHERE f.up_id > 0 AND c.cleaned_comment IS NOT NULL
) WHERE rn <= 10000
"""

EXPORT_BUSIEST_TENANT_ON_DATE_SQL = (
    "WITH"
    + TENANT_ROWS_CTE
    + """,
d AS (SELECT max(CAST(posted_date AS DATE)) AS d FROM comment_facts WHERE up_id = (SELECT t FROM tenant))
SELECT comment_unique_key, posted_date, cleaned_comment FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY comment_unique_key) AS rn FROM trows
  WHERE posted_date = (SELECT d FROM d)
) WHERE rn <= 10000"""
)

EXPORT_BUSIEST_TENANT_INCREMENT_SQL = (
    "WITH"
    + TENANT_ROWS_CTE
    + """
SELECT comment_unique_key, posted_date, cleaned_comment FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY posted_date DESC NULLS FIRST, comment_unique_key) AS rn FROM trows
  WHERE comment_unique_key NOT IN (SELECT comment_unique_key FROM run_ledger)
) WHERE rn <= 10000"""
)

SOURCE_ORPHANS_SQL = """
SELECT 'fact_only' AS side, comment_unique_key, count(*) AS n_rows FROM comment_facts
WHERE comment_unique_key NOT IN (SELECT comment_unique_key FROM cleaned_comments) GROUP BY 2
UNION ALL
SELECT 'comment_only', comment_unique_key, count(*) FROM cleaned_comments
WHERE comment_unique_key NOT IN (SELECT comment_unique_key FROM comment_facts) GROUP BY 2
"""

REPEATED_COMMENT_KEYS_SQL = """
WITH c AS (SELECT comment_unique_key, count(*) AS comment_rows FROM cleaned_comments GROUP BY 1),
f AS (SELECT comment_unique_key, count(*) AS fact_rows, count(DISTINCT CAST(posted_date AS DATE)) AS dates,
             count(DISTINCT up_id) AS tenants FROM comment_facts GROUP BY 1)
SELECT comment_unique_key, comment_rows, fact_rows, comment_rows * fact_rows AS joined_rows, dates, tenants
FROM c JOIN f USING (comment_unique_key) WHERE comment_rows * fact_rows > 1
"""

EXCLUSIONS_CTE = f"""
ex AS (
  SELECT DISTINCT lower(trim(raw_line, {WS})) AS phrase FROM exclusion_lines
  WHERE lower(trim(raw_line, {WS})) <> ''
)"""

LOAD_EXCLUSIONS_SQL = "WITH" + EXCLUSIONS_CTE + "\nSELECT phrase FROM ex"

LOAD_THEMES_SQL = """
SELECT theme, theme_ord, model_uri, coalesce(threshold, 0.5) AS threshold
FROM theme_models WHERE model_uri IS NOT NULL
"""

THRESHOLD_PASS_CTE = f"""
thr AS (
  SELECT s.{SPAN_COLS.replace(', ', ', s.')}, CAST(s.score AS DOUBLE) AS score
  FROM span_hits s LEFT JOIN theme_models m ON s.theme = m.theme
  WHERE CAST(s.score AS DOUBLE) >= coalesce(m.threshold, 0.5)
)"""

FILTER_THRESHOLD_SQL = "WITH" + THRESHOLD_PASS_CTE + "\nSELECT * FROM thr"

FILTER_EXCLUSIONS_SQL = (
    "WITH"
    + EXCLUSIONS_CTE
    + f"""
SELECT {SPAN_COLS}, CAST(score AS DOUBLE) AS score FROM span_hits
WHERE lower(theme_text) NOT IN (SELECT phrase FROM ex)"""
)

ADMITTED_CTE = EXCLUSIONS_CTE + "," + THRESHOLD_PASS_CTE + """,
adm AS (SELECT * FROM thr WHERE lower(theme_text) NOT IN (SELECT phrase FROM ex))"""

ADMIT_SPANS_SQL = (
    "WITH"
    + ADMITTED_CTE
    + """
SELECT *, CAST(1 AS BIGINT) AS relevant, strftime(current_date, '%Y-%m-%d') AS pattern_check_date FROM adm"""
)

FLAG_EMOJI_SQL = f"""
SELECT {SPAN_COLS}, CAST(score AS DOUBLE) AS score,
       CAST(CASE WHEN regexp_matches(theme_text, {EMOJI}) THEN 0 ELSE 1 END AS BIGINT) AS relevant
FROM span_hits
"""


def _checked(source: str) -> str:
    """CTEs ``cm`` (one text per key) and ``chk`` (validity, repaired end) over ``source``."""
    return f"""
cm AS (SELECT comment_unique_key, max(cleaned_comment) AS txt FROM cleaned_comments GROUP BY 1),
chk0 AS (
  SELECT s.*, cm.txt,
    CASE WHEN cm.txt IS NULL THEN 'missing_comment'
         WHEN NOT (s.theme_start_char >= 0 AND s.theme_start_char <= s.theme_end_char
                   AND s.theme_end_char <= length(cm.txt)) THEN 'bad_offsets'
         WHEN substring(cm.txt, s.theme_start_char + 1, s.theme_end_char - s.theme_start_char)
              IS DISTINCT FROM s.theme_text THEN 'text_mismatch'
    END AS reason
  FROM {source} s LEFT JOIN cm ON s.comment_unique_key = cm.comment_unique_key
),
chk AS (
  SELECT *, reason IS NULL AS valid,
    theme_start_char + length(rtrim(theme_text, {TRIM})) AS trimmed_end
  FROM chk0
),
rep AS (
  SELECT * EXCLUDE (theme_text, theme_end_char, trimmed_end),
    theme_text AS raw_text, theme_end_char AS raw_end,
    CASE WHEN NOT valid THEN theme_end_char
         WHEN trimmed_end = theme_end_char AND theme_end_char < length(txt)
              AND substring(txt, theme_end_char + 1, 1) IN ('!', '?') THEN theme_end_char + 1
         ELSE trimmed_end END AS theme_end_char
  FROM chk
),
rep2 AS (
  SELECT * EXCLUDE (theme_end_char), theme_end_char,
    CASE WHEN valid THEN substring(txt, theme_start_char + 1, theme_end_char - theme_start_char)
         ELSE raw_text END AS theme_text
  FROM rep
)"""


RAW_SPANS_CTE = f"""
raw AS (SELECT {SPAN_COLS}, CAST(score AS DOUBLE) AS score FROM span_hits)"""

VALIDATE_SPANS_SQL = (
    "WITH" + RAW_SPANS_CTE + "," + _checked("raw")
    + """
SELECT comment_unique_key, theme, span_ord, theme_text, theme_start_char, theme_end_char, reason IS NULL AS valid
FROM chk"""
)

QUARANTINE_INVALID_SPANS_SQL = (
    "WITH" + RAW_SPANS_CTE + "," + _checked("raw")
    + """
SELECT comment_unique_key, theme, span_ord, theme_text, theme_start_char, theme_end_char, reason
FROM chk WHERE reason IS NOT NULL"""
)

REPAIR_BOUNDARIES_SQL = (
    "WITH" + RAW_SPANS_CTE + "," + _checked("raw")
    + f"""
SELECT {SPAN_COLS}, score FROM rep2"""
)

NORMALIZE_SPAN_TEXT_SQL = f"""
SELECT comment_unique_key, theme, span_ord, theme_text, norm_text,
  list_sort(list_distinct(list_filter(regexp_split_to_array(norm_text, {WSPLIT}), lambda w: w <> ''))) AS words,
  regexp_extract_all(norm_text, {TOKEN}) AS tokens
FROM (SELECT *, lower(translate(theme_text, {PUNCT}, '')) AS norm_text FROM span_hits)
"""


def _ordered(source: str, extra_order: str = "") -> str:
    """CTE ``ord`` numbering ``source`` rows per comment in emission order."""
    return f"""
ord AS (
  SELECT s.*, m.theme_ord,
    ROW_NUMBER() OVER (PARTITION BY s.comment_unique_key
                       ORDER BY m.theme_ord NULLS LAST, s.theme, s.span_ord, s.theme_text, s.theme_start_char,
                                s.theme_end_char, s.theme_start_token, s.theme_end_token, s.score{extra_order}) AS emit_pos
  FROM {source} s LEFT JOIN theme_models m ON s.theme = m.theme
)"""


FEATURES_CTE = f"""
feat AS (
  SELECT *,
    list_sort(list_distinct(list_filter(regexp_split_to_array(nt, {WSPLIT}), lambda w: w <> ''))) AS words,
    regexp_extract_all(nt, {TOKEN}) AS toks
  FROM (SELECT *, lower(translate(theme_text, {PUNCT}, '')) AS nt FROM ord)
),
feat2 AS (
  SELECT *, coalesce(list_sum(list_transform(list_distinct(toks),
              lambda t: len(list_filter(toks, lambda x: x = t)) * len(list_filter(toks, lambda x: x = t)))), 0) AS nsq
  FROM feat
),
pairs AS (
  SELECT a.comment_unique_key, a.emit_pos AS pos_a, b.emit_pos AS pos_b, a.theme AS theme_a, b.theme AS theme_b,
    a.theme_text AS text_a, b.theme_text AS text_b,
    a.theme_start_char AS start_a, a.theme_end_char AS end_a, b.theme_start_char AS start_b, b.theme_end_char AS end_b,
    length(a.theme_text) AS len_a, length(b.theme_text) AS len_b,
    list_sort(list_intersect(a.words, b.words)) AS common,
    CAST(coalesce(list_sum(list_transform(list_distinct(a.toks),
         lambda t: len(list_filter(a.toks, lambda x: x = t)) * len(list_filter(b.toks, lambda x: x = t)))), 0) AS BIGINT) AS dot,
    CAST(a.nsq AS BIGINT) AS norm_a, CAST(b.nsq AS BIGINT) AS norm_b
  FROM feat2 a JOIN feat2 b ON a.comment_unique_key = b.comment_unique_key AND a.emit_pos < b.emit_pos
   AND a.theme_end_char >= b.theme_start_char AND b.theme_end_char >= a.theme_start_char
),
near AS (
  SELECT *, CASE WHEN len_a < len_b THEN pos_a ELSE pos_b END AS loser
  FROM pairs
  WHERE len(common) > 0 AND dot > 0
    AND CAST(10000 AS HUGEINT) * dot * dot > CAST(4900 AS HUGEINT) * norm_a * norm_b
)"""

SPAN_EMISSION_ORDER_SQL = (
    "WITH" + RAW_SPANS_CTE + "," + _ordered("raw")
    + """
SELECT comment_unique_key, theme, span_ord, theme_text, theme_start_char, theme_end_char, score, emit_pos FROM ord"""
)

_PAIR_PRELUDE = "WITH" + RAW_SPANS_CTE + "," + _ordered("raw") + "," + FEATURES_CTE

SPAN_CANDIDATE_PAIRS_SQL = _PAIR_PRELUDE + """
SELECT comment_unique_key, pos_a, pos_b, theme_a, theme_b, text_a, text_b, start_a, end_a, start_b, end_b FROM pairs"""

SHARED_WORDS_SQL = _PAIR_PRELUDE + """
SELECT comment_unique_key, pos_a, pos_b, common, CAST(len(common) AS BIGINT) AS n_common FROM pairs"""

PAIR_COSINE_SQL = _PAIR_PRELUDE + """
SELECT comment_unique_key, pos_a, pos_b, dot, norm_a, norm_b,
  CASE WHEN norm_a = 0 OR norm_b = 0 THEN 0.0 ELSE dot / sqrt(CAST(norm_a AS DOUBLE) * norm_b) END AS cosine
FROM pairs"""

SPAN_OVERLAP_PAIRS_SQL = _PAIR_PRELUDE + """
SELECT comment_unique_key, pos_a, pos_b, theme_a, theme_b, text_a, text_b, theme_a = theme_b AS same_theme FROM near"""

SUPPRESS_SAME_THEME_SQL = _PAIR_PRELUDE + """
SELECT o.comment_unique_key, o.emit_pos, o.theme, o.span_ord, o.theme_text, o.theme_start_char, o.theme_end_char,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM near n WHERE n.comment_unique_key = o.comment_unique_key
                         AND n.loser = o.emit_pos AND n.theme_a = n.theme_b) THEN 0 ELSE 1 END AS BIGINT) AS relevant
FROM ord o"""

SUPPRESS_CROSS_THEME_SQL = _PAIR_PRELUDE + """,
lost AS (
  SELECT comment_unique_key, loser, bool_or(theme_a = theme_b) AS same, bool_or(theme_a <> theme_b) AS cross_
  FROM near GROUP BY 1, 2
)
SELECT o.comment_unique_key, o.emit_pos, o.theme, o.span_ord, o.theme_text,
  CAST(CASE WHEN coalesce(l.cross_, false) THEN 0 ELSE 1 END AS BIGINT) AS relevant_cross,
  CAST(CASE WHEN coalesce(l.cross_, false) OR coalesce(l.same, false) THEN 0 ELSE 1 END AS BIGINT) AS relevant
FROM ord o LEFT JOIN lost l ON o.comment_unique_key = l.comment_unique_key AND o.emit_pos = l.loser"""

CLEAN_CTE = (
    "WITH"
    + ADMITTED_CTE
    + ","
    + _checked("adm")
    + ","
    + _ordered("rep2", ", s.raw_text, s.raw_end")
    + ","
    + FEATURES_CTE
    + f""",
clean AS (
  SELECT o.*, regexp_matches(o.theme_text, {EMOJI}) AS emoji,
    CAST(CASE WHEN regexp_matches(o.raw_text, {EMOJI}) OR EXISTS (
      SELECT 1 FROM near n WHERE n.comment_unique_key = o.comment_unique_key
        AND n.loser = o.emit_pos AND n.theme_a = n.theme_b) THEN 0 ELSE 1 END AS BIGINT) AS relevant
  FROM ord o
)"""
)

CLEAN_SCORED_SPANS_SQL = CLEAN_CTE + f"""
SELECT {SPAN_COLS}, score, relevant FROM clean"""

CLASSIFY_RECOMMEND_SQL = CLEAN_CTE + """,
w AS (
  SELECT *, md5(theme_text) AS h FROM clean
),
p AS (
  SELECT *,
    1 + ('0x' || substring(h, 1, 1))::INT AS w1, 1 + ('0x' || substring(h, 2, 1))::INT AS w2,
    1 + ('0x' || substring(h, 3, 1))::INT AS w3
  FROM w
)
SELECT comment_unique_key, theme, span_ord, theme_text, relevant,
  CASE WHEN relevant = 1 AND length(theme_text) > 0 THEN
    CASE WHEN w1 >= w2 AND w1 >= w3 THEN 'yes' WHEN w2 >= w3 THEN 'no' ELSE 'neutral' END END AS recommend,
  CASE WHEN relevant = 1 AND length(theme_text) > 0 THEN
    CAST(greatest(w1, w2, w3) AS DOUBLE) / (w1 + w2 + w3) END AS confidence
FROM p"""

SPAN_STAGE_METRICS_SQL = CLEAN_CTE + """,
em AS (SELECT theme, count(*) AS emitted FROM span_hits GROUP BY 1),
st AS (
  SELECT theme, count(*) AS admitted,
    count(*) FILTER (WHERE regexp_matches(raw_text, """ + EMOJI + """)) AS emoji,
    count(*) FILTER (WHERE NOT valid) AS invalid,
    count(*) FILTER (WHERE valid AND theme_end_char <> raw_end) AS repaired,
    count(*) FILTER (WHERE NOT regexp_matches(raw_text, """ + EMOJI + """) AND relevant = 0) AS suppressed,
    count(*) FILTER (WHERE relevant = 1) AS relevant
  FROM clean GROUP BY 1
)
SELECT m.theme, coalesce(em.emitted, 0) AS emitted, coalesce(st.admitted, 0) AS admitted, coalesce(st.emoji, 0) AS emoji,
  coalesce(st.invalid, 0) AS invalid, coalesce(st.repaired, 0) AS repaired, coalesce(st.suppressed, 0) AS suppressed,
  coalesce(st.relevant, 0) AS relevant
FROM theme_models m LEFT JOIN em ON m.theme = em.theme LEFT JOIN st ON m.theme = st.theme
WHERE m.model_uri IS NOT NULL"""

TENANT_THEME_MONTHLY_SQL = CLEAN_CTE + """,
mo AS (
  SELECT DISTINCT comment_unique_key, up_id, date_trunc('month', CAST(posted_date AS DATE)) AS month
  FROM comment_facts WHERE up_id > 0 AND posted_date IS NOT NULL
)
SELECT mo.up_id, c.theme, CAST(mo.month AS DATE) AS month, count(*) AS spans, count(DISTINCT c.comment_unique_key) AS comments
FROM clean c JOIN mo ON c.comment_unique_key = mo.comment_unique_key
WHERE c.relevant = 1 GROUP BY 1, 2, 3"""

COMMENT_THEME_SETS_SQL = CLEAN_CTE + """
SELECT comment_unique_key, list_sort(list_distinct(list(theme))) AS themes, count(*) AS n_spans
FROM clean WHERE relevant = 1 GROUP BY 1"""

_PHRASES = f"""
ph AS (
  SELECT theme, lower(trim(theme_text, {WS})) AS phrase FROM clean
  WHERE relevant = 1 AND lower(trim(theme_text, {WS})) <> ''
)"""

TOP_PHRASES_PER_THEME_SQL = CLEAN_CTE + "," + _PHRASES + """
SELECT theme, CAST(rank AS INTEGER) AS rank, phrase, n FROM (
  SELECT theme, phrase, count(*) AS n,
    ROW_NUMBER() OVER (PARTITION BY theme ORDER BY count(*) DESC, phrase) AS rank
  FROM ph GROUP BY 1, 2
) WHERE rank <= 10"""

COMMENTS_WITHOUT_SPANS_SQL = CLEAN_CTE + f"""
SELECT comment_unique_key, max(length(cleaned_comment)) AS n_chars FROM cleaned_comments
WHERE cleaned_comment IS NOT NULL AND trim(cleaned_comment, {WS}) <> ''
  AND comment_unique_key NOT IN (SELECT comment_unique_key FROM clean WHERE relevant = 1)
GROUP BY 1"""

TENANT_SPAN_COVERAGE_SQL = CLEAN_CTE + """,
tk AS (
  SELECT DISTINCT f.up_id, f.comment_unique_key FROM comment_facts f
  WHERE f.up_id > 0 AND f.comment_unique_key IN (
    SELECT comment_unique_key FROM cleaned_comments WHERE cleaned_comment IS NOT NULL)
),
cov AS (SELECT DISTINCT comment_unique_key FROM clean WHERE relevant = 1)
SELECT up_id, count(*) AS comments, count(cov.comment_unique_key) AS covered,
  CAST(count(cov.comment_unique_key) AS DOUBLE) / count(*) AS share
FROM tk LEFT JOIN cov ON tk.comment_unique_key = cov.comment_unique_key GROUP BY 1"""

THEME_COOCCURRENCE_SQL = CLEAN_CTE + """,
ct AS (SELECT DISTINCT comment_unique_key, theme FROM clean WHERE relevant = 1)
SELECT a.theme AS theme_a, b.theme AS theme_b, count(*) AS comments
FROM ct a JOIN ct b ON a.comment_unique_key = b.comment_unique_key AND a.theme < b.theme
GROUP BY 1, 2"""

THRESHOLD_SWEEP_SQL = """
WITH c AS (SELECT CAST(k AS DOUBLE) / 20 AS threshold FROM range(1, 20) t(k)),
m AS (SELECT theme, coalesce(threshold, 0.5) AS eff FROM theme_models WHERE model_uri IS NOT NULL)
SELECT m.theme, c.threshold,
  (SELECT count(*) FROM span_hits s WHERE s.theme = m.theme AND CAST(s.score AS DOUBLE) >= c.threshold) AS kept,
  (SELECT count(*) FROM span_hits s WHERE s.theme = m.theme) AS total,
  c.threshold = m.eff AS current
FROM m, c
"""

THEME_CONFIG_CHECK_SQL = """
WITH n AS (SELECT theme, count(*) AS n_spans FROM span_hits GROUP BY 1)
SELECT 'unregistered' AS issue, theme, n_spans FROM n WHERE theme NOT IN (SELECT theme FROM theme_models)
UNION ALL
SELECT 'no_model', m.theme, coalesce(n.n_spans, 0) FROM theme_models m LEFT JOIN n ON m.theme = n.theme
WHERE m.model_uri IS NULL
UNION ALL
SELECT 'default_threshold', m.theme, coalesce(n.n_spans, 0) FROM theme_models m LEFT JOIN n ON m.theme = n.theme
WHERE m.model_uri IS NOT NULL AND m.threshold IS NULL
"""

EXCLUSION_HIT_COUNTS_SQL = "WITH" + EXCLUSIONS_CTE + "," + THRESHOLD_PASS_CTE + """
SELECT ex.phrase, count(thr.theme) AS hits, count(DISTINCT thr.theme) AS themes
FROM ex LEFT JOIN thr ON lower(thr.theme_text) = ex.phrase GROUP BY 1"""

CSV_ROUND_TRIP_SQL = f"SELECT {SPAN_COLS}, CAST(score AS DOUBLE) AS score FROM span_hits"

EMBED_SPANS_SQL = """
SELECT theme_text,
  CAST(list_transform(range(64), lambda i: (('0x' || substring(sha256(theme_text), i + 1, 1))::INT - 7.5) / 64) AS FLOAT[]) AS embedding
FROM (SELECT DISTINCT theme_text FROM span_hits)
"""

KNN_PREDICT_THEME_SQL = """
WITH t AS (
  SELECT theme_text,
    CAST(list_transform(range(64), lambda i: (('0x' || substring(sha256(theme_text), i + 1, 1))::INT - 7.5) / 64) AS DOUBLE[]) AS v
  FROM (SELECT DISTINCT theme_text FROM span_hits)
),
d AS (
  SELECT t.theme_text, e.exemplar_id, e.class_id,
    sqrt(list_sum(list_transform(range(64), lambda i: (t.v[i + 1] - CAST(e.embedding[i + 1] AS DOUBLE)) ** 2))) AS dist
  FROM t, knn_exemplars e
),
nn AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY theme_text ORDER BY dist, exemplar_id) AS r FROM d
  ) WHERE r <= 5
),
votes AS (
  SELECT theme_text, class_id, count(*) AS n,
    ROW_NUMBER() OVER (PARTITION BY theme_text ORDER BY count(*) DESC, class_id) AS r
  FROM nn GROUP BY 1, 2
)
SELECT v.theme_text, CAST(v.class_id AS INTEGER) AS class_id, k.theme AS predicted_theme
FROM votes v LEFT JOIN knn_classes k ON v.class_id = k.class_id WHERE v.r = 1
"""

# The raw export holds exactly the tenant's newest comments.
EXPORT_BUSIEST_TENANT_SQL = LATEST_COMMENTS_SQL

GROUP_SPANS_BY_COMMENT_SQL = (
    "WITH" + RAW_SPANS_CTE + "," + _ordered("raw")
    + """
SELECT comment_unique_key, count(*) AS n_spans,
  list(struct_pack(theme := theme, span_ord := span_ord, theme_text := theme_text,
                   theme_start_char := theme_start_char, theme_end_char := theme_end_char, score := score)
       ORDER BY emit_pos) AS spans
FROM ord GROUP BY 1"""
)

INVALID_SPAN_RATES_SQL = (
    "WITH" + RAW_SPANS_CTE + "," + _checked("raw")
    + """,
tot AS (SELECT theme, count(*) AS total FROM chk GROUP BY 1)
SELECT c.theme, c.reason, count(*) AS n, count(*) / max(t.total) AS share
FROM chk c JOIN tot t ON c.theme = t.theme WHERE c.reason IS NOT NULL GROUP BY 1, 2"""
)

TENANT_RECOMMEND_MIX_SQL = (
    CLASSIFY_RECOMMEND_SQL.replace(
        "\nSELECT comment_unique_key, theme, span_ord, theme_text, relevant,",
        ",\ncls AS (SELECT comment_unique_key, theme, span_ord, theme_text, relevant,",
    )
    + """),
ten AS (SELECT DISTINCT comment_unique_key, up_id FROM comment_facts WHERE up_id > 0),
per AS (
  SELECT ten.up_id, cls.recommend, count(*) AS spans
  FROM cls JOIN ten ON cls.comment_unique_key = ten.comment_unique_key
  WHERE cls.recommend IS NOT NULL GROUP BY 1, 2
)
SELECT up_id, recommend, spans, spans / sum(spans) OVER (PARTITION BY up_id) AS share FROM per"""
)

# Once drained, the span clean-up stream holds every admitted row, flagged for
# emoji and repaired where valid (no suppression).
STREAM_SPAN_CLEANUP_SQL = (
    "WITH" + ADMITTED_CTE + "," + _checked("adm")
    + f"""
SELECT {SPAN_COLS}, score,
  CAST(CASE WHEN regexp_matches(raw_text, {EMOJI}) THEN 0 ELSE 1 END AS BIGINT) AS relevant
FROM rep2"""
)

STREAM_ADMITTED_SPAN_COUNTS_SQL = (
    "WITH" + EXCLUSIONS_CTE
    + """
SELECT s.theme, count(*) AS emitted,
  count(*) FILTER (WHERE CAST(s.score AS DOUBLE) >= coalesce(m.threshold, 0.5)
                   AND lower(s.theme_text) NOT IN (SELECT phrase FROM ex)) AS admitted
FROM span_hits s LEFT JOIN theme_models m ON s.theme = m.theme GROUP BY 1"""
)

# Once drained, the newest-n stream equals the batch selection for every tenant.
STREAM_LATEST_COMMENTS_SQL = LATEST_COMMENTS_ALL_TENANTS_SQL


def _knn_ctes(texts_cte: str, k: int = 5) -> str:
    """CTEs ``kt`` .. ``pred`` predicting a theme for each text of ``texts_cte``
    (one column ``theme_text``) by a k-NN vote over the exemplars."""
    return f"""
kt AS (
  SELECT theme_text,
    CAST(list_transform(range(64), lambda i: (('0x' || substring(sha256(theme_text), i + 1, 1))::INT - 7.5) / 64) AS DOUBLE[]) AS v
  FROM {texts_cte}
),
kd AS (
  SELECT kt.theme_text, e.exemplar_id, e.class_id,
    sqrt(list_sum(list_transform(range(64), lambda i: (kt.v[i + 1] - CAST(e.embedding[i + 1] AS DOUBLE)) ** 2))) AS dist
  FROM kt, knn_exemplars e
),
knn AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY theme_text ORDER BY dist, exemplar_id) AS r FROM kd)
  WHERE r <= {k}
),
kv AS (
  SELECT theme_text, class_id, ROW_NUMBER() OVER (PARTITION BY theme_text ORDER BY count(*) DESC, class_id) AS r
  FROM knn GROUP BY 1, 2
),
pred AS (
  SELECT kv.theme_text, kc.theme AS predicted FROM kv LEFT JOIN knn_classes kc ON kv.class_id = kc.class_id WHERE kv.r = 1
)"""


RELABEL_WINNERS_SQL = (
    _PAIR_PRELUDE
    + """,
xp AS (
  SELECT *, CASE WHEN len_a < len_b THEN pos_b ELSE pos_a END AS winner,
            CASE WHEN len_a < len_b THEN text_b ELSE text_a END AS wtext
  FROM near WHERE theme_a <> theme_b
),
wt AS (SELECT DISTINCT wtext AS theme_text FROM xp),"""
    + _knn_ctes("wt")
    + """,
relab AS (
  SELECT xp.comment_unique_key, xp.winner, max(pred.predicted) AS new_theme
  FROM xp JOIN pred ON xp.wtext = pred.theme_text
  WHERE pred.predicted = xp.text_a OR pred.predicted = xp.text_b
  GROUP BY 1, 2
),
lost AS (
  SELECT comment_unique_key, loser, bool_or(theme_a = theme_b) AS same, bool_or(theme_a <> theme_b) AS cross_
  FROM near GROUP BY 1, 2
)
SELECT o.comment_unique_key, o.emit_pos, o.theme AS original_theme, coalesce(r.new_theme, o.theme) AS theme, o.theme_text,
  CAST(CASE WHEN coalesce(l.cross_, false) OR coalesce(l.same, false) THEN 0 ELSE 1 END AS BIGINT) AS relevant
FROM ord o
LEFT JOIN lost l ON o.comment_unique_key = l.comment_unique_key AND o.emit_pos = l.loser
LEFT JOIN relab r ON o.comment_unique_key = r.comment_unique_key AND o.emit_pos = r.winner"""
)


def _stand_in_triggers() -> str:
    from themescope.models.standins import STAND_IN_TRIGGERS

    return ", ".join(f"({_lit(t)}, {_lit(w)})" for t, w in STAND_IN_TRIGGERS.items())


# Tokens are maximal runs of code points other than space, tab, CR and LF; a
# token's start is the running length of the pieces before it.
SCORE_SPANS_STAND_IN_SQL = f"""
WITH c AS (
  SELECT comment_unique_key, cleaned_comment AS t, row_number() OVER () AS rid
  FROM cleaned_comments WHERE cleaned_comment IS NOT NULL
),
p AS (
  SELECT *, regexp_extract_all(t, '[^ \\t\\r\\n]+') AS toks, regexp_extract_all(t, '[ \\t\\r\\n]+') AS seps,
    CASE WHEN regexp_matches(t, '^[ \\t\\r\\n]') THEN 1 ELSE 0 END AS lead
  FROM c
),
u AS (
  SELECT rid, comment_unique_key, t, lead, seps, k, toks[k] AS tok,
    length(toks[k]) + coalesce(length(seps[k + lead]), 0) AS step
  FROM p, LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS k)
),
s AS (
  SELECT rid, comment_unique_key, t, k, tok,
    CAST((CASE WHEN lead = 1 THEN length(seps[1]) ELSE 0 END)
      + coalesce(sum(step) OVER (PARTITION BY rid ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS st
  FROM u
),
tr AS (SELECT * FROM (VALUES {_stand_in_triggers()}) v(theme, trig)
       WHERE theme IN (SELECT theme FROM theme_models WHERE model_uri IS NOT NULL)),
hit AS (SELECT s.*, tr.theme FROM s JOIN tr ON lower(s.tok) = tr.trig),
sp AS (
  SELECT h.comment_unique_key, h.theme, h.k - 1 AS i, nn.n, h.st AS s0, e.st + length(e.tok) AS e0, h.t
  FROM hit h CROSS JOIN (VALUES (2), (3), (4)) nn(n)
  JOIN s e ON e.rid = h.rid AND e.k = h.k + nn.n - 1
)
SELECT comment_unique_key, theme, CAST(3 * i + n - 2 AS INTEGER) AS span_ord,
  substring(t, s0 + 1, e0 - s0) AS theme_text, CAST(s0 AS BIGINT) AS theme_start_char, CAST(e0 AS BIGINT) AS theme_end_char,
  CAST(i AS BIGINT) AS theme_start_token, CAST(i + n AS BIGINT) AS theme_end_token,
  ('0x' || substring(md5(theme || '|' || substring(t, s0 + 1, e0 - s0)), 1, 4))::INT / 65536.0 AS score
FROM sp
"""


COMPARE_SCORING_RUNS_SQL = """
WITH runs AS (
  SELECT run_id, row_number() OVER (ORDER BY max(pattern_check_date) DESC, run_id DESC) AS age
  FROM scored_spans GROUP BY run_id
),
places AS (
  SELECT age, comment_id, comment_unique_key, theme, theme_start_char, theme_end_char, max(score) AS score
  FROM scored_spans JOIN runs USING (run_id) WHERE age <= 2 GROUP BY ALL
)
SELECT coalesce(a.theme, b.theme) AS theme,
  count(*) FILTER (a.theme IS NOT NULL AND b.theme IS NOT NULL) AS kept,
  count(*) FILTER (b.theme IS NULL) AS removed,
  count(*) FILTER (a.theme IS NULL) AS added,
  avg(a.score) FILTER (b.theme IS NOT NULL) AS score_before,
  avg(b.score) FILTER (a.theme IS NOT NULL) AS score_after
FROM (SELECT * FROM places WHERE age = 2) a FULL JOIN (SELECT * FROM places WHERE age = 1) b
  USING (comment_id, comment_unique_key, theme, theme_start_char, theme_end_char)
GROUP BY 1
"""

SCORING_BACKLOG_REPORT_SQL = """
WITH own AS (
  SELECT DISTINCT up_id, comment_unique_key FROM comment_facts
  WHERE up_id > 0 AND comment_unique_key IN (SELECT comment_unique_key FROM cleaned_comments WHERE cleaned_comment IS NOT NULL)
)
SELECT up_id, 'scored' AS state, run_id, count(DISTINCT comment_unique_key) AS comments, max(processed_at) AS last_scored_at
FROM own JOIN run_ledger USING (comment_unique_key) GROUP BY up_id, run_id
UNION ALL
SELECT up_id, 'waiting', '', count(*) FILTER (comment_unique_key NOT IN (SELECT comment_unique_key FROM run_ledger)), NULL
FROM own GROUP BY up_id
"""

RUN_LATENCY_REPORT_SQL = """
WITH runs AS (
  SELECT run_id, count(DISTINCT comment_unique_key) AS comments, min(processed_at) AS started_at, max(processed_at) AS finished_at
  FROM run_ledger GROUP BY run_id
),
first_entry AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_unique_key ORDER BY processed_at, run_id) AS r FROM run_ledger
  ) WHERE r = 1
),
wait AS (
  SELECT run_id, date_diff('microsecond', loaded, processed_at) AS micros
  FROM first_entry JOIN (SELECT comment_unique_key, min(loaded_at) AS loaded FROM comment_facts GROUP BY 1) USING (comment_unique_key)
  WHERE loaded <= processed_at
)
SELECT run_id, comments, started_at, finished_at,
  date_diff('microsecond', lag(started_at) OVER (ORDER BY started_at, run_id), started_at) / 1e6 AS gap_seconds,
  (SELECT count(*) FROM wait w WHERE w.run_id = runs.run_id) AS waits,
  (SELECT sum(CAST(micros / 1e6 AS DECIMAL(20, 6)))::DOUBLE / count(*) FROM wait w WHERE w.run_id = runs.run_id) AS mean_wait_seconds,
  (SELECT max(micros) / 1e6 FROM wait w WHERE w.run_id = runs.run_id) AS longest_wait_seconds
FROM runs
"""

TENANT_THEME_BENCHMARK_SQL = CLEAN_CTE + """,
tk AS (
  SELECT DISTINCT up_id, comment_unique_key FROM comment_facts
  WHERE up_id > 0 AND comment_unique_key IN (SELECT comment_unique_key FROM cleaned_comments WHERE cleaned_comment IS NOT NULL)
),
cell AS (
  SELECT up_id, m.theme, count(*) AS comments, count(*) FILTER ((comment_unique_key, m.theme) IN (
    SELECT (comment_unique_key, theme) FROM clean WHERE relevant = 1)) AS with_theme
  FROM tk, theme_models m WHERE model_uri IS NOT NULL GROUP BY 1, 2
)
SELECT up_id, theme, comments, with_theme, with_theme / comments AS share,
  sum(with_theme) OVER (PARTITION BY theme) / sum(comments) OVER (PARTITION BY theme) AS overall_share,
  rank() OVER (PARTITION BY theme ORDER BY with_theme / comments DESC) AS place
FROM cell"""

# Themes are listed for every code point of a comment; a segment is a run of equal lists.
HIGHLIGHT_COMMENTS_SQL = CLEAN_CTE + """,
text AS (SELECT DISTINCT comment_unique_key, cleaned_comment AS t FROM cleaned_comments WHERE cleaned_comment <> ''),
point AS (SELECT comment_unique_key, unnest(range(length(t))) AS i FROM text),
themed AS (
  SELECT comment_unique_key, unnest(range(theme_start_char, theme_end_char)) AS i, theme
  FROM clean WHERE relevant = 1 AND valid
),
listed AS (SELECT comment_unique_key, i, list_sort(list(DISTINCT theme)) AS themes FROM themed GROUP BY 1, 2),
every AS (SELECT comment_unique_key, i, coalesce(themes, []) AS themes FROM point LEFT JOIN listed USING (comment_unique_key, i)),
cut AS (
  SELECT *, coalesce(themes <> lag(themes) OVER (PARTITION BY comment_unique_key ORDER BY i), true) AS starts FROM every
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY comment_unique_key ORDER BY i) AS segment FROM cut)
SELECT comment_unique_key, segment::INT AS segment, min(i) AS start_char, max(i) + 1 AS end_char,
  substring(any_value(t), min(i) + 1, max(i) + 1 - min(i)) AS segment_text, any_value(themes) AS themes
FROM numbered JOIN text USING (comment_unique_key) GROUP BY 1, 2"""

KNN_EXEMPLAR_CHECK_SQL = """
WITH near AS (
  SELECT * FROM (
    SELECT a.exemplar_id, a.class_id AS own, b.class_id, row_number() OVER (PARTITION BY a.exemplar_id ORDER BY
      sqrt(list_sum(list_transform(list_zip(a.embedding, b.embedding), lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) ** 2))), b.exemplar_id) AS r
    FROM knn_exemplars a JOIN knn_exemplars b ON a.exemplar_id <> b.exemplar_id
  ) WHERE r <= 5
),
vote AS (
  SELECT exemplar_id, class_id, row_number() OVER (PARTITION BY exemplar_id ORDER BY count(*) DESC, class_id) AS r
  FROM near GROUP BY 1, 2
)
SELECT e.exemplar_id, c.theme, p.theme AS predicted_theme,
  (SELECT count(*) FROM near n WHERE n.exemplar_id = e.exemplar_id AND n.class_id = n.own) AS own_votes
FROM knn_exemplars e LEFT JOIN vote v ON v.exemplar_id = e.exemplar_id AND v.r = 1
LEFT JOIN knn_classes c ON c.class_id = e.class_id LEFT JOIN knn_classes p ON p.class_id = v.class_id
"""
