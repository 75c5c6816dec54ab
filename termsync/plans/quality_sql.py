"""Reference SQL (DuckDB dialect) for the data-quality and explanation jobs."""

from __future__ import annotations

from termsync.plans.sync_sql import CLEAN_CTES, NAME_SQL, sync_ctes

UNKNOWN_TERM_WITHDRAWALS_SQL = CLEAN_CTES + """
SELECT DISTINCT * FROM rw WHERE NOT EXISTS (SELECT 1 FROM tm WHERE tm.term_code = rw.term_code)"""

WITHDRAWAL_DATES_OUTSIDE_TERM_SQL = CLEAN_CTES + """
SELECT student_id, term_code, seq_no, effective_date,
       CAST(CASE WHEN effective_date < start_date THEN date_diff('day', effective_date, start_date)
                 ELSE date_diff('day', end_date, effective_date) END AS INTEGER) AS days_outside
FROM (SELECT DISTINCT * FROM rw) w JOIN tm USING (term_code)
WHERE effective_date IS NOT NULL AND (effective_date < start_date OR effective_date > end_date)"""

REDELIVERED_WITHDRAWALS_SQL = CLEAN_CTES + """
SELECT student_id, term_code, seq_no, count(*) AS copies,
       count(DISTINCT (effective_date, activity_ts)) > 1 AS conflicting
FROM rw GROUP BY student_id, term_code, seq_no HAVING count(*) > 1"""

WITHDRAWAL_VERSION_CHANGES_SQL = CLEAN_CTES + """,
d AS (SELECT DISTINCT * FROM rw),
g AS (SELECT student_id, term_code, count(DISTINCT seq_no) AS versions, min(seq_no) AS lo, max(seq_no) AS hi
      FROM d GROUP BY ALL HAVING count(DISTINCT seq_no) >= 2)
SELECT g.student_id, g.term_code, g.versions, f.effective_date AS first_date, l.effective_date AS latest_date,
       f.effective_date IS DISTINCT FROM l.effective_date AS changed
FROM g
JOIN d f ON f.student_id = g.student_id AND f.term_code = g.term_code AND f.seq_no = g.lo
JOIN d l ON l.student_id = g.student_id AND l.term_code = g.term_code AND l.seq_no = g.hi"""

MULTIPLE_CURRENT_IDENTITIES_SQL = CLEAN_CTES + """
SELECT student_id, count(*) AS current_rows, count(DISTINCT external_id) AS external_ids,
       count(DISTINCT (last_name, first_name)) AS names
FROM ri WHERE change_ind IS NULL GROUP BY student_id HAVING count(*) >= 2"""

EXTERNAL_ID_LOOKUP_SQL = CLEAN_CTES + """
SELECT p.external_id, p.student_id, p.is_current,
       (SELECT min(external_id) FROM ri c WHERE c.student_id = p.student_id AND c.change_ind IS NULL)
         AS current_external_id
FROM (SELECT external_id, student_id, bool_or(change_ind IS NULL) AS is_current
      FROM ri WHERE external_id IS NOT NULL GROUP BY ALL) p"""

TIED_LEVEL_TERMS_SQL = CLEAN_CTES + """
SELECT student_id, effective_term, count(DISTINCT (level_code,)) AS levels, bool_or(level_code IS NULL) AS has_null
FROM rl GROUP BY ALL HAVING count(DISTINCT (level_code,)) >= 2"""

DUPLICATE_COMMENT_GROUPS_SQL = CLEAN_CTES + """
SELECT student_id, level_code, term_code, comment_text, count(*) AS copies, count(DISTINCT user_id) AS users,
       min(activity_ts) AS first_ts, max(activity_ts) AS last_ts
FROM rc GROUP BY ALL HAVING count(*) > 1"""

DUPLICATE_PARAM_DEFINITIONS_SQL = CLEAN_CTES + """
SELECT d.job, d.param_no, count(*) AS definitions,
       (SELECT count(DISTINCT run_id) FROM rp WHERE rp.job = d.job AND rp.param_no = d.param_no) AS affected_runs
FROM pd d GROUP BY ALL HAVING count(*) > 1"""

LEVEL_VALIDITY_RANGES_SQL = CLEAN_CTES + """
SELECT DISTINCT student_id, level_code, effective_term,
       (SELECT min(l2.effective_term) FROM rl l2
        WHERE l2.student_id = l.student_id AND l2.effective_term > l.effective_term) AS valid_to_term
FROM rl l WHERE student_id IS NOT NULL AND effective_term IS NOT NULL"""

LATEST_WITHDRAWAL_PER_TERM_SQL = CLEAN_CTES + """,
d AS (SELECT DISTINCT * FROM rw WHERE student_id IS NOT NULL AND term_code IS NOT NULL AND seq_no IS NOT NULL)
SELECT * FROM d WHERE seq_no = (SELECT max(seq_no) FROM d d2
                                WHERE d2.student_id = d.student_id AND d2.term_code = d.term_code)"""

CURRENT_IDENTITIES_SQL = CLEAN_CTES + """
SELECT student_id, external_id, last_name, first_name FROM ri WHERE change_ind IS NULL"""

STUDENT_DISPLAY_NAMES_SQL = CLEAN_CTES + f"""
SELECT student_id, external_id, {NAME_SQL} AS student_name
FROM (SELECT DISTINCT student_id, external_id, last_name, first_name FROM ri WHERE change_ind IS NULL)"""

COMMENT_NULL_VIOLATIONS_SQL = CLEAN_CTES + """
SELECT *, CASE WHEN student_id IS NULL THEN 'student_id' WHEN level_code IS NULL THEN 'level_code'
               WHEN term_code IS NULL THEN 'term_code' ELSE 'activity_ts' END AS violation
FROM rc WHERE student_id IS NULL OR level_code IS NULL OR term_code IS NULL OR activity_ts IS NULL"""

COMMENT_ACTIVITY_BY_USER_SQL = CLEAN_CTES + """
SELECT user_id, CAST(year(activity_ts) AS INTEGER) AS year, count(*) AS comments,
       count(*) FILTER (WHERE starts_with(comment_text, 'Withdrawal Date ')) AS withdrawal_comments,
       count(DISTINCT student_id) AS students
FROM rc GROUP BY ALL"""

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_DATE = f"[0-9]{{2}}-({_MONTHS})-[0-9]{{4}}"
_UPPER = f"[0-9]{{2}}-({_MONTHS.upper()})-[0-9]{{4}}"

COMMENT_FORMAT_AUDIT_SQL = CLEAN_CTES + f"""
SELECT term_code, kind, count(*) AS rows FROM (
  SELECT term_code,
    CASE WHEN comment_text IS NULL THEN 'null'
         WHEN trim(comment_text, ' ') = 'Withdrawal Date' THEN 'prefix_only'
         WHEN regexp_full_match(comment_text, 'Withdrawal Date {_DATE}') THEN 'exact'
         WHEN regexp_full_match(comment_text, 'Withdrawal Date {_UPPER}') THEN 'upper_month'
         WHEN regexp_full_match(comment_text, 'Withdrawal Date Withdrawal Date {_DATE}') THEN 'repeated_prefix'
         WHEN regexp_full_match(comment_text, ' *[0-9]{{2}}-(?i:{_MONTHS})-[0-9]{{4}} *') THEN 'bare_date'
         ELSE 'other' END AS kind
  FROM rc WHERE term_code >= '201240')
GROUP BY ALL"""

TERM_SYNC_SUMMARY_SQL = sync_ctes() + """,
missing0 AS (SELECT * FROM desired EXCEPT SELECT * FROM observed),
pairs AS (SELECT student_id, term_code FROM desired UNION SELECT student_id, term_code FROM observed)
SELECT p.term_code,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM desired d WHERE d.student_id = p.student_id AND d.term_code = p.term_code)) AS desired,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM desired d WHERE d.student_id = p.student_id AND d.term_code = p.term_code)
                   AND NOT EXISTS (SELECT 1 FROM missing0 m WHERE m.student_id = p.student_id AND m.term_code = p.term_code)) AS in_sync,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM missing0 m WHERE m.student_id = p.student_id AND m.term_code = p.term_code)) AS missing,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM stale s WHERE s.student_id = p.student_id AND s.term_code = p.term_code)) AS stale
FROM pairs p GROUP BY p.term_code"""

STUDENT_TERM_SYNC_STATUS_SQL = sync_ctes() + """,
missing0 AS (SELECT * FROM desired EXCEPT SELECT * FROM observed),
pairs AS (SELECT student_id, term_code FROM desired UNION SELECT student_id, term_code FROM observed),
flags AS (
  SELECT p.*,
    EXISTS (SELECT 1 FROM missing0 m WHERE m.student_id = p.student_id AND m.term_code = p.term_code) AS hm,
    EXISTS (SELECT 1 FROM stale s WHERE s.student_id = p.student_id AND s.term_code = p.term_code) AS hs
  FROM pairs p)
SELECT student_id, term_code,
  CASE WHEN hm AND hs THEN 'both' WHEN hm THEN 'missing' WHEN hs THEN 'stale' ELSE 'in_sync' END AS status,
  (SELECT count(*) FROM desired d WHERE d.student_id = f.student_id AND d.term_code = f.term_code) AS desired_values,
  (SELECT count(*) FROM observed o WHERE o.student_id = f.student_id AND o.term_code = f.term_code) AS observed_values
FROM flags f"""

UNRELATED_COMMENTS_AT_RISK_SQL = sync_ctes() + f"""
SELECT d.student_id, d.level_code, d.term_code, d.comment_text,
  (SELECT count(*) FROM c WHERE c.student_id = d.student_id AND c.level_code = d.level_code
     AND c.term_code = d.term_code AND c.comment_text = d.comment_text) AS rows
FROM deletes d
WHERE NOT coalesce(regexp_full_match(trim(replace(d.comment_text, 'Withdrawal Date ', ''), ' '),
                                     '[0-9]{{2}}-(?i:{_MONTHS})-[0-9]{{4}}'), false)"""

NULL_COMMENT_CHURN_GROUPS_SQL = sync_ctes() + """,
pairs AS (
  SELECT DISTINCT s.student_id, s.term_code FROM stale s
  WHERE s.value IS NULL
    AND EXISTS (SELECT 1 FROM desired d WHERE d.student_id = s.student_id AND d.term_code = s.term_code)
    AND EXISTS (SELECT 1 FROM i WHERE i.student_id = s.student_id AND i.change_ind IS NULL))
SELECT p.student_id, p.term_code,
  (SELECT count(*) FROM c WHERE c.student_id = p.student_id AND c.term_code = p.term_code
     AND c.comment_text IS NULL) AS null_rows,
  (SELECT count(*) FROM c WHERE c.student_id = p.student_id AND c.term_code = p.term_code
     AND c.comment_text IS NOT NULL) AS other_rows
FROM pairs p"""

SKIPPED_WITHOUT_IDENTITY_SQL = sync_ctes() + """,
missing0 AS (SELECT * FROM desired EXCEPT SELECT * FROM observed),
sp AS (SELECT DISTINCT student_id, term_code FROM stale),
mp AS (SELECT DISTINCT student_id, term_code FROM missing0),
pairs AS (SELECT * FROM sp UNION SELECT * FROM mp)
SELECT p.student_id, p.term_code,
  CASE WHEN EXISTS (SELECT 1 FROM sp WHERE sp.student_id = p.student_id AND sp.term_code = p.term_code)
        AND EXISTS (SELECT 1 FROM mp WHERE mp.student_id = p.student_id AND mp.term_code = p.term_code)
       THEN 'both'
       WHEN EXISTS (SELECT 1 FROM sp WHERE sp.student_id = p.student_id AND sp.term_code = p.term_code)
       THEN 'stale'
       ELSE 'missing' END AS reason,
  EXISTS (SELECT 1 FROM i WHERE i.student_id = p.student_id) AS has_any_identity
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.student_id = p.student_id AND i.change_ind IS NULL)"""

WITHDRAWALS_WITHOUT_LEVEL_SQL = sync_ctes() + """
SELECT m.student_id, m.term_code, m.date_text,
  (SELECT min(effective_term) FROM l WHERE l.student_id = m.student_id) AS first_effective_term
FROM missing m
WHERE EXISTS (SELECT 1 FROM i WHERE i.student_id = m.student_id AND i.change_ind IS NULL)
  AND NOT EXISTS (SELECT 1 FROM l WHERE l.student_id = m.student_id AND l.effective_term <= m.term_code)"""

DELETED_COMMENT_AUTHORS_SQL = sync_ctes() + f"""
SELECT c.user_id, count(*) AS rows,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(replace(c.comment_text, 'Withdrawal Date ', ''), ' '),
                                                        '[0-9]{{2}}-(?i:{_MONTHS})-[0-9]{{4}}'), false))
    AS unrelated_rows,
  count(DISTINCT c.student_id) AS students
FROM c
WHERE c.comment_text IS NOT NULL
  AND EXISTS (SELECT 1 FROM deletes d WHERE d.student_id = c.student_id AND d.term_code = c.term_code)
GROUP BY c.user_id"""

CHANGE_LOG_BY_TERM_LEVEL_SQL = sync_ctes() + """
SELECT term_code, level_code,
  count(*) FILTER (WHERE action = 'Delete') AS deleted,
  count(*) FILTER (WHERE action = 'Insert') AS inserted,
  CAST(coalesce(sum(attempts), 0) AS BIGINT) AS error_attempts,
  count(DISTINCT student_id) AS students
FROM (SELECT term_code, level_code, student_id, action, 0 AS attempts FROM changes
      UNION ALL
      SELECT term_code, NULL, student_id, 'Error', attempts FROM rejects)
GROUP BY ALL"""

COMMENT_LEVEL_MISMATCH_SQL = sync_ctes() + """,
g AS (SELECT student_id, term_code, level_code, comment_text, count(*) AS rows FROM c
      WHERE term_code >= '201240' AND starts_with(comment_text, 'Withdrawal Date ') GROUP BY ALL),
s AS (
  SELECT g.student_id, g.term_code, l.level_code FROM (SELECT DISTINCT student_id, term_code FROM g) g
  JOIN l ON l.student_id = g.student_id
        AND l.effective_term = (SELECT max(l2.effective_term) FROM l l2
                                WHERE l2.student_id = g.student_id AND l2.effective_term <= g.term_code)
  WHERE l.level_code IS NOT NULL)
SELECT g.student_id, g.term_code, g.level_code, g.comment_text,
  (SELECT count(DISTINCT level_code) FROM s WHERE s.student_id = g.student_id AND s.term_code = g.term_code)
    AS expected_levels, g.rows
FROM g
WHERE EXISTS (SELECT 1 FROM s WHERE s.student_id = g.student_id AND s.term_code = g.term_code)
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.student_id = g.student_id AND s.term_code = g.term_code
                  AND s.level_code = g.level_code)"""

APPROX_FREQUENT_COMMENT_TEXTS_SQL = CLEAN_CTES + """
SELECT comment_text, count(*) AS rows FROM rc
WHERE term_code >= '201240' AND comment_text IS NOT NULL
GROUP BY ALL ORDER BY rows DESC, comment_text LIMIT 20"""

LOAD_WITHDRAWALS_SQL = CLEAN_CTES + """
SELECT DISTINCT * FROM rw WHERE student_id IS NOT NULL AND term_code IS NOT NULL AND seq_no IS NOT NULL"""
LOAD_COMMENTS_SQL = CLEAN_CTES + """
SELECT * FROM rc
WHERE student_id IS NOT NULL AND level_code IS NOT NULL AND term_code IS NOT NULL AND activity_ts IS NOT NULL"""
LOAD_IDENTITIES_SQL = CLEAN_CTES + "SELECT * FROM ri"
LOAD_LEVELS_SQL = CLEAN_CTES + "SELECT * FROM rl"
LOAD_RUN_PARAMS_SQL = CLEAN_CTES + "SELECT * FROM rp"
