"""Reference SQL (DuckDB dialect) stating what the sync job's queries return.

The SQL reads the raw tables by name and takes other ways than the Spark plan: ranks
for latest versions and levels in force, and value lists per student and term for the
differences. Tests compare each query with its SQL.
"""

from __future__ import annotations

NAME_SQL = """array_to_string(list_transform(
    regexp_extract_all(substr(ltrim(coalesce(last_name, ''), ' ') || ', ' ||
                              coalesce(first_name, ' '), 1, 30),
                       '[\\p{L}\\p{N}]+|[^\\p{L}\\p{N}]+'),
    lambda x: CASE WHEN regexp_matches(x, '^[\\p{L}\\p{N}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"""

NULL_LEVEL_REASON_SQL = "'level_code is NULL: insert would violate NOT NULL on level_code'"


def sync_ctes(cutoff: str = "201240", comments: str = "comments", lead: str = "WITH",
              withdrawals: str = "withdrawals", deletable: str = "comment_text IS NOT NULL") -> str:
    """Common CTEs of the sync job over the raw tables (empty strings as NULL).

    ``lead`` is the keyword before the first CTE ('WITH', or ',' to continue a list), and
    ``deletable`` says which comments may be deleted (true or false, never NULL).
    """
    return f"""
{lead} w AS (
  SELECT DISTINCT student_id, nullif(term_code, '') AS term_code, seq_no, effective_date, activity_ts
  FROM {withdrawals}
  WHERE student_id IS NOT NULL AND nullif(term_code, '') IS NOT NULL AND seq_no IS NOT NULL),
c AS (
  SELECT student_id, nullif(level_code, '') AS level_code, nullif(term_code, '') AS term_code,
         nullif(comment_text, '') AS comment_text, nullif(user_id, '') AS user_id, activity_ts
  FROM {comments}),
i AS (
  SELECT student_id, nullif(external_id, '') AS external_id, nullif(last_name, '') AS last_name,
         nullif(first_name, '') AS first_name, nullif(change_ind, '') AS change_ind
  FROM identities),
l AS (
  SELECT student_id, nullif(effective_term, '') AS effective_term, nullif(level_code, '') AS level_code
  FROM levels),
desired AS (
  SELECT DISTINCT student_id, term_code, strftime(effective_date, '%d-%b-%Y') AS date_text
  FROM w WHERE term_code >= '{cutoff}'
  QUALIFY dense_rank() OVER (PARTITION BY student_id, term_code ORDER BY seq_no DESC) = 1),
shown AS (
  SELECT student_id, term_code, level_code, comment_text,
         nullif(trim(replace(comment_text, 'Withdrawal Date ', ''), ' '), '') AS value
  FROM c WHERE term_code >= '{cutoff}'),
observed AS (SELECT DISTINCT student_id, term_code, value FROM shown),
wanted AS (
  SELECT student_id, term_code, list(coalesce(date_text, '')) AS dates FROM desired GROUP BY ALL),
stale AS (
  SELECT o.* FROM observed o LEFT JOIN wanted USING (student_id, term_code)
  WHERE NOT coalesce(list_contains(dates, coalesce(o.value, '')), false)),
ident AS (
  SELECT student_id, external_id, {NAME_SQL} AS student_name
  FROM i WHERE change_ind IS NULL),
best AS (
  SELECT student_id, external_id, student_name, identity_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY student_name, external_id) AS rn,
           count(*) OVER (PARTITION BY student_id) AS identity_rows
    FROM ident) WHERE rn = 1),
struck AS (
  SELECT DISTINCT student_id, term_code, external_id, student_name
  FROM stale JOIN best USING (student_id)),
deletes AS (
  SELECT DISTINCT student_id, external_id, student_name, level_code, term_code, comment_text
  FROM shown JOIN struck USING (student_id, term_code)
  WHERE {deletable}),
kept AS (
  SELECT c.* FROM c LEFT JOIN struck USING (student_id, term_code)
  WHERE struck.student_id IS NULL OR NOT ({deletable})),
left_over AS (
  SELECT student_id, term_code,
         list(coalesce(nullif(trim(replace(comment_text, 'Withdrawal Date ', ''), ' '), ''), '')) AS vals
  FROM kept GROUP BY ALL),
missing AS (
  SELECT d.* FROM desired d LEFT JOIN left_over USING (student_id, term_code)
  WHERE NOT coalesce(list_contains(vals, coalesce(d.date_text, '')), false)),
cand AS (
  SELECT m.student_id, m.term_code, m.date_text, b.external_id, b.student_name, b.identity_rows,
         l.effective_term, l.level_code, concat('Withdrawal Date ', m.date_text) AS comment_text
  FROM missing m JOIN best b USING (student_id) JOIN l USING (student_id)
  WHERE l.effective_term <= m.term_code
  QUALIFY dense_rank() OVER (PARTITION BY m.student_id, m.term_code ORDER BY l.effective_term DESC) = 1),
inserts AS (
  SELECT DISTINCT student_id, external_id, student_name, level_code, term_code, comment_text
  FROM cand WHERE level_code IS NOT NULL),
rejects AS (
  SELECT 'Insert' AS action, student_id, external_id, student_name, CAST(NULL AS VARCHAR) AS level_code,
         term_code, comment_text, {NULL_LEVEL_REASON_SQL} AS error,
         CAST(count(*) * any_value(identity_rows)
              * (SELECT count(*) FROM w WHERE w.student_id = cand.student_id AND w.term_code = cand.term_code)
              AS BIGINT) AS attempts
  FROM cand WHERE level_code IS NULL
  GROUP BY student_id, external_id, student_name, term_code, comment_text),
changes AS (
  SELECT 'Delete' AS action, * FROM deletes
  UNION ALL
  SELECT 'Insert' AS action, * FROM inserts)
"""


DESIRED_WITHDRAWAL_COMMENTS_SQL = sync_ctes() + "SELECT * FROM desired"
OBSERVED_WITHDRAWAL_COMMENTS_SQL = sync_ctes() + "SELECT * FROM observed"
STALE_WITHDRAWAL_COMMENTS_SQL = sync_ctes() + "SELECT * FROM stale"
MISSING_WITHDRAWAL_COMMENTS_SQL = sync_ctes() + """
SELECT d.* FROM desired d LEFT JOIN observed o
  ON o.student_id = d.student_id AND o.term_code = d.term_code AND o.value IS NOT DISTINCT FROM d.date_text
WHERE o.student_id IS NULL"""
PLAN_DELETES_SQL = sync_ctes() + "SELECT * FROM deletes"
PLAN_INSERTS_SQL = sync_ctes() + "SELECT * FROM inserts"
RECONCILE_REJECTS_SQL = sync_ctes() + "SELECT * FROM rejects"
RECONCILE_AUDIT_RUN_SQL = sync_ctes() + "SELECT * FROM changes"
RECONCILE_WITH_BACKFILL_CUTOFF_SQL = sync_ctes("201010") + "SELECT * FROM changes"
COMMENTS_AFTER_DELETES_SQL = sync_ctes() + "SELECT * FROM kept"
RECONCILE_TOTALS_SQL = sync_ctes() + """
SELECT CAST((SELECT count(*) FROM inserts) AS BIGINT) AS inserted,
       CAST((SELECT count(*) FROM deletes) AS BIGINT) AS deleted,
       CAST(coalesce((SELECT sum(attempts) FROM rejects), 0) AS BIGINT) AS errors,
       CAST((SELECT count(*) FROM inserts) + (SELECT count(*) FROM deletes) AS BIGINT) AS processed"""
COMMENTS_IN_STALE_GROUPS_SQL = sync_ctes() + """
SELECT c.* FROM c JOIN (SELECT DISTINCT student_id, term_code FROM stale) s
  ON s.student_id = c.student_id AND s.term_code = c.term_code"""
INSERT_ATTEMPT_COUNTS_SQL = sync_ctes() + """
SELECT m.student_id, m.term_code, m.date_text,
       (SELECT count(*) FROM w WHERE w.student_id = m.student_id AND w.term_code = m.term_code) AS versions
FROM missing m"""
LEVEL_IN_FORCE_CTE = """,
in_force AS (
  SELECT d.student_id, d.term_code, s.effective_term, unnest(s.level_codes) AS level_code
  FROM (SELECT DISTINCT student_id, term_code FROM desired) d
  ASOF JOIN (SELECT student_id, effective_term, list(level_code) AS level_codes FROM l GROUP BY ALL) s
    ON s.student_id = d.student_id AND s.effective_term <= d.term_code)
"""
LEVEL_AS_OF_TERM_SQL = sync_ctes() + LEVEL_IN_FORCE_CTE + """
SELECT student_id, term_code, effective_term, level_code, count(*) AS level_rows FROM in_force GROUP BY ALL"""
STAMPED_INSERT_ROWS_SQL = sync_ctes() + """
SELECT student_id, level_code, term_code, comment_text, 'SYNC_TESTER' AS user_id,
       TIMESTAMP '2026-01-02 03:04:05' AS activity_ts
FROM inserts"""
RECONCILE_UPDATE_RUN_SQL = sync_ctes() + """
SELECT * FROM kept
UNION ALL
SELECT student_id, level_code, term_code, comment_text, 'SYNC_TESTER', TIMESTAMP '2026-01-02 03:04:05'
FROM inserts"""

CLEAN_CTES = """
WITH rw AS (
  SELECT student_id, nullif(term_code, '') AS term_code, seq_no, effective_date, activity_ts
  FROM withdrawals),
rc AS (
  SELECT student_id, nullif(level_code, '') AS level_code, nullif(term_code, '') AS term_code,
         nullif(comment_text, '') AS comment_text, nullif(user_id, '') AS user_id, activity_ts
  FROM comments),
ri AS (
  SELECT student_id, nullif(external_id, '') AS external_id, nullif(last_name, '') AS last_name,
         nullif(first_name, '') AS first_name, nullif(change_ind, '') AS change_ind
  FROM identities),
rl AS (
  SELECT student_id, nullif(effective_term, '') AS effective_term, nullif(level_code, '') AS level_code
  FROM levels),
rp AS (
  SELECT nullif(job, '') AS job, run_id, nullif(param_no, '') AS param_no,
         nullif(param_value, '') AS param_value, activity_ts
  FROM run_params),
pd AS (
  SELECT nullif(job, '') AS job, nullif(param_no, '') AS param_no, nullif(description, '') AS description
  FROM param_defs),
tm AS (
  SELECT nullif(term_code, '') AS term_code, nullif(description, '') AS description, start_date, end_date
  FROM terms)
"""

RUN_MODES_CTE = """
modes AS (
  SELECT r.run_id,
         CASE WHEN coalesce(k.n, 0) = 1 THEN k.mode END AS mode,
         CASE WHEN coalesce(k.n, 0) = 0 THEN 'missing' WHEN k.n > 1 THEN 'ambiguous'
              WHEN k.mode IN ('A', 'U') THEN 'ok' ELSE 'invalid' END AS status
  FROM (SELECT DISTINCT run_id FROM rp WHERE job = 'WDCSYNC') r
  LEFT JOIN (
    SELECT p.run_id, count(*) AS n, nullif(trim(any_value(p.param_value), ' '), '') AS mode
    FROM rp p JOIN pd d ON d.job = p.job AND d.param_no = p.param_no
    WHERE p.job = 'WDCSYNC' AND p.param_no = '01'
    GROUP BY p.run_id) k ON k.run_id = r.run_id)
"""

RESOLVE_RUN_MODE_SQL = CLEAN_CTES + "," + RUN_MODES_CTE + "SELECT * FROM modes"

UPDATE_BODY = """
SELECT * FROM kept
UNION ALL
SELECT student_id, level_code, term_code, comment_text, 'SYNC_TESTER', TIMESTAMP '2026-01-02 03:04:05'
FROM inserts"""

SECOND_RUN_CHANGES_SQL = (
    "WITH comments_after_first AS (" + sync_ctes() + UPDATE_BODY + ")"
    + sync_ctes(comments="comments_after_first", lead=",") + "SELECT * FROM changes")

COMMENT_VERSION_DIFF_SQL = (
    "WITH v1 AS (" + sync_ctes() + UPDATE_BODY + "), "
    + """v0 AS (
  SELECT student_id, nullif(level_code, '') AS level_code, nullif(term_code, '') AS term_code,
         nullif(comment_text, '') AS comment_text, nullif(user_id, '') AS user_id, activity_ts
  FROM comments),
net AS (
  SELECT student_id, level_code, term_code, comment_text, user_id, activity_ts, sum(d) AS n
  FROM (SELECT *, -1 AS d FROM v0 UNION ALL SELECT *, 1 AS d FROM v1)
  GROUP BY ALL HAVING sum(d) <> 0)
SELECT CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change,
       student_id, level_code, term_code, comment_text, user_id, activity_ts, CAST(abs(n) AS BIGINT) AS copies
FROM net""")

MERGE_INSERTS_WITHOUT_DELETES_SQL = sync_ctes() + LEVEL_IN_FORCE_CTE + """,
unseen AS (
  SELECT student_id, term_code, value
  FROM (SELECT student_id, term_code, date_text AS value, 0 AS seen FROM desired
        UNION ALL SELECT student_id, term_code, value, 1 FROM observed)
  GROUP BY ALL HAVING max(seen) = 0),
added AS (
  SELECT student_id, level_code, term_code, concat('Withdrawal Date ', value) AS comment_text
  FROM unseen JOIN in_force USING (student_id, term_code) SEMI JOIN best USING (student_id)
  WHERE level_code IS NOT NULL
  EXCEPT SELECT student_id, level_code, term_code, comment_text FROM c)
SELECT * FROM c
UNION ALL
SELECT *, 'SYNC_TESTER', TIMESTAMP '2026-01-02 03:04:05' FROM added"""

INCREMENTAL_RECONCILE_SINCE_SQL = sync_ctes() + """,
touched AS (
  SELECT student_id, term_code FROM w WHERE activity_ts > TIMESTAMP '2026-06-30 00:00:00'
  UNION
  SELECT student_id, term_code FROM c WHERE activity_ts > TIMESTAMP '2026-06-30 00:00:00')
SELECT ch.* FROM changes ch
WHERE EXISTS (SELECT 1 FROM touched t WHERE t.student_id = ch.student_id AND t.term_code = ch.term_code)"""

RECONCILE_FOR_STUDENTS_SQL = sync_ctes() + """,
chosen AS (
  SELECT DISTINCT student_id FROM w GROUP BY student_id, term_code HAVING count(DISTINCT seq_no) >= 2)
SELECT ch.* FROM changes ch WHERE ch.student_id IN (SELECT student_id FROM chosen)"""

ORDERED_CHANGE_LOG_SQL = sync_ctes() + """
SELECT row_number() OVER (ORDER BY action, student_name NULLS FIRST, term_code DESC NULLS LAST,
                          student_id NULLS FIRST, level_code NULLS FIRST, comment_text NULLS FIRST) AS line_no,
       *
FROM changes"""

RUN_SYNC_JOB_SQL = sync_ctes() + "," + CLEAN_CTES.replace("WITH rw AS", "rw AS") + "," + RUN_MODES_CTE + """,
chosen AS (SELECT max(run_id) AS run_id FROM modes WHERE status = 'ok'),
tot AS (
  SELECT (SELECT count(*) FROM inserts) AS inserted, (SELECT count(*) FROM deletes) AS deleted,
         coalesce((SELECT sum(attempts) FROM rejects), 0) AS errors)
SELECT ch.run_id, m.mode, CAST(tot.inserted AS BIGINT) AS inserted, CAST(tot.deleted AS BIGINT) AS deleted,
       CAST(tot.errors AS BIGINT) AS errors,
       (m.mode = 'U' AND tot.inserted + tot.deleted > 0) AS published
FROM chosen ch JOIN modes m ON m.run_id = ch.run_id, tot"""

WRITE_RUN_OUTPUTS_SQL = sync_ctes() + "," + CLEAN_CTES.replace("WITH rw AS", "rw AS") + "," + RUN_MODES_CTE + """
SELECT (SELECT max(run_id) FROM modes WHERE status = 'ok' AND mode = 'A') AS run_id, * FROM changes"""


_AUDITED_ROWS = "(SELECT * FROM {} WHERE activity_ts <= TIMESTAMP '2026-06-30 00:00:00')"
_SAME_CHANGE = """x.action = y.action AND x.student_id = y.student_id AND x.term_code = y.term_code
  AND x.level_code IS NOT DISTINCT FROM y.level_code AND x.comment_text = y.comment_text"""

AUDIT_UPDATE_DRIFT_SQL = (
    "WITH today AS (" + sync_ctes() + "SELECT * FROM changes), audit AS ("
    + sync_ctes(comments=_AUDITED_ROWS.format("comments"), withdrawals=_AUDITED_ROWS.format("withdrawals"))
    + f"""SELECT * FROM changes)
SELECT 'new' AS drift, x.* FROM today x ANTI JOIN audit y ON {_SAME_CHANGE}
UNION ALL
SELECT 'gone' AS drift, x.* FROM audit x ANTI JOIN today y ON {_SAME_CHANGE}""")

RECONCILE_WITH_WRITE_RULES_SQL = sync_ctes(
    deletable="coalesce(contains(comment_text, 'Withdrawal Date '), false)") + """,
stale_counts AS (SELECT student_id, term_code, count(*) AS stale_values FROM stale GROUP BY ALL),
version_counts AS (SELECT student_id, term_code, count(*) AS versions FROM w GROUP BY ALL),
refused_deletes AS (
  SELECT student_id, external_id, student_name, level_code, term_code, comment_text,
         count(*) * any_value(identity_rows * stale_values) AS tries
  FROM shown JOIN stale_counts USING (student_id, term_code) JOIN best USING (student_id)
  WHERE NOT contains(comment_text, 'Withdrawal Date ')
  GROUP BY ALL),
tried_inserts AS (
  SELECT student_id, external_id, student_name, level_code, term_code, comment_text,
         CASE WHEN level_code IS NULL THEN 'level_code is NULL: insert would violate NOT NULL on level_code'
              WHEN term_code NOT IN (SELECT t.term_code FROM terms t) THEN 'term_code is not in the term calendar'
         END AS reason,
         count(*) * any_value(identity_rows * versions) AS tries
  FROM cand JOIN version_counts USING (student_id, term_code)
  GROUP BY ALL)
SELECT 'Delete' AS action, *, true AS applied, CAST(0 AS BIGINT) AS errors, CAST(NULL AS VARCHAR) AS reason
FROM deletes
UNION ALL
SELECT 'Delete', * EXCLUDE (tries), false, CAST(tries AS BIGINT), 'not a withdrawal comment' FROM refused_deletes
UNION ALL
SELECT 'Insert', student_id, external_id, student_name, level_code, term_code, comment_text, reason IS NULL,
       CAST(CASE WHEN reason IS NULL THEN 0 ELSE tries END AS BIGINT), reason
FROM tried_inserts"""

RESTORE_UNRELATED_COMMENTS_SQL = sync_ctes() + """,
judged AS (
  SELECT DISTINCT comment_text, coalesce(value <> '' AND NOT regexp_full_match(value,
    '[0-9]{2}-(?i:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}'), false) AS unrelated
  FROM (SELECT comment_text, trim(replace(comment_text, 'Withdrawal Date ', ''), ' ') AS value FROM c))
SELECT c.* FROM c JOIN judged USING (comment_text) WHERE unrelated
UNION ALL
SELECT kept.* FROM kept LEFT JOIN judged USING (comment_text) WHERE NOT coalesce(unrelated, false)
UNION ALL
SELECT student_id, level_code, term_code, comment_text, 'BATCH_SYNC', TIMESTAMP '2027-01-01 00:00:00'
FROM inserts"""

_LATER_ROWS = "(SELECT * FROM comments WHERE activity_ts > TIMESTAMP '2026-06-30 00:00:00')"
_NOTES = """(
  SELECT student_id, level_code, list(DISTINCT {'term_code': term_code, 'comment_text': comment_text}) AS notes
  FROM %s WHERE comment_text <> '' GROUP BY ALL)"""

TRANSCRIPTS_TO_REISSUE_SQL = (
    "WITH issued AS (" + sync_ctes(comments=_AUDITED_ROWS.format("comments"),
                                   withdrawals=_AUDITED_ROWS.format("withdrawals")) + UPDATE_BODY + "), "
    + f"grown AS (SELECT * FROM issued UNION ALL SELECT * FROM {_LATER_ROWS}), "
    + "today AS (" + sync_ctes(comments="grown") + UPDATE_BODY + ")" + sync_ctes(lead=",") + f"""
SELECT student_id, level_code, external_id, student_name, coalesce(list_sort(y.notes), []) AS notes
FROM {_NOTES % "issued"} x FULL JOIN {_NOTES % "today"} y USING (student_id, level_code)
LEFT JOIN best USING (student_id)
WHERE list_sort(x.notes) IS DISTINCT FROM list_sort(y.notes)""")

SYNC_BACKLOG_BY_MONTH_SQL = sync_ctes() + """,
months AS (
  SELECT unnest(generate_series(
    (SELECT date_trunc('month', min(activity_ts)) FROM w WHERE term_code >= '201240'),
    (SELECT date_trunc('month', max(ts)) FROM (SELECT activity_ts AS ts FROM w UNION ALL SELECT activity_ts FROM c)),
    INTERVAL 1 MONTH)) AS month),
wanted_then AS (
  SELECT DISTINCT month, student_id, term_code, strftime(effective_date, '%d-%b-%Y') AS value
  FROM months JOIN w ON activity_ts < month + INTERVAL 1 MONTH AND term_code >= '201240'
  QUALIFY dense_rank() OVER (PARTITION BY month, student_id, term_code ORDER BY seq_no DESC) = 1),
first_shown AS (
  SELECT student_id, term_code, nullif(trim(replace(comment_text, 'Withdrawal Date ', ''), ' '), '') AS value,
         min(activity_ts) AS ts
  FROM c GROUP BY ALL)
SELECT CAST(month AS DATE) AS month, count(DISTINCT (d.student_id, d.term_code)) AS desired,
       count(DISTINCT CASE WHEN s.ts IS NULL THEN (d.student_id, d.term_code) END) AS missing
FROM wanted_then d LEFT JOIN first_shown s
  ON s.student_id = d.student_id AND s.term_code = d.term_code AND s.value IS NOT DISTINCT FROM d.value
  AND s.ts < month + INTERVAL 1 MONTH
GROUP BY month"""
