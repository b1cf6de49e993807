"""DuckDB reference SQL for the ``sync`` queries."""

from peerlake.queries.shared_sql import DEADLINES, FLAT, PLAN, RUN_TIME, SYNCED

WAREHOUSE_SYNC = f"WITH {SYNCED} SELECT * FROM synced"

CATALOG_TABLE_SYNC = WAREHOUSE_SYNC

SYNC_STATE_COMMIT = f"""
WITH {SYNCED}
SELECT * FROM synced_state
UNION ALL
SELECT * FROM course_sync_state WHERE NOT EXISTS (FROM active)
"""

WAREHOUSE_SYNC_REPLACE_RETURNING = f"""
WITH {PLAN}, loaded AS (SELECT course_id FROM plan WHERE action <> 'unchanged')
SELECT * FROM warehouse_comments WHERE course_id NOT IN (FROM loaded)
UNION ALL
SELECT * FROM extracted WHERE course_id IN (FROM loaded)
"""

WAREHOUSE_SYNC_WITH_EXPORT = f"""
WITH {SYNCED}
SELECT course_id, object_name, comment_count AS exported_rows, true AS saved, true AS all_saved,
       action, coalesce(warehouse_rows, 0) AS warehouse_rows
FROM plan LEFT JOIN synced_totals USING (course_id)
"""

WAREHOUSE_FIRST_LOAD = f"""
WITH {PLAN}
SELECT course_id, course, comment_count, {RUN_TIME} AS course_upload_time, false AS is_predicted,
       comment_count AS warehouse_rows,
       (SELECT count(*) FROM linked l WHERE l.course_id = c.course_id) AS distinct_comments
FROM counted c
"""

SCHEDULED_SYNC_REPLAY = f"""
WITH {DEADLINES}, {FLAT},
runs(as_of, since) AS (VALUES
    (TIMESTAMP '2024-04-30 12:00:00', TIMESTAMP '2023-12-30 12:00:00'),
    (TIMESTAMP '2024-09-30 12:00:00', TIMESTAMP '2024-05-30 12:00:00'),
    (TIMESTAMP '2024-12-31 12:00:00', TIMESTAMP '2024-08-31 12:00:00'),
    (TIMESTAMP '2025-03-31 12:00:00', TIMESTAMP '2024-11-30 12:00:00')),
seen AS (
    SELECT DISTINCT as_of, course_id FROM runs JOIN deadlines ON due_utc BETWEEN since AND as_of
),
counted AS (
    SELECT as_of, course_id, dense_rank() OVER (ORDER BY as_of) AS run_no,
           (SELECT count(*) FROM flat f
            WHERE f.course_id = s.course_id AND coalesce(comment_time_utc <= as_of, true))
             AS comment_count
    FROM seen s
),
planned AS (
    SELECT c.*, CASE WHEN p.course_id IS NULL THEN 'new'
                     WHEN p.comment_count = c.comment_count THEN 'unchanged'
                     ELSE 'changed' END AS action
    FROM counted c LEFT JOIN counted p ON p.course_id = c.course_id AND p.run_no = c.run_no - 1
),
wiped AS (
    SELECT *, count_if(action = 'changed') OVER (PARTITION BY course_id ORDER BY run_no) AS wipes
    FROM planned
)
SELECT as_of, course_id, action, comment_count,
       (sum(IF(action = 'unchanged', 0, comment_count))
          OVER (PARTITION BY course_id, wipes ORDER BY run_no))::BIGINT AS warehouse_rows
FROM wiped
"""

WAREHOUSE_CONTENT_SYNC = f"""
WITH {PLAN},
differing AS (
    SELECT course_id FROM (FROM extracted EXCEPT ALL FROM warehouse_comments)
    UNION
    SELECT course_id FROM (FROM warehouse_comments EXCEPT ALL FROM extracted)
)
SELECT course_id, IF(course_id IN (FROM differing), 'replace', 'skip') AS action,
       old_rows AS rows_before, comment_count AS rows_after,
       course_id NOT IN (FROM differing) AND is_predicted IS TRUE AS is_predicted
FROM plan
"""
