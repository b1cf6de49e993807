"""DuckDB reference SQL for the ``drills`` queries. Recovery must match a failure-free sync."""

from peerlake.queries.shared_sql import SYNCED

WAREHOUSE_SYNC_RESTART = f"""
WITH {SYNCED},
state AS (FROM synced_state UNION ALL FROM current_state WHERE NOT EXISTS (FROM active))
SELECT course_id, coalesce(warehouse_rows, 0) AS warehouse_rows,
       coalesce(distinct_comments, 0) AS distinct_comments,
       comment_count, course_upload_time, is_predicted
FROM synced_totals FULL JOIN state USING (course_id)
"""

WAREHOUSE_SYNC_FAILED_LOAD = f"""
WITH {SYNCED},
refused AS (
    SELECT course_id FROM plan WHERE action <> 'unchanged'
    ORDER BY comment_count DESC, course_id LIMIT 1
)
SELECT course_id, action AS first_action, course_id NOT IN (FROM refused) AS recorded,
       IF(course_id IN (FROM refused), 'new', 'unchanged') AS second_action,
       coalesce(warehouse_rows, 0) AS warehouse_rows
FROM plan LEFT JOIN synced_totals USING (course_id)
"""
