"""DuckDB reference SQL for the ``maintenance`` queries."""

from peerlake.queries.shared_sql import (
    CURRENT_STATE,
    DEADLINES,
    EXTRACTED,
    FLAT,
    FLAT_COLUMNS,
    RECORDS,
    RUN_TIME,
)

SINGLE_COURSE_REFRESH = f"""
WITH {FLAT},
chosen AS (
    SELECT course_id FROM warehouse_comments GROUP BY course_id
    ORDER BY count(*) DESC, course_id LIMIT 1
)
SELECT * FROM warehouse_comments WHERE course_id NOT IN (FROM chosen)
UNION ALL
SELECT {FLAT_COLUMNS} FROM flat WHERE course_id IN (FROM chosen)
"""

WAREHOUSE_COMMENT_UPSERT = f"""
WITH {EXTRACTED}
SELECT * FROM warehouse_comments WHERE comment_id NOT IN (SELECT comment_id FROM extracted)
UNION ALL
SELECT * FROM extracted
"""

WAREHOUSE_DUPLICATE_REPAIR = f"""
SELECT {FLAT_COLUMNS}
FROM (SELECT *, row_number() OVER (PARTITION BY {FLAT_COLUMNS}) AS copy FROM warehouse_comments)
WHERE copy <= greatest(1, (SELECT count(*) FROM rubrics WHERE reviewed_assignment_id = prompt_id))
"""

WAREHOUSE_NAME_REFRESH = """
SELECT w.* REPLACE (
    IF(c.id IS NULL, w.course, c.name) AS course,
    IF(p.id IS NULL, w.prompt, p.title) AS prompt,
    IF(a.id IS NULL, w.author, a.sortable_name) AS author,
    IF(r.id IS NULL, w.reviewer, r.sortable_name) AS reviewer,
    IF(k.id IS NULL, w.criterion, k.description) AS criterion)
FROM warehouse_comments w
LEFT JOIN canvas_courses c ON c.id = w.course_id
LEFT JOIN canvas_assignments p ON p.id = w.prompt_id
LEFT JOIN canvas_students a ON a.id = w.author_id
LEFT JOIN canvas_students r ON r.id = w.reviewer_id
LEFT JOIN criteria k ON k.id = w.criterion_id
"""

WAREHOUSE_FULL_BACKFILL = f"""
WITH {FLAT}
SELECT course_id, course, count(*) AS warehouse_rows,
       count(DISTINCT comment_id) AS distinct_comments,
       count(DISTINCT prompt_id) AS distinct_prompts,
       min(comment_time_utc) AS first_comment_utc, max(comment_time_utc) AS last_comment_utc
FROM flat GROUP BY course_id, course
"""

WAREHOUSE_COURSE_ARCHIVE = f"""
WITH {DEADLINES},
courses AS (
    SELECT course_id, count(*) AS held, course_id NOT IN (
        SELECT course_id FROM deadlines
        WHERE due_utc >= TIMESTAMP '2024-09-30 12:00:00') AS archived
    FROM warehouse_comments GROUP BY course_id
)
SELECT course_id, archived, IF(archived, 0, held) AS warehouse_rows,
       IF(archived, held, 0) AS archive_rows
FROM courses
"""

SYNC_STATE_REBUILD = f"""
WITH {CURRENT_STATE},
held AS (
    SELECT course_id, max(course) AS course, count(*) AS comment_count
    FROM warehouse_comments GROUP BY course_id
)
SELECT * FROM current_state SEMI JOIN held USING (course_id, comment_count)
UNION ALL
SELECT *, {RUN_TIME}, false FROM held ANTI JOIN current_state USING (course_id, comment_count)
"""

WAREHOUSE_RESET = """
SELECT 'warehouse_comments' AS table_name, count(*) AS rows_deleted, 0::BIGINT AS rows_left,
       13 AS column_count
FROM warehouse_comments
UNION ALL
SELECT 'course_sync_state', count(*), 0, 5 FROM course_sync_state
"""

REMOVED_STUDENT_ERASURE = f"""
WITH {RECORDS},
stored AS (
    SELECT * EXCLUDE (row_index) FROM good UNION ALL SELECT NULL, NULL, * FROM warehouse_comments
)
SELECT s.* REPLACE (
    IF(author_id IS NULL OR a.id IS NOT NULL, author, NULL) AS author, a.id AS author_id,
    IF(reviewer_id IS NULL OR r.id IS NOT NULL, reviewer, NULL) AS reviewer, r.id AS reviewer_id)
FROM stored s
LEFT JOIN canvas_students a ON a.id = author_id
LEFT JOIN canvas_students r ON r.id = reviewer_id
"""
