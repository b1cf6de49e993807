"""DuckDB reference SQL for the ``audit`` queries."""

from peerlake.queries.shared_sql import (
    ACTIVE,
    CURRENT_STATE,
    DEADLINES,
    EXTRACTED,
    FLAT,
    HAS_TEXT,
    LINKED,
    PLAN,
)

SOURCE_VALIDATION = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS link, count(*) AS total_rows,
           count(*) - count(t.{column}) AS null_refs,
           count(t.{column}) - count(target.id) AS dangling_refs,
           count(DISTINCT t.{column}) - count(DISTINCT target.id) AS missing_ids
    FROM {table} t LEFT JOIN {target} target ON target.id = t.{column}
    """
    for table, column, target in (
        ("canvas_assignments", "course_id", "canvas_courses"),
        ("canvas_submissions", "assignment_id", "canvas_assignments"),
        ("canvas_submissions", "author_id", "canvas_students"),
        ("rubrics", "reviewed_assignment_id", "canvas_assignments"),
        ("peer_reviews", "submission_id", "canvas_submissions"),
        ("peer_reviews", "student_id", "canvas_students"),
        ("peer_review_comments", "peer_review_id", "peer_reviews"),
        ("peer_review_comments", "criterion_id", "criteria"),
    )
)

ORPHAN_COMMENTS = """
SELECT m.id AS comment_id,
       CASE WHEN r.id IS NULL THEN 'review' WHEN s.id IS NULL THEN 'submission'
            WHEN a.id IS NULL THEN 'assignment' ELSE 'course' END AS broken_at,
       CASE WHEN r.id IS NULL THEN m.peer_review_id WHEN s.id IS NULL THEN r.submission_id
            WHEN a.id IS NULL THEN s.assignment_id ELSE a.course_id END AS missing_id,
       m.commented_at_utc
FROM peer_review_comments m
LEFT JOIN peer_reviews r ON r.id = m.peer_review_id
LEFT JOIN canvas_submissions s ON s.id = r.submission_id
LEFT JOIN canvas_assignments a ON a.id = s.assignment_id
ANTI JOIN canvas_courses c ON c.id = a.course_id
"""

RUBRIC_FANOUT = f"""
WITH {FLAT}
SELECT prompt_id, course_id,
       (SELECT count(*) FROM rubrics WHERE reviewed_assignment_id = prompt_id) AS rubric_count,
       count(DISTINCT comment_id) AS comment_count, count(*) AS flat_rows,
       count(*) - count(DISTINCT comment_id) AS extra_rows
FROM flat GROUP BY prompt_id, course_id
"""

MISSING_LOOKUPS = f"""
WITH {FLAT}
SELECT course_id, count(*) AS comment_count, count(*) - count(author_id) AS no_author,
       count(*) - count(reviewer_id) AS no_reviewer, count(*) - count(criterion_id) AS no_criterion,
       count(*) FILTER (author_id IS NOT NULL AND reviewer_id IS NOT NULL
                        AND criterion_id IS NOT NULL) AS complete
FROM (SELECT DISTINCT * FROM flat) GROUP BY course_id
"""

LATE_ARRIVING_COMMENTS = f"""
WITH {LINKED},
delays AS (
    SELECT course_id,
           (max(epoch_us(commented_at_utc)) OVER (PARTITION BY prompt_id ORDER BY comment_id)
            - epoch_us(commented_at_utc)) // 1000000 AS delay
    FROM linked WHERE commented_at_utc IS NOT NULL
)
SELECT course_id, count(*) AS comment_count, count(*) FILTER (delay > 3600) AS over_hour,
       count(*) FILTER (delay > 86400) AS over_day, max(delay) AS max_delay_seconds
FROM delays GROUP BY course_id
"""

SYNC_PLAN = f"""
WITH {PLAN}
SELECT course_id, course, comment_count, recorded_count, action,
       IF(action = 'changed', old_rows, 0) AS rows_to_delete,
       IF(action = 'unchanged', 0, comment_count) AS rows_to_write
FROM plan
"""

SYNC_STATE_PRUNED = f"""
WITH {ACTIVE}, {CURRENT_STATE}
SELECT * EXCLUDE (place), 'inactive' AS reason FROM ranked_state ANTI JOIN active USING (course_id)
UNION ALL
SELECT * EXCLUDE (place), 'superseded' FROM ranked_state SEMI JOIN active USING (course_id)
WHERE place > 1
"""

WAREHOUSE_RECONCILIATION = f"""
WITH {ACTIVE}, {FLAT}, {CURRENT_STATE},
source AS (SELECT * EXCLUDE (own_criterion_id) FROM flat),
missing AS (FROM source EXCEPT ALL FROM warehouse_comments),
extra AS (FROM warehouse_comments EXCEPT ALL FROM source),
tracked AS (
    SELECT course_id AS id FROM active
    UNION SELECT course_id FROM course_sync_state
    UNION SELECT course_id FROM warehouse_comments
),
counted AS (
    SELECT id AS course_id, id IN (SELECT course_id FROM active) AS active,
           (SELECT count(*) FROM source t WHERE t.course_id = id) AS source_rows,
           (SELECT comment_count FROM current_state t WHERE t.course_id = id) AS recorded_count,
           (SELECT count(*) FROM warehouse_comments t WHERE t.course_id = id) AS warehouse_rows,
           (SELECT count(*) FROM missing t WHERE t.course_id = id) AS missing_rows,
           (SELECT count(*) FROM extra t WHERE t.course_id = id) AS extra_rows
    FROM tracked
)
SELECT *, coalesce(active AND recorded_count = source_rows AND missing_rows + extra_rows > 0, false)
            AS undetected
FROM counted
"""

_DIFFERING_COLUMNS = ", ".join(
    f"IF(bool_or(w.{name} IS DISTINCT FROM e.{name}), '{name}', NULL)"
    for name in (
        "author",
        "author_id",
        "comment",
        "comment_time_utc",
        "course",
        "criterion",
        "criterion_id",
        "prompt",
        "prompt_id",
        "reviewer",
        "reviewer_id",
    )
)

WAREHOUSE_CHANGE_FEED = f"""
WITH {EXTRACTED},
paired AS (
    SELECT course_id, comment_id, count(w.prompt_id) AS old_rows,
           coalesce(max(e.copies), 0) AS new_rows, concat_ws(',', {_DIFFERING_COLUMNS}) AS differing
    FROM (FROM warehouse_comments SEMI JOIN active USING (course_id)) w
    FULL JOIN (SELECT *, count(*) AS copies FROM extracted GROUP BY ALL) e
      USING (course_id, comment_id)
    GROUP BY course_id, comment_id
),
checked AS (
    SELECT *, CASE WHEN old_rows = 0 THEN 'insert' WHEN new_rows = 0 THEN 'delete'
                   WHEN differing <> '' THEN 'update' WHEN old_rows <> new_rows THEN 'copies'
              END AS change
    FROM paired
)
SELECT course_id, comment_id, change, old_rows, new_rows,
       IF(change = 'update', differing, NULL) AS changed_columns
FROM checked WHERE change IS NOT NULL
"""

PREDICTION_BACKLOG = f"""
WITH {PLAN},
written AS (
    SELECT course_id, comment_id, comment_id IN (SELECT comment_id FROM warehouse_comments) AS seen
    FROM linked WHERE {HAS_TEXT}
)
SELECT course_id, IF(action = 'unchanged', 'waiting', action) AS reason,
       count(comment_id) AS comment_count, count(comment_id) FILTER (NOT seen) AS unseen_comments
FROM plan LEFT JOIN written USING (course_id)
WHERE NOT (action = 'unchanged' AND is_predicted IS TRUE)
GROUP BY course_id, action
"""

COURSE_WINDOW_HISTORY = f"""
WITH {DEADLINES},
days AS (
    SELECT DISTINCT course_id, run::DATE AS day
    FROM generate_series(TIMESTAMP '2023-01-01 12:00:00', TIMESTAMP '2025-03-31 12:00:00',
                         INTERVAL 1 DAY) runs(run)
    JOIN deadlines ON due_utc BETWEEN run - INTERVAL 4 MONTH AND run
),
islands AS (
    SELECT *, day - (row_number() OVER (PARTITION BY course_id ORDER BY day))::INT AS island
    FROM days
)
SELECT course_id, (row_number() OVER (PARTITION BY course_id ORDER BY island))::INT AS spell_no,
       min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
FROM islands GROUP BY course_id, island
"""

LOOKBACK_SIZING = f"""
WITH {DEADLINES}, {FLAT},
windows AS (
    SELECT n::INT AS months, TIMESTAMP '2025-03-31 12:00:00' - to_months(n::INT) AS window_start
    FROM generate_series(1, 24) t(n)
),
reached AS (
    SELECT DISTINCT months, window_start, course_id
    FROM windows
    LEFT JOIN deadlines ON due_utc BETWEEN window_start AND TIMESTAMP '2025-03-31 12:00:00'
)
SELECT months, window_start, count(course_id) AS course_count,
       coalesce(sum(size), 0)::BIGINT AS flat_rows, coalesce(max(size), 0) AS largest_course_rows
FROM reached
LEFT JOIN (SELECT course_id, count(*) AS size FROM flat GROUP BY course_id) USING (course_id)
GROUP BY months, window_start
"""

COMMENTS_MISSED_BY_WINDOW = f"""
WITH {DEADLINES}, {LINKED},
cutoffs AS (
    SELECT course_id, max(due_utc) + INTERVAL 4 MONTH AS cutoff_utc
    FROM deadlines GROUP BY course_id
)
SELECT comment_id, course_id, commented_at_utc, cutoff_utc
FROM linked LEFT JOIN cutoffs USING (course_id)
WHERE cutoff_utc IS NULL OR commented_at_utc > cutoff_utc
"""
