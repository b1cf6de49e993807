"""DuckDB reference SQL for the results of the ``streams`` queries once all input is processed."""

from peerlake.queries.shared_sql import EXTRACTED, LINKED, PLAN, RECORDS

STREAM_COMMENTS_TO_WAREHOUSE = f"WITH {EXTRACTED} SELECT * FROM extracted"

STREAM_COURSE_CHANGE_MONITOR = f"""
WITH {PLAN}
SELECT course_id, comment_count, max(comment_time_utc) AS last_comment_utc, action
FROM plan JOIN extracted USING (course_id) GROUP BY ALL
"""

STREAM_HOURLY_ACTIVITY = f"""
WITH {LINKED}
SELECT course_id, date_trunc('hour', commented_at_utc) AS hour_start, count(*) AS comment_count,
       coalesce(sum(length(comment)), 0)::BIGINT AS char_count
FROM linked WHERE commented_at_utc IS NOT NULL GROUP BY ALL
"""

STREAM_REVIEWER_SESSIONS = """
WITH timed AS (
    SELECT student_id AS reviewer_id, peer_review_id, commented_at_utc AS written,
           lag(commented_at_utc) OVER (PARTITION BY student_id ORDER BY commented_at_utc)
             AS previous
    FROM peer_review_comments m JOIN peer_reviews r ON r.id = m.peer_review_id
    WHERE student_id IS NOT NULL AND commented_at_utc IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (written > previous + INTERVAL 30 MINUTE)
                OVER (PARTITION BY reviewer_id ORDER BY written) AS session_no
    FROM timed
)
SELECT reviewer_id, min(written) AS first_comment_utc, max(written) AS last_comment_utc,
       count(*) AS comment_count, count(DISTINCT peer_review_id) AS review_count
FROM numbered GROUP BY reviewer_id, session_no
"""

STREAM_LATEST_COMMENT = """
SELECT peer_review_id, criterion_id, id AS comment_id, comment, commented_at_utc,
       count(*) OVER (PARTITION BY peer_review_id, criterion_id) AS versions
FROM peer_review_comments
WHERE peer_review_id IS NOT NULL AND criterion_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY peer_review_id, criterion_id
    ORDER BY commented_at_utc DESC NULLS LAST, id DESC) = 1
"""

STREAM_REVIEW_PROGRESS = """
SELECT r.id AS review_id, submission_id, student_id AS reviewer_id, count(m.id) AS comment_count,
       min(commented_at_utc) AS first_comment_utc, max(commented_at_utc) AS last_comment_utc
FROM peer_reviews r LEFT JOIN peer_review_comments m ON m.peer_review_id = r.id
GROUP BY ALL
"""

STREAM_BUCKET_INGEST = (
    f"WITH {RECORDS} SELECT * FROM good SEMI JOIN kept USING (object_name)"
)
