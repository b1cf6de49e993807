"""DuckDB reference SQL for the ``extract`` queries."""

from peerlake.queries.shared_sql import ACTIVE, DEADLINES, EXTRACTED, FLAT, FLAT_COLUMNS

ACTIVE_COURSES = f"""
WITH {ACTIVE}
SELECT course_id, course, last_due_utc,
       row_number() OVER (ORDER BY last_due_utc DESC, course_id) AS position
FROM active
"""

REVIEW_COMMENTS_EXTRACT = f"WITH {EXTRACTED} SELECT * FROM extracted"

REVIEW_COMMENTS_ORDERED = f"WITH {EXTRACTED} SELECT * FROM ordered"

TEMPLATED_SQL_EXTRACT = f"""
WITH {DEADLINES}, {FLAT}
SELECT {FLAT_COLUMNS} FROM flat
WHERE course_id IN (
    SELECT course_id FROM deadlines
    WHERE due_utc BETWEEN TIMESTAMP '2024-03-31 12:00:00' AND TIMESTAMP '2025-03-31 12:00:00')
"""
