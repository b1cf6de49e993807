"""DuckDB reference SQL for the ``bucket`` queries."""

from peerlake.queries.shared_sql import (
    EXTRACTED,
    FLAT_COLUMNS,
    HEADER,
    LINKED,
    OBJECTS,
    RECORDS,
)

COURSE_TSV_EXPORT = rf"""
WITH {EXTRACTED}
SELECT course_id, 0::BIGINT AS record_no, object_name, {HEADER} AS record FROM active
UNION ALL
SELECT course_id, row_number() OVER (PARTITION BY course_id ORDER BY row_index), object_name,
       array_to_string([
           regexp_replace(coalesce(field, ''), '[\\\t\n\r]', '\\\0', 'g')
           FOR field IN [row_index::TEXT, o.course, course_id::TEXT, prompt, prompt_id::TEXT,
                         author, author_id::TEXT, reviewer, reviewer_id::TEXT,
                         criterion, criterion_id::TEXT, comment, comment_id::TEXT,
                         strftime(comment_time_utc, '%Y-%m-%d %H:%M:%S')]], chr(9))
FROM ordered o JOIN active USING (course_id)
"""

TSV_ROUND_TRIP = f"""
WITH {EXTRACTED}
SELECT * REPLACE (
    nullif(course, '') AS course, nullif(prompt, '') AS prompt, nullif(author, '') AS author,
    nullif(reviewer, '') AS reviewer, nullif(criterion, '') AS criterion,
    nullif(comment, '') AS comment, date_trunc('second', comment_time_utc) AS comment_time_utc)
FROM ordered
"""

BUCKET_LISTING = f"""
WITH {OBJECTS}
SELECT object_name, row_number() OVER (ORDER BY object_name) AS position,
       strlen(content) AS size_bytes, content_type, updated_at_utc, named_id AS course_id,
       IF(named_id IS NULL, NULL, object_name[strpos(object_name, ' - ') + 3 : -5]) AS course
FROM objects
"""

BUCKET_DOWNLOAD = """
SELECT object_name, strlen(content) AS size_bytes, sha256(content) AS sha256 FROM bucket_objects
"""

BUCKET_READ_BACK = f"WITH {RECORDS} SELECT * FROM good"

BUCKET_REJECTED_RECORDS = f"""
WITH {RECORDS}
SELECT object_name, record_no, reason, IF(terminated, line[: -2], line) AS raw
FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT object_name, 0, IF(named_id IS NULL, 'name', 'header'), NULL
FROM objects ANTI JOIN readable USING (object_name)
"""

BUCKET_SUPERSEDED_OBJECTS = f"""
WITH {OBJECTS}
SELECT o.object_name, named_id AS course_id, o.object_name = k.object_name AS kept,
       k.object_name AS kept_name,
       o.object_name = named_id || ' - ' || coalesce(c.name, 'None') || '.tsv' AS name_is_current
FROM objects o JOIN kept k USING (named_id) LEFT JOIN canvas_courses c ON c.id = named_id
"""

BUCKET_WAREHOUSE_BACKFILL = f"""
WITH {RECORDS}
SELECT {FLAT_COLUMNS} FROM good JOIN kept USING (object_name)
WHERE course_id = named_id AND named_id NOT IN (SELECT course_id FROM warehouse_comments)
"""

BUCKET_INCREMENTAL_EXPORT = f"""
WITH {EXTRACTED}, {RECORDS},
counted AS (
    SELECT *, (SELECT count(*) FROM extracted e WHERE e.course_id = a.course_id) AS data_records,
           (SELECT count(*) FROM good g WHERE g.object_name = a.object_name) AS good_records
    FROM active a
)
SELECT course_id, c.object_name,
       CASE WHEN k.object_name IS NULL THEN 'create'
            WHEN k.object_name = c.object_name AND good_records = data_records
             AND c.object_name IN (SELECT object_name FROM readable) THEN 'skip'
            ELSE 'rewrite' END AS action,
       data_records,
       (SELECT count(*) FROM objects o
        WHERE o.named_id = c.course_id AND o.object_name <> c.object_name) AS objects_deleted
FROM counted c LEFT JOIN kept k ON k.named_id = c.course_id
"""

BUCKET_SOURCE_AUDIT = f"""
WITH {LINKED}, {RECORDS},
exported AS (
    SELECT named_id AS course_id, comment_id, comment FROM good JOIN kept USING (object_name)
),
paired AS (
    SELECT course_id, e.comment_id AS object_id, l.comment_id AS source_id,
           coalesce(e.comment, '') <> coalesce(l.comment, '') AS differs
    FROM exported e FULL JOIN linked l USING (course_id, comment_id)
)
SELECT named_id AS course_id, object_name,
       count(DISTINCT object_id) FILTER (source_id IS NOT NULL) AS in_both,
       count(DISTINCT object_id) FILTER (source_id IS NULL) AS only_in_object,
       count(DISTINCT source_id) FILTER (object_id IS NULL) AS only_in_source,
       count(DISTINCT object_id) FILTER (source_id IS NOT NULL AND differs) AS text_differs
FROM kept LEFT JOIN paired ON paired.course_id = named_id
GROUP BY named_id, object_name
"""
