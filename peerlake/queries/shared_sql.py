"""Common table expressions shared by the DuckDB reference queries.

The reference queries define the expected results and favour clarity over scalability.
"""

RUN_TIME = "'2025-03-31T12:00:05.250000'"

FLAT_COLUMNS = """course, course_id, prompt, prompt_id, author, author_id, reviewer, reviewer_id,
    criterion, criterion_id, comment, comment_id, comment_time_utc"""

HAS_TEXT = "trim(comment, ' ' || chr(9) || chr(10) || chr(13)) <> ''"

NORMALISED = r"""trim(regexp_replace(
    translate(comment, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[ \t\r\n]+', ' ', 'g'), ' ')"""

DEADLINES = """
deadlines AS (
    SELECT course_id, due_date_utc AS due_utc
    FROM canvas_assignments
    WHERE is_peer_review_assignment = 1 AND course_id IS NOT NULL AND due_date_utc IS NOT NULL
)"""

ACTIVE = f"""{DEADLINES},
active AS (
    SELECT course_id, c.name AS course, max(due_utc) AS last_due_utc,
           course_id || ' - ' || coalesce(c.name, 'None') || '.tsv' AS object_name
    FROM deadlines LEFT JOIN canvas_courses c ON c.id = course_id
    WHERE due_utc BETWEEN TIMESTAMP '2024-11-30 12:00:00' AND TIMESTAMP '2025-03-31 12:00:00'
    GROUP BY course_id, c.name
)"""

LINKED = """
prompt_reviews AS (
    SELECT r.id AS review_id, r.student_id AS reviewer_id, s.id AS submission_id, s.author_id,
           a.id AS prompt_id, a.title AS prompt, a.due_date_utc AS due_utc, a.course_id
    FROM peer_reviews r
    JOIN canvas_submissions s ON s.id = r.submission_id
    JOIN canvas_assignments a ON a.id = s.assignment_id
),
linked_reviews AS (
    SELECT r.*, c.name AS course FROM prompt_reviews r JOIN canvas_courses c ON c.id = r.course_id
),
linked AS (
    SELECT r.*, m.id AS comment_id, m.criterion_id, m.comment, m.commented_at_utc
    FROM peer_review_comments m JOIN linked_reviews r ON r.review_id = m.peer_review_id
)"""

FLAT = f"""{LINKED},
flat AS (
    SELECT l.course, l.course_id, l.prompt, l.prompt_id,
           a.sortable_name AS author, a.id AS author_id,
           r.sortable_name AS reviewer, r.id AS reviewer_id,
           k.description AS criterion, k.id AS criterion_id,
           l.comment, l.comment_id, l.commented_at_utc AS comment_time_utc,
           l.criterion_id AS own_criterion_id
    FROM linked l
    LEFT JOIN canvas_students a ON a.id = l.author_id
    LEFT JOIN canvas_students r ON r.id = l.reviewer_id
    LEFT JOIN criteria k ON k.id = l.criterion_id
    LEFT JOIN rubrics u ON u.reviewed_assignment_id = l.prompt_id
)"""

EXTRACTED = f"""{ACTIVE}, {FLAT},
ordered AS (
    SELECT row_number() OVER (ORDER BY prompt_id, author NULLS FIRST, reviewer NULLS FIRST,
                              own_criterion_id NULLS FIRST, comment_id) - 1 AS row_index,
           {FLAT_COLUMNS}
    FROM flat SEMI JOIN active USING (course_id)
),
extracted AS (SELECT {FLAT_COLUMNS} FROM flat SEMI JOIN active USING (course_id))"""

CURRENT_STATE = """
ranked_state AS (
    SELECT *, row_number() OVER (
        PARTITION BY course_id
        ORDER BY course_upload_time DESC, comment_count DESC,
                 is_predicted DESC NULLS LAST, course DESC NULLS LAST) AS place
    FROM course_sync_state
),
current_state AS (SELECT * EXCLUDE (place) FROM ranked_state WHERE place = 1)"""

PLAN = f"""{EXTRACTED}, {CURRENT_STATE},
counted AS (
    SELECT *, (SELECT count(*) FROM extracted e WHERE e.course_id = a.course_id) AS comment_count,
           (SELECT count(*) FROM warehouse_comments w WHERE w.course_id = a.course_id) AS old_rows
    FROM active a
),
plan AS (
    SELECT c.*, s.comment_count AS recorded_count, s.is_predicted,
           CASE WHEN s.course_id IS NULL THEN 'new'
                WHEN s.comment_count = c.comment_count THEN 'unchanged'
                ELSE 'changed' END AS action
    FROM counted c LEFT JOIN current_state s ON s.course_id = c.course_id
)"""

SYNCED = f"""{PLAN},
synced AS (
    SELECT * FROM warehouse_comments
    WHERE course_id NOT IN (SELECT course_id FROM plan WHERE action = 'changed')
    UNION ALL
    SELECT * FROM extracted
    WHERE course_id IN (SELECT course_id FROM plan WHERE action <> 'unchanged')
),
synced_totals AS (
    SELECT course_id, count(*) AS warehouse_rows, count(DISTINCT comment_id) AS distinct_comments
    FROM synced GROUP BY course_id
),
synced_state AS (
    SELECT s.* FROM current_state s JOIN plan p USING (course_id) WHERE action = 'unchanged'
    UNION ALL
    SELECT course_id, course, comment_count, {RUN_TIME}, false FROM plan WHERE action <> 'unchanged'
)"""

HEADER = """array_to_string(['', 'Course', 'CourseID', 'Prompt', 'PromptID', 'Author', 'AuthorID',
    'Reviewer', 'ReviewerID', 'Criterion', 'CriterionID', 'Comment', 'CommentID',
    'CommentTimeUTC'], chr(9))"""

OBJECTS = r"""
objects AS (
    SELECT *, try_cast(regexp_extract(object_name, '(?s)^([0-9]{1,18}) - .*\.tsv$', 1) AS BIGINT)
                AS named_id
    FROM bucket_objects
),
kept AS (
    SELECT named_id, object_name FROM objects WHERE named_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY named_id ORDER BY updated_at_utc DESC, object_name DESC) = 1
)"""

RECORDS = rf"""{OBJECTS},
readable AS (
    SELECT object_name, named_id,
           regexp_extract_all(content, '(?s)(?:[^\\\n]|\\.)*\n|(?:[^\\\n]|\\.?)+') AS lines
    FROM objects WHERE named_id IS NOT NULL AND starts_with(content, {HEADER} || chr(10))
),
lines AS (
    SELECT object_name, named_id, unnest(lines) AS line, unnest(range(len(lines))) AS record_no
    FROM readable
),
fielded AS (
    SELECT *, regexp_full_match(line, '(?s)(?:[^\\\n]|\\.)*\n') AS terminated,
           list_transform(regexp_extract_all(line, '(?s)((?:[^\\\t\n]|\\.)*)[\t\n]', 1),
                          lambda field: regexp_replace(field, '(?s)\\(.)', '\1', 'g')) AS f
    FROM lines WHERE record_no > 0
),
checked AS (
    SELECT *, CASE
        WHEN NOT terminated THEN 'unterminated'
        WHEN len(f) <> 14 THEN 'field_count'
        WHEN NOT list_bool_and([regexp_full_match(id, '[0-9]{{1,18}}')
                                FOR id IN [f[1], f[3], f[5], f[13]]])
          OR NOT list_bool_and([regexp_full_match(id, '([0-9]{{1,18}}(\.0)?)?')
                                FOR id IN [f[7], f[9], f[11]]]) THEN 'bad_id'
        WHEN f[14] <> '' AND NOT coalesce(f[14] >= '0001' AND f[14] IN (
            strftime(try_cast(f[14] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'),
            strftime(try_cast(f[14] AS TIMESTAMP), '%Y-%m-%d')), false) THEN 'bad_time'
        END AS reason
    FROM fielded
),
good AS (
    SELECT object_name, record_no, try_cast(f[1] AS BIGINT) AS row_index,
           nullif(f[2], '') AS course, try_cast(f[3] AS BIGINT) AS course_id,
           nullif(f[4], '') AS prompt, try_cast(f[5] AS BIGINT) AS prompt_id,
           nullif(f[6], '') AS author, try_cast(split_part(f[7], '.', 1) AS BIGINT) AS author_id,
           nullif(f[8], '') AS reviewer,
           try_cast(split_part(f[9], '.', 1) AS BIGINT) AS reviewer_id,
           nullif(f[10], '') AS criterion,
           try_cast(split_part(f[11], '.', 1) AS BIGINT) AS criterion_id,
           nullif(f[12], '') AS comment, try_cast(f[13] AS BIGINT) AS comment_id,
           try_cast(f[14] AS TIMESTAMP) AS comment_time_utc
    FROM checked WHERE reason IS NULL
)"""
