"""DuckDB reference SQL for the ``research`` queries. Estimates have no exact SQL equivalent."""

from peerlake.queries.shared_sql import DEADLINES, HAS_TEXT, LINKED, NORMALISED

COURSE_PARTICIPATION = """
SELECT c.id AS course_id, c.name AS course,
       count(DISTINCT a.id) FILTER (r.id IS NOT NULL) AS prompt_count,
       count(DISTINCT s.id) AS submission_count, count(DISTINCT r.id) AS review_count,
       count(DISTINCT m.peer_review_id) AS commented_reviews, count(m.id) AS comment_count,
       count(DISTINCT s.author_id) AS author_count, count(DISTINCT r.student_id) AS reviewer_count
FROM canvas_courses c
LEFT JOIN canvas_assignments a ON a.course_id = c.id
LEFT JOIN canvas_submissions s ON s.assignment_id = a.id
LEFT JOIN peer_reviews r ON r.submission_id = s.id
LEFT JOIN peer_review_comments m ON m.peer_review_id = r.id
GROUP BY c.id, c.name
"""

PROMPT_FEEDBACK_COVERAGE = f"""
WITH heard AS (
    SELECT a.id AS prompt_id, a.course_id, s.id, count(r.id) AS reviews,
           count(DISTINCT r.student_id)
             FILTER ({HAS_TEXT} AND r.student_id IS DISTINCT FROM s.author_id) AS peers
    FROM canvas_assignments a
    JOIN canvas_submissions s ON s.assignment_id = a.id
    LEFT JOIN peer_reviews r ON r.submission_id = s.id
    LEFT JOIN peer_review_comments m ON m.peer_review_id = r.id
    GROUP BY a.id, a.course_id, s.id
)
SELECT prompt_id, course_id, count(*) AS submission_count, count(*) FILTER (peers = 0) AS no_peer,
       count(*) FILTER (peers = 1) AS one_peer, count(*) FILTER (peers > 1) AS several_peers,
       count(*) FILTER (peers > 0) / count(*) AS coverage
FROM heard GROUP BY prompt_id, course_id HAVING sum(reviews) > 0
"""

REVIEW_COMPLETION = f"""
WITH {LINKED},
answers AS (
    SELECT r.*, criterion_id, comment
    FROM prompt_reviews r LEFT JOIN peer_review_comments ON peer_review_id = review_id
),
asked AS (
    SELECT prompt_id, count(DISTINCT criterion_id) AS expected FROM answers GROUP BY prompt_id
)
SELECT review_id, prompt_id, reviewer_id, expected,
       count(DISTINCT criterion_id) FILTER ({HAS_TEXT}) AS answered,
       CASE answered WHEN 0 THEN 'empty' WHEN expected THEN 'complete' ELSE 'partial' END AS status
FROM answers JOIN asked USING (prompt_id)
GROUP BY review_id, prompt_id, reviewer_id, expected
"""

REVIEW_TIMELINESS = f"""
WITH {DEADLINES}, {LINKED},
finished AS (
    SELECT review_id, course_id, prompt_id, max(commented_at_utc) AS finished_utc,
           (SELECT min(d.due_utc) FROM deadlines d
            WHERE d.course_id = l.course_id AND d.due_utc >= l.due_utc) AS deadline_utc
    FROM linked l WHERE commented_at_utc IS NOT NULL
    GROUP BY review_id, course_id, prompt_id, due_utc
)
SELECT *, floor((epoch_us(finished_utc) - epoch_us(deadline_utc)) / 1e6)::BIGINT AS seconds_late,
       finished_utc > deadline_utc AS late
FROM finished
"""

REVIEWER_EFFORT_TREND = f"""
WITH {LINKED},
effort AS (
    SELECT reviewer_id, prompt_id, course_id, due_utc, count(*) AS comment_count,
           avg(length(comment)) AS mean_length
    FROM linked WHERE reviewer_id IS NOT NULL AND {HAS_TEXT} GROUP BY ALL
)
SELECT reviewer_id, prompt_id, course_id, (row_number() OVER in_order)::INT AS round_no,
       comment_count, mean_length, lag(mean_length) OVER in_order AS previous_mean,
       mean_length / lag(mean_length) OVER in_order AS ratio
FROM effort
WINDOW in_order AS (PARTITION BY course_id, reviewer_id ORDER BY due_utc NULLS LAST, prompt_id)
"""

STUDENT_FEEDBACK_BALANCE = f"""
WITH {LINKED},
written AS (FROM linked WHERE {HAS_TEXT}),
given AS (
    SELECT course_id, reviewer_id AS student_id, count(*) AS n,
           sum(length(comment))::BIGINT AS chars
    FROM written WHERE reviewer_id IS NOT NULL GROUP BY ALL
),
received AS (
    SELECT course_id, author_id AS student_id, count(*) AS n, sum(length(comment))::BIGINT AS chars
    FROM written WHERE author_id IS NOT NULL GROUP BY ALL
)
SELECT course_id, student_id, s.sortable_name AS student,
       coalesce(given.n, 0) AS comments_given, coalesce(received.n, 0) AS comments_received,
       coalesce(given.chars, 0) AS chars_given, coalesce(received.chars, 0) AS chars_received
FROM given FULL JOIN received USING (course_id, student_id)
LEFT JOIN canvas_students s ON s.id = student_id
"""

COMMENT_VOLUME_TOTALS = f"""
WITH {LINKED},
monthly AS (SELECT *, date_trunc('month', commented_at_utc)::DATE AS month FROM linked)
SELECT 'course_month' AS level, course_id, month, count(*) AS comment_count,
       count(DISTINCT reviewer_id) AS reviewer_count
FROM monthly GROUP BY course_id, month
UNION ALL
SELECT 'course', course_id, NULL, count(*), count(DISTINCT reviewer_id)
FROM monthly GROUP BY course_id
UNION ALL
SELECT 'month', NULL, month, count(*), count(DISTINCT reviewer_id) FROM monthly GROUP BY month
UNION ALL
SELECT 'all', NULL, NULL, count(*), count(DISTINCT reviewer_id) FROM monthly
"""

_FEEDBACK_ORDER = (
    "ORDER BY reviewer_id NULLS FIRST, criterion_id NULLS FIRST, comment_id"
)
_FEEDBACK = f"list(struct_pack(reviewer_id, criterion_id, comment_id, comment) {_FEEDBACK_ORDER})"

SUBMISSION_FEEDBACK_BUNDLE = f"""
WITH {LINKED}
SELECT submission_id, course_id, prompt_id, author_id, count(*) AS comment_count,
       {_FEEDBACK} AS feedback
FROM linked WHERE {HAS_TEXT} GROUP BY ALL
"""

SUBMISSION_FEEDBACK_PAGES = f"""
WITH {LINKED},
paged AS (
    SELECT *,
           (row_number() OVER (PARTITION BY submission_id {_FEEDBACK_ORDER}) + 19) // 20 AS page_no
    FROM linked WHERE {HAS_TEXT}
)
SELECT submission_id, course_id, prompt_id, author_id, page_no, count(*) AS comment_count,
       {_FEEDBACK} AS feedback
FROM paged GROUP BY ALL
"""

CRITERION_COMMENT_LENGTHS = """
WITH sorted AS (
    SELECT criterion_id, count(*) AS n, list(length(comment) ORDER BY length(comment)) AS lengths
    FROM peer_review_comments WHERE comment IS NOT NULL GROUP BY criterion_id
)
SELECT criterion_id, description AS criterion, n AS comment_count, list_avg(lengths) AS mean_length,
       lengths[(n + 1) // 2] AS median_length, lengths[(9 * n + 9) // 10] AS p90_length,
       lengths[n] AS max_length
FROM sorted LEFT JOIN criteria ON criteria.id = criterion_id
"""

PASTED_FEEDBACK = f"""
WITH {LINKED},
texts AS (SELECT *, {NORMALISED} AS feedback_text FROM linked WHERE reviewer_id IS NOT NULL)
SELECT course_id, reviewer_id, feedback_text, count(DISTINCT submission_id) AS submission_count,
       count(*) AS comment_count, min(comment_id) AS first_comment_id
FROM texts WHERE length(feedback_text) >= 20 GROUP BY ALL HAVING submission_count >= 2
"""

COURSE_DISTINCTIVE_TERMS = f"""
WITH {LINKED},
runs AS (SELECT course_id, unnest(regexp_split_to_array(comment, '[^A-Za-z]+')) AS run FROM linked),
counts AS (
    SELECT course_id, lower(run) AS term, count(*) AS term_count
    FROM runs WHERE length(run) >= 3 GROUP BY ALL
),
scored AS (
    SELECT *,
           term_count * ln((SELECT count(DISTINCT course_id) FROM counts) / course_count) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY term) AS course_count FROM counts)
)
SELECT course_id,
       (row_number() OVER (PARTITION BY course_id ORDER BY round(score, 6) DESC, term))::INT
         AS position,
       term, term_count, course_count, score
FROM scored QUALIFY position <= 10
"""

RECIPROCAL_REVIEWS = f"""
WITH {LINKED},
directed AS (
    SELECT course_id, reviewer_id, author_id, count(*) AS n, list(prompt_id) AS prompts
    FROM linked_reviews GROUP BY ALL
)
SELECT a.course_id, a.reviewer_id AS student_a, b.reviewer_id AS student_b,
       a.n AS a_reviews_b, b.n AS b_reviews_a,
       len(list_intersect(a.prompts, b.prompts)) AS mutual_prompts
FROM directed a JOIN directed b
  ON a.course_id = b.course_id AND a.reviewer_id = b.author_id AND a.author_id = b.reviewer_id
WHERE a.reviewer_id < b.reviewer_id
"""

REVIEW_GROUPS = f"""
WITH RECURSIVE {LINKED},
ties AS (
    SELECT * FROM (
        SELECT course_id, reviewer_id AS a, author_id AS b FROM linked_reviews
        UNION SELECT course_id, author_id, reviewer_id FROM linked_reviews)
    WHERE a IS NOT NULL AND b IS NOT NULL
),
reached(course_id, origin, student_id) AS (
    SELECT course_id, a, a FROM ties GROUP BY course_id, a HAVING a <= min(b)
    UNION
    SELECT r.course_id, origin, b
    FROM reached r JOIN ties t ON t.course_id = r.course_id AND t.a = r.student_id
),
members AS (SELECT course_id, student_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY course_id, group_id) AS group_size FROM members
"""

APPROX_STOCK_COMMENTS = f"""
WITH phrases AS (SELECT {NORMALISED} AS phrase FROM peer_review_comments)
SELECT phrase, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_comments
FROM phrases WHERE phrase <> '' GROUP BY phrase
QUALIFY estimated_count * 500 >= total_comments
"""
