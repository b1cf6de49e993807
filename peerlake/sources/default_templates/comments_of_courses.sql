-- Every comment of the selected courses, once per rubric of its prompt and at least once.
-- Reviews are described first, so that the comments, the largest table, are joined last.
WITH described_reviews AS (
  SELECT review.id AS review_id,
         course.name AS course, course.id AS course_id,
         prompt.title AS prompt, prompt.id AS prompt_id,
         author.sortable_name AS author, author.id AS author_id,
         reviewer.sortable_name AS reviewer, reviewer.id AS reviewer_id
  FROM (SELECT /*+ REBALANCE */ *  -- lets Spark split a course with very many assignments
        FROM canvas_courses
        LEFT SEMI JOIN selected_courses ON course_id = id) AS course
  JOIN canvas_assignments AS prompt ON prompt.course_id = course.id
  JOIN canvas_submissions AS submission ON submission.assignment_id = prompt.id
  JOIN peer_reviews AS review ON review.submission_id = submission.id
  LEFT JOIN canvas_students AS author ON author.id = submission.author_id
  LEFT JOIN canvas_students AS reviewer ON reviewer.id = review.student_id
)
SELECT review.* EXCEPT (review_id),
       criterion.description AS criterion, criterion.id AS criterion_id,
       written.comment, written.id AS comment_id, written.commented_at_utc AS comment_time_utc,
       written.criterion_id AS own_criterion_id  -- not stored; exports are sorted by it
FROM described_reviews AS review
JOIN peer_review_comments AS written ON written.peer_review_id = review.review_id
LEFT JOIN criteria AS criterion ON criterion.id = written.criterion_id
LEFT JOIN rubrics AS rubric ON rubric.reviewed_assignment_id = review.prompt_id
