-- Courses with a review deadline in the :months calendar months up to :as_of, both ends included.
WITH due AS (
  SELECT DISTINCT course_id
  FROM canvas_assignments
  WHERE is_peer_review_assignment = 1
    AND due_date_utc >= :as_of - make_ym_interval(0, :months)
    AND due_date_utc <= :as_of
)
SELECT due.course_id, course.name
FROM due
LEFT JOIN canvas_courses AS course ON course.id = due.course_id
