WITH n AS (
  SELECT cohort,
         lower(replace(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'),
                       'İ', 'i' || chr(775))) AS email_norm
  FROM enrollees WHERE email IS NOT NULL
)
SELECT email_norm, count(*) AS enrollments, min(cohort) AS first_cohort, max(cohort) AS last_cohort
FROM n GROUP BY email_norm HAVING count(*) >= 2
