WITH n AS (
  SELECT enrollee_id, course, cohort,
         lower(replace(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'),
                       'İ', 'i' || chr(775))) AS email_norm
  FROM enrollees
)
SELECT enrollee_id, sha1(email_norm || '_') AS certificate_id,
       'https://certs.example.org/' || course || '/' || CAST(cohort AS VARCHAR) || '/' || sha1(email_norm || '_') || '.pdf' AS url
FROM n
