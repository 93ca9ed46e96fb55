WITH t AS (
  SELECT 'green' AS service, coalesce(payment_type, 0) AS payment_type, total_amount FROM green_trips
  UNION ALL
  SELECT 'yellow', coalesce(payment_type, 0), total_amount FROM yellow_trips
)
SELECT service, payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
                         ELSE 'EMPTY' END AS payment_type_description,
       count(*) AS trips, sum(total_amount) AS total_amount
FROM t GROUP BY service, payment_type
