WITH known AS (
  SELECT DISTINCT user_id, ts, event_type FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
),
pairs AS (
  SELECT e.user_id, e.ts, e.event_type, p.ts AS prev_ts, p.event_type AS prev_event_type,
         row_number() OVER (PARTITION BY e.user_id, e.ts, e.event_type ORDER BY p.ts DESC, encode(p.event_type)) AS place
  FROM known e JOIN known p ON p.user_id = e.user_id AND p.ts < e.ts AND p.event_type <> e.event_type
)
SELECT e.event_id, e.ts, e.user_id, e.event_type, e.value, p.prev_event_type, p.prev_ts
FROM events e LEFT JOIN (SELECT * FROM pairs WHERE place = 1) p
  ON p.user_id = e.user_id AND p.ts = e.ts AND p.event_type = e.event_type
