WITH d AS (
  SELECT DATE '1970-01-01' + CAST(floor(c.created_utc / 86400) AS INTEGER) AS day
  FROM comments c JOIN submissions s ON s.id = substr(c.link_id, 4)
  WHERE c.body IS NOT NULL AND NOT contains(c.body, '&gt;') AND NOT contains(c.body, '\s')
)
SELECT min(day) AS first_day, max(day) AS last_day FROM d WHERE day <> DATE '2018-12-31'
