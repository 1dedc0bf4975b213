WITH d AS (
  SELECT id, retrieved_on, DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day
  FROM comments
)
SELECT id, retrieved_on, CAST(month(day) AS INTEGER) AS month, CAST(year(day) AS INTEGER) AS year
FROM d
