SELECT id, retrieved_on, created_utc,
       DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day
FROM comments
