SELECT DISTINCT * FROM (
WITH t AS (
  SELECT trim(line, E' \t\r\n') AS j FROM comment_dump
), o AS (
  SELECT j FROM t WHERE json_valid(j) AND json_type(j) = 'OBJECT'
)
SELECT
  CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
  CASE WHEN json_type(j, '$.author') = 'VARCHAR' THEN json_extract_string(j, '$.author') END AS author,
  CASE WHEN json_type(j, '$.body') = 'VARCHAR' THEN json_extract_string(j, '$.body') END AS body,
  CASE WHEN json_type(j, '$.created_utc') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.created_utc') AS BIGINT) END AS created_utc,
  CASE WHEN json_type(j, '$.link_id') = 'VARCHAR' THEN json_extract_string(j, '$.link_id') END AS link_id,
  CASE WHEN json_type(j, '$.parent_id') = 'VARCHAR' THEN json_extract_string(j, '$.parent_id') END AS parent_id,
  CASE WHEN json_type(j, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.score') AS BIGINT) END AS score,
  CASE WHEN json_type(j, '$.author_flair_text') = 'VARCHAR' THEN json_extract_string(j, '$.author_flair_text') END AS author_flair_text,
  CASE WHEN json_type(j, '$.subreddit') = 'VARCHAR' THEN json_extract_string(j, '$.subreddit') END AS subreddit,
  CASE WHEN json_type(j, '$.subreddit_id') = 'VARCHAR' THEN json_extract_string(j, '$.subreddit_id') END AS subreddit_id,
  CASE WHEN json_type(j, '$.edited') = 'VARCHAR' THEN json_extract_string(j, '$.edited') END AS edited,
  CASE WHEN json_type(j, '$.controversiality') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.controversiality') AS BIGINT) END AS controversiality,
  CASE WHEN json_type(j, '$.gilded') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.gilded') AS BIGINT) END AS gilded,
  CASE WHEN json_type(j, '$.retrieved_on') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.retrieved_on') AS BIGINT) END AS retrieved_on,
  CASE WHEN json_type(j, '$.stickied') = 'BOOLEAN' THEN CAST(json_extract(j, '$.stickied') AS BOOLEAN) END AS stickied
FROM o
) r
WHERE id IS NOT NULL AND id <> '' AND link_id IS NOT NULL
  AND created_utc IS NOT NULL AND score IS NOT NULL
