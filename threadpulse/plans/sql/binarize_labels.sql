WITH t AS (
  SELECT Input_id, labeldjt, regexp_replace(labeldjt, '^\s+|\s+$', '', 'g') AS v
  FROM comment_labels
), n AS (
  SELECT Input_id, labeldjt,
         CASE WHEN regexp_full_match(v, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(v AS DOUBLE) END AS num
  FROM t
)
SELECT Input_id, labeldjt,
       CASE WHEN num = 1 THEN 1 ELSE 0 END AS positive,
       CASE WHEN num = -1 THEN 1 ELSE 0 END AS negative
FROM n
