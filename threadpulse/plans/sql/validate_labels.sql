WITH l AS (
  SELECT Input_id, labeldjt,
         Input_id IN (SELECT id FROM comments WHERE id IS NOT NULL) AS hit,
         regexp_replace(labeldjt, '^\s+|\s+$', '', 'g') AS v
  FROM comment_labels
), n AS (
  SELECT *, CASE WHEN regexp_full_match(v, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                 THEN CAST(v AS DOUBLE) END AS num
  FROM l
)
SELECT labeldjt,
       count(*) AS rows,
       count(DISTINCT Input_id) AS distinct_ids,
       count(*) FILTER (WHERE hit) AS matched,
       CASE WHEN any_value(num) = 1 THEN 'positive'
            WHEN any_value(num) = -1 THEN 'negative'
            ELSE 'neutral' END AS class
FROM n
GROUP BY labeldjt
