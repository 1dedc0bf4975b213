SELECT 'comments' AS "table", count(*) AS rows FROM comments
UNION ALL SELECT 'submissions', count(*) FROM submissions
UNION ALL SELECT 'comment_labels', count(*) FROM comment_labels
