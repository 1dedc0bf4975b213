SELECT c.id AS comment_id, substr(c.link_id, 4) AS link_id, c.author_flair_text AS state,
       c.created_utc, c.body, s.title, c.score AS c_score, s.score AS s_score
FROM comments c JOIN submissions s ON s.id = substr(c.link_id, 4)
WHERE c.body IS NOT NULL AND NOT contains(c.body, '&gt;') AND NOT contains(c.body, '\s')
