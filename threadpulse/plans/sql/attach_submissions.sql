SELECT c.id AS comment_id, substr(c.link_id, 4) AS link_id, c.created_utc, c.body,
       c.author_flair_text AS state, c.score AS c_score, s.title, s.score AS s_score
FROM comments c JOIN submissions s ON s.id = substr(c.link_id, 4)
