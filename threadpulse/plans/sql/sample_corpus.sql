SELECT c.id AS comment_id, c.retrieved_on, s.title, s.score AS s_score
FROM comments c JOIN submissions s ON s.id = substr(c.link_id, 4)
