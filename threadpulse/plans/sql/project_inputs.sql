SELECT id AS comment_id, body, created_utc, author_flair_text AS state, link_id, score AS c_score
FROM comments
