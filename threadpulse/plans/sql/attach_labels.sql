SELECT c.id, c.body, c.created_utc, c.author_flair_text, c.link_id, l.labeldjt
FROM comment_labels l JOIN comments c ON l.Input_id = c.id
