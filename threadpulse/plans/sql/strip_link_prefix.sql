SELECT id, retrieved_on, link_id, substr(link_id, 4) AS story_id FROM comments
