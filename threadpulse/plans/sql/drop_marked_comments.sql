SELECT id, retrieved_on, body
FROM comments
WHERE body IS NOT NULL AND NOT contains(body, '&gt;') AND NOT contains(body, '\s')
