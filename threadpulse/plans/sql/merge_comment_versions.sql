SELECT * FROM comments
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
