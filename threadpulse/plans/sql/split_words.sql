SELECT id, retrieved_on,
       coalesce(list_filter(string_split(body, ' '), lambda w: w <> ''), []::VARCHAR[]) AS result
FROM comments
