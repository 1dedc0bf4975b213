WITH w AS (
  SELECT id, retrieved_on, body, list_filter(string_split(body, ' '), lambda x: x <> '') AS words FROM comments
), d AS (
  SELECT id, retrieved_on, body,
         flatten(list_transform(words, lambda x:
           CASE WHEN regexp_extract(x, '[!?;:.,]+') = '' THEN [x]
                ELSE list_concat([translate(x, regexp_extract(x, '[!?;:.,]+'), '')],
                                 regexp_extract_all(regexp_extract(x, '[!?;:.,]+'), '.'))
           END)) AS detached
  FROM w
)
SELECT id, retrieved_on, coalesce(detached, []::VARCHAR[]) AS result FROM d
