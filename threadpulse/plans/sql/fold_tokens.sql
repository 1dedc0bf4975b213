-- DuckDB's lower() lacks two rules of full Unicode case mapping: a capital sigma
-- ending a word becomes a final sigma, and a dotted capital I becomes i plus a
-- combining dot. Both are applied before lower().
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
), f AS (
  SELECT id, retrieved_on, body,
         list_filter(list_transform(detached, lambda x: translate(lower(regexp_replace(replace(x, 'İ', 'i' || chr(775)), '(\p{L}[\p{Mn}''.]*)Σ(\P{L}|$)', '\1ς\2', 'g')), '#$%&*+<=>@^`~"\()[]{}', '')),
                     lambda x: x <> '') AS tokens
  FROM d
)
SELECT id, retrieved_on, coalesce(tokens, []::VARCHAR[]) AS result FROM f
