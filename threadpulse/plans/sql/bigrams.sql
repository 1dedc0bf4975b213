-- DuckDB's lower() lacks two rules of full Unicode case mapping: a capital sigma
-- ending a word becomes a final sigma, and a dotted capital I becomes i plus a
-- combining dot. Both are applied before lower().
WITH b AS (
  SELECT id, retrieved_on, body,
         regexp_replace(regexp_replace(body, '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}+]\\n[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}+]', ' ', 'g'), '\\n', ' ', 'g') AS t1
  FROM comments
), l AS (
  SELECT id, retrieved_on, body,
         replace(replace(
           regexp_replace(regexp_replace(
             regexp_replace(regexp_replace(t1,
               '\(http://[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\)\.', '.', 'g'),
               '\(https://[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\)\.', '.', 'g'),
             'http://[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'),
           'https://[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'),
         '[', ''), ']', '') AS t2
  FROM b
), m AS (
  SELECT id, retrieved_on, body,
         CASE WHEN regexp_matches(t2, '/[ru|][^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') THEN regexp_replace(t2, '^([^/]*)/', '\1') ELSE t2 END AS t3
  FROM l
), w AS (
  SELECT id, retrieved_on, body, list_filter(string_split(t3, ' '), lambda x: x <> '') AS words FROM m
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
), g AS (
  SELECT id, retrieved_on, body, tokens,
         list_transform(tokens, lambda x: CASE WHEN regexp_matches(x, '[!?;:.,]') THEN NULL ELSE x END) AS gated
  FROM f
), n AS (
  SELECT id, retrieved_on, body, tokens,
         list_filter(gated, lambda x: x IS NOT NULL) AS uni,
         list_filter(list_transform(range(1, len(gated)), lambda i: gated[i] || '_' || gated[i + 1]),
                     lambda x: x IS NOT NULL) AS bi,
         list_filter(list_transform(range(1, len(gated) - 1),
                                    lambda i: gated[i] || '_' || gated[i + 1] || '_' || gated[i + 2]),
                     lambda x: x IS NOT NULL) AS tri
  FROM g
), s AS (
  SELECT id, retrieved_on, body,
         CASE WHEN body IS NULL THEN NULL WHEN len(tokens) > 0 THEN array_to_string(tokens, ' ') || ' ' ELSE '' END AS parsed,
         CASE WHEN body IS NULL THEN NULL WHEN len(uni) > 0 THEN array_to_string(uni, ' ') || ' ' ELSE '' END AS unigrams,
         CASE WHEN body IS NULL THEN NULL WHEN len(bi) > 0 THEN array_to_string(bi, ' ') || ' ' ELSE '' END AS bigrams,
         CASE WHEN body IS NULL THEN NULL WHEN len(tri) > 0 THEN array_to_string(tri, ' ') || ' ' ELSE '' END AS trigrams
  FROM n
)
SELECT id, retrieved_on, bigrams AS result FROM s
