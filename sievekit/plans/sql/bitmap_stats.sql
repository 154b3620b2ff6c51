-- Size, emptiness, highest member plus one and words used, for every name in members.
WITH m AS (SELECT DISTINCT set_id, pos FROM members WHERE pos IS NOT NULL AND pos >= 0),
names AS (SELECT DISTINCT set_id FROM members),
s AS (SELECT set_id, count(*) AS cardinality, max(pos) + 1 AS length, count(DISTINCT pos // 64) AS words
      FROM m GROUP BY 1)
SELECT n.set_id, coalesce(s.cardinality, 0) AS cardinality, coalesce(s.cardinality, 0) = 0 AS is_empty,
       coalesce(s.length, 0) AS length, coalesce(s.words, 0) AS words
FROM names n LEFT JOIN s USING (set_id)
