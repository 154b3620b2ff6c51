-- Every member set as ascending text, '{}' when empty.
WITH m AS (SELECT DISTINCT set_id, pos FROM members WHERE pos IS NOT NULL AND pos >= 0),
names AS (SELECT DISTINCT set_id FROM members)
SELECT n.set_id, '{' || coalesce(string_agg(CAST(m.pos AS VARCHAR), ', ' ORDER BY m.pos), '') || '}' AS text
FROM names n LEFT JOIN m USING (set_id) GROUP BY n.set_id
