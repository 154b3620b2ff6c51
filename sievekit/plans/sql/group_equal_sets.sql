-- Names whose member sets are equal, grouped under the least name.
WITH m AS (SELECT DISTINCT set_id, pos FROM members WHERE pos IS NOT NULL AND pos >= 0),
names AS (SELECT DISTINCT set_id FROM members),
s AS (SELECT n.set_id, coalesce(list(m.pos ORDER BY m.pos) FILTER (WHERE m.pos IS NOT NULL), CAST([] AS BIGINT[])) AS ps
      FROM names n LEFT JOIN m USING (set_id) GROUP BY n.set_id),
g AS (SELECT ps, min(set_id) AS group_id, count(*) AS n FROM s GROUP BY ps)
SELECT s.set_id, g.group_id FROM s JOIN g USING (ps) WHERE g.n > 1
