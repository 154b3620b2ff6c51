-- Shared member count and sizes of every pair of overlapping member sets.
WITH m AS (SELECT DISTINCT set_id, pos FROM members WHERE pos IS NOT NULL AND pos >= 0),
sizes AS (SELECT set_id, count(*) AS n FROM m GROUP BY 1),
pairs AS (SELECT a.set_id AS set_a, b.set_id AS set_b, count(*) AS common
          FROM m a JOIN m b ON a.pos = b.pos AND a.set_id < b.set_id GROUP BY 1, 2)
SELECT p.set_a, p.set_b, p.common, sa.n AS size_a, sb.n AS size_b
FROM pairs p JOIN sizes sa ON sa.set_id = p.set_a JOIN sizes sb ON sb.set_id = p.set_b
