-- Unordered pairs of member sets sharing a position.
WITH m AS (SELECT DISTINCT set_id, pos FROM members WHERE pos IS NOT NULL AND pos >= 0)
SELECT DISTINCT a.set_id AS set_a, b.set_id AS set_b
FROM m a JOIN m b ON a.pos = b.pos AND a.set_id < b.set_id
