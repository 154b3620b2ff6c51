-- Least member at or after each probe position, or -1.
WITH m AS (SELECT DISTINCT set_id, pos FROM members WHERE pos IS NOT NULL AND pos >= 0)
SELECT p.probe_id,
       coalesce((SELECT min(m.pos) FROM m WHERE m.set_id = p.set_id AND m.pos >= p.pos), -1) AS result
FROM probes p WHERE p.pos IS NOT NULL AND p.pos >= 0
