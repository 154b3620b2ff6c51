-- Least non-member at or after each probe position: the position itself, or one past the end of its run.
WITH m AS (SELECT DISTINCT set_id, pos FROM members WHERE pos IS NOT NULL AND pos >= 0),
run_end AS (SELECT set_id, pos FROM m a
            WHERE NOT EXISTS (SELECT 1 FROM m b WHERE b.set_id = a.set_id AND b.pos = a.pos + 1))
SELECT p.probe_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM m WHERE m.set_id = p.set_id AND m.pos = p.pos) THEN p.pos
            ELSE (SELECT min(e.pos) + 1 FROM run_end e WHERE e.set_id = p.set_id AND e.pos >= p.pos) END AS result
FROM probes p WHERE p.pos IS NOT NULL AND p.pos >= 0
