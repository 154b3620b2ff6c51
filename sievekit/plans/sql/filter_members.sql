-- Probes whose position is a member of the set they name.
WITH m AS (SELECT DISTINCT set_id, pos FROM members WHERE pos IS NOT NULL AND pos >= 0)
SELECT p.probe_id FROM probes p
WHERE p.pos IS NOT NULL AND EXISTS (SELECT 1 FROM m WHERE m.set_id = p.set_id AND m.pos = p.pos)
