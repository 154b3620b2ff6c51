-- One row per member of every member set.
WITH m AS (SELECT DISTINCT set_id, pos FROM members WHERE pos IS NOT NULL AND pos >= 0)
SELECT set_id, pos FROM m
