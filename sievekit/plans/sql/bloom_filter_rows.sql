-- Probes whose key falls in a bucket set by some member key.
WITH m AS (SELECT DISTINCT set_id, pos FROM members WHERE pos IS NOT NULL AND pos >= 0),
buckets AS (SELECT DISTINCT ('0x' || substr(md5(k), 1, 15))::BIGINT % 167772160 AS b FROM (SELECT set_id || ':' || CAST(pos AS VARCHAR) AS k FROM m))
SELECT probe_id FROM (SELECT probe_id, set_id || ':' || CAST(pos AS VARCHAR) AS k FROM probes WHERE pos IS NOT NULL) p
WHERE ('0x' || substr(md5(k), 1, 15))::BIGINT % 167772160 IN (SELECT b FROM buckets)
