-- Share of non-member probes whose bucket the member filter has set.
WITH m AS (SELECT DISTINCT set_id, pos FROM members WHERE pos IS NOT NULL AND pos >= 0),
buckets AS (SELECT DISTINCT ('0x' || substr(md5(k), 1, 15))::BIGINT % 167772160 AS b FROM (SELECT set_id || ':' || CAST(pos AS VARCHAR) AS k FROM m)),
p AS (SELECT probe_id, set_id, pos, set_id || ':' || CAST(pos AS VARCHAR) AS k,
             EXISTS (SELECT 1 FROM m WHERE m.set_id = probes.set_id AND m.pos = probes.pos) AS member
      FROM probes WHERE pos IS NOT NULL),
f AS (SELECT count(*) AS probes, count(*) FILTER (WHERE NOT member) AS non_members,
             count(*) FILTER (WHERE NOT member AND ('0x' || substr(md5(k), 1, 15))::BIGINT % 167772160 IN (SELECT b FROM buckets)) AS false_positives FROM p)
SELECT probes, non_members, false_positives,
       CASE WHEN non_members > 0 THEN false_positives / non_members END AS rate FROM f
