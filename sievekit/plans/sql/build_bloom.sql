-- Single-hash Bloom filter over all member keys 'set_id:pos', as words.
WITH m AS (SELECT DISTINCT set_id, pos FROM members WHERE pos IS NOT NULL AND pos >= 0),
buckets AS (SELECT DISTINCT ('0x' || substr(md5(k), 1, 15))::BIGINT % 167772160 AS b FROM (SELECT set_id || ':' || CAST(pos AS VARCHAR) AS k FROM m))
SELECT b // 64 AS word_idx, CAST(SUM(CASE WHEN b % 64 = 63 THEN -9223372036854775807 - 1 ELSE CAST(1 AS BIGINT) << (b % 64) END) AS BIGINT) AS word FROM buckets GROUP BY 1
