-- Member sets in word form, built from the distinct member positions.
WITH m AS (SELECT DISTINCT set_id, pos FROM members WHERE pos IS NOT NULL AND pos >= 0)
SELECT set_id, pos // 64 AS word_idx, CAST(SUM(CASE WHEN pos % 64 = 63 THEN -9223372036854775807 - 1 ELSE CAST(1 AS BIGINT) << (pos % 64) END) AS BIGINT) AS word
FROM m GROUP BY 1, 2
