-- Member positions of a name that its range set does not cover, in word form.
WITH m AS (SELECT DISTINCT set_id, pos FROM members WHERE pos IS NOT NULL AND pos >= 0), r AS (SELECT DISTINCT set_id, unnest(range(range_start, range_end)) AS pos FROM pos_ranges WHERE range_end > range_start),
x AS (SELECT set_id, pos FROM m EXCEPT SELECT set_id, pos FROM r)
SELECT set_id, pos // 64 AS word_idx, CAST(SUM(CASE WHEN pos % 64 = 63 THEN -9223372036854775807 - 1 ELSE CAST(1 AS BIGINT) << (pos % 64) END) AS BIGINT) AS word
FROM x GROUP BY 1, 2
