-- Range sets in word form, built from every position the ranges cover.
WITH r AS (SELECT DISTINCT set_id, unnest(range(range_start, range_end)) AS pos FROM pos_ranges WHERE range_end > range_start)
SELECT set_id, pos // 64 AS word_idx, CAST(SUM(CASE WHEN pos % 64 = 63 THEN -9223372036854775807 - 1 ELSE CAST(1 AS BIGINT) << (pos % 64) END) AS BIGINT) AS word
FROM r GROUP BY 1, 2
