-- Member sets after the change log: each position's last absolute event and the flips after it.
WITH m AS (SELECT DISTINCT set_id, pos FROM members WHERE pos IS NOT NULL AND pos >= 0),
ev AS (SELECT set_id, pos, applied_at, update_id, op FROM bit_updates
       WHERE op IN ('set', 'clear', 'flip') AND pos IS NOT NULL AND pos >= 0),
clr AS (SELECT set_id, applied_at, update_id FROM bit_updates WHERE op = 'clear_all'),
keys AS (SELECT set_id, pos FROM m UNION SELECT set_id, pos FROM ev),
allev AS (SELECT k.set_id, k.pos, e.applied_at, e.update_id, e.op FROM keys k JOIN ev e USING (set_id, pos)
          UNION ALL
          SELECT k.set_id, k.pos, c.applied_at, c.update_id, 'clear' FROM keys k JOIN clr c USING (set_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY set_id, pos ORDER BY applied_at DESC, update_id DESC) AS rn
           FROM allev WHERE op <> 'flip'),
la AS (SELECT set_id, pos, op, applied_at, update_id FROM ranked WHERE rn = 1),
fin AS (
  SELECT k.set_id, k.pos,
         CASE WHEN la.op IS NOT NULL THEN la.op = 'set' ELSE m.pos IS NOT NULL END AS base,
         (SELECT count(*) FROM allev f
          WHERE f.set_id = k.set_id AND f.pos = k.pos AND f.op = 'flip'
            AND (la.op IS NULL OR f.applied_at > la.applied_at
                 OR (f.applied_at = la.applied_at AND f.update_id > la.update_id))) AS flips
  FROM keys k LEFT JOIN la USING (set_id, pos) LEFT JOIN m USING (set_id, pos)),
x AS (SELECT set_id, pos FROM fin WHERE base <> (flips % 2 = 1))
SELECT set_id, pos // 64 AS word_idx, CAST(SUM(CASE WHEN pos % 64 = 63 THEN -9223372036854775807 - 1 ELSE CAST(1 AS BIGINT) << (pos % 64) END) AS BIGINT) AS word
FROM x GROUP BY 1, 2
