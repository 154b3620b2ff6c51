-- Each probe against every earlier event of its position, clear_all events included.
WITH e AS (
  SELECT set_id, pos, added_at AS t, 0 AS r, 0 AS n, 'set' AS op FROM members WHERE pos >= 0
  UNION ALL
  SELECT set_id, pos, applied_at, 1, update_id, op FROM bit_updates WHERE pos >= 0 AND op <> 'clear_all'),
hits AS (
  SELECT probe_id, t, r, n, op FROM probes p JOIN e USING (set_id, pos) WHERE t <= probed_at
  UNION ALL
  SELECT probe_id, applied_at, 1, update_id, op FROM probes p JOIN bit_updates u USING (set_id)
  WHERE op = 'clear_all' AND applied_at <= probed_at AND p.pos >= 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY t, r, n) AS k FROM hits),
fixed AS (SELECT probe_id, max(k) AS k, arg_max(op, k) AS op FROM ranked WHERE op <> 'flip' GROUP BY probe_id),
flips AS (SELECT r.probe_id, count(*) AS c FROM ranked r LEFT JOIN fixed f USING (probe_id)
          WHERE r.op = 'flip' AND r.k > coalesce(f.k, 0) GROUP BY r.probe_id)
SELECT p.probe_id, p.set_id, p.pos, (coalesce(f.op, '') = 'set') <> (coalesce(c, 0) % 2 = 1) AS was_member
FROM probes p LEFT JOIN fixed f USING (probe_id) LEFT JOIN flips USING (probe_id)
