-- Months in which each member was seen, against the first of them.
WITH seen AS (SELECT DISTINCT set_id, pos, CAST(date_trunc('month', added_at) AS DATE) AS m FROM members WHERE pos >= 0),
first AS (SELECT set_id, pos, min(m) AS c FROM seen GROUP BY ALL)
SELECT set_id, c AS cohort_month, m AS active_month, count(*) AS n_members
FROM seen JOIN first USING (set_id, pos) GROUP BY ALL
