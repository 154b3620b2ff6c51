-- Messages that cannot be reassembled, with expected count, missing indexes and conflicts.
WITH d AS (SELECT DISTINCT message_id, chunk_idx, data, chunk_count FROM chunks),
s AS (SELECT message_id, min(chunk_count) AS mn, max(chunk_count) AS mx, count(*) AS n_rows,
             count(DISTINCT chunk_idx) AS n_idx, min(chunk_idx) AS lo, max(chunk_idx) AS hi,
             bool_or(chunk_idx < 0 OR chunk_idx >= chunk_count) AS oor, list(DISTINCT chunk_idx) AS present
      FROM d GROUP BY 1)
SELECT message_id, CAST(CASE WHEN mn = mx THEN mx END AS INTEGER) AS expected,
       CASE WHEN mn = mx THEN list_sort(list_filter(range(0, mx), lambda x: NOT list_contains(present, x))) END AS missing,
       (mn <> mx) OR (n_rows > n_idx) OR oor AS conflicting
FROM s
WHERE NOT (mn = mx AND mx >= 1 AND n_idx = mx AND n_rows = n_idx AND lo = 0 AND hi = mx - 1)
