-- Resent, garbled, out-of-range and count-mismatch findings over the chunk rows.
WITH per_idx AS (SELECT message_id, chunk_idx, count(*) AS n, count(DISTINCT data) AS n_data
                 FROM chunks GROUP BY 1, 2)
SELECT message_id, chunk_idx, 'resent' AS kind FROM per_idx WHERE n >= 2 AND n_data = 1
UNION ALL
SELECT message_id, chunk_idx, 'conflicting_data' FROM per_idx WHERE n_data >= 2
UNION ALL
SELECT DISTINCT message_id, chunk_idx, 'index_out_of_range' FROM chunks
WHERE chunk_idx < 0 OR chunk_idx >= chunk_count
UNION ALL
SELECT message_id, CAST(NULL AS INTEGER), 'count_mismatch' FROM chunks
GROUP BY message_id HAVING count(DISTINCT chunk_count) > 1
