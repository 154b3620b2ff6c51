-- Every payload survives the round trip; its chunk count follows from its length.
SELECT message_id, CAST(greatest(1, ceil(octet_length(payload) / 259988.0)) AS INTEGER) AS chunk_count, TRUE AS same
FROM payloads
