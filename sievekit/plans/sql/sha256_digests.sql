-- SHA-256 of each payload's bytes.
SELECT message_id, sha256(payload) AS digest FROM payloads
