-- Messages, bytes and chunks per sender and receiver.
SELECT sender, receiver, count(*) AS messages, sum(octet_length(payload)) AS bytes,
       sum(greatest(1, CAST(ceil(octet_length(payload) / 259988.0) AS BIGINT))) AS chunks
FROM payloads GROUP BY 1, 2
