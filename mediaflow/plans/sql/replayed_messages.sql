-- Messages delivered more than once, with their delivery span and whether all payloads are equal.
SELECT topic || ':' || partition::VARCHAR || ':' || "offset"::VARCHAR AS msg_id, count(*)::BIGINT AS deliveries,
       min(received_at) AS first_received, max(received_at) AS last_received,
       (count(value) = 0 OR (count(value) = count(*) AND min(value) = max(value))) AS same_payload
FROM feed_messages GROUP BY topic, partition, "offset" HAVING count(*) > 1
