-- Mentions and distinct resources per entity and UTC day of mention.
SELECT entity_url, CAST(timezone('UTC', mention_date) AS DATE) AS day, count(*)::BIGINT AS mentions,
       count(DISTINCT resource_url)::BIGINT AS resources
FROM mention_store WHERE entity_url IS NOT NULL AND mention_date IS NOT NULL
GROUP BY 1, 2
