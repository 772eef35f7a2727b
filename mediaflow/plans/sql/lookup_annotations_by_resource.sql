-- Every stored annotation of a stored media item, repeats kept.
SELECT resource_url, entity_url, confidence, mention_date FROM mention_store
WHERE resource_url IN (SELECT url FROM media_store)
