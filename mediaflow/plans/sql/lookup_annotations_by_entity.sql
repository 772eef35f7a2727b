-- Every stored annotation of an entity held in the entity table, repeats kept.
SELECT resource_url, entity_url, label, confidence, mention_date, insertion_date FROM mention_store
WHERE entity_url IN (SELECT url FROM entity_store)
