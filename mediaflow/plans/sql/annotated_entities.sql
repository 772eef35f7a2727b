-- Distinct non-null entity IRIs of the stored annotations.
SELECT DISTINCT entity_url FROM mention_store WHERE entity_url IS NOT NULL
