-- Top 25 distinct annotations mentioned in February 2024, newest first.
SELECT row_number() OVER (ORDER BY mention_date DESC, resource_url ASC NULLS LAST, entity_url ASC NULLS LAST)::INTEGER
         AS rank, resource_url, entity_url, mention_date
FROM (SELECT DISTINCT resource_url, entity_url, mention_date FROM mention_store
      WHERE mention_date BETWEEN TIMESTAMPTZ '2024-02-01 00:00:00+00' AND TIMESTAMPTZ '2024-02-29 23:59:59.999999+00')
ORDER BY rank LIMIT 25
