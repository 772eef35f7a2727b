-- Segments of the stored programmes and of the programme with the most segments.
WITH busiest AS (
  SELECT program_url FROM segment_store GROUP BY program_url ORDER BY count(*) DESC, program_url ASC LIMIT 1),
keys AS (SELECT url AS program_url FROM media_store WHERE kind = 'program' UNION SELECT program_url FROM busiest)
SELECT url, kind, program_url, start_time, text FROM segment_store WHERE program_url IN (SELECT program_url FROM keys)
