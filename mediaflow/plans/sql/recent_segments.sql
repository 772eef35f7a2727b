-- Top 25 subtitles starting in February 2024, newest first.
SELECT row_number() OVER (ORDER BY start_time DESC, url ASC)::INTEGER AS rank, url, program_url, start_time, text
FROM segment_store
WHERE kind = 'subtitle'
  AND start_time BETWEEN TIMESTAMPTZ '2024-02-01 00:00:00+00' AND TIMESTAMPTZ '2024-02-29 23:59:59.999999+00'
ORDER BY start_time DESC, url ASC LIMIT 25
