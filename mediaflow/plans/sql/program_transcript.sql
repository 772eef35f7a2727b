-- The busiest programme's segments numbered in time order.
WITH busiest AS (
  SELECT program_url FROM segment_store GROUP BY program_url ORDER BY count(*) DESC, program_url ASC LIMIT 1)
SELECT row_number() OVER (ORDER BY start_time ASC NULLS LAST, stream_position ASC NULLS LAST, kind ASC, url ASC)::BIGINT
         AS seq, kind, url, start_time, channel, text
FROM segment_store WHERE program_url = (SELECT program_url FROM busiest)
