-- Speech and on-screen segments of expired programmes.
WITH n AS (SELECT max(stored_at) AS now FROM media_store),
m AS (SELECT max(created) FILTER (WHERE kind = 'post') AS p, max(created) FILTER (WHERE kind = 'news') AS a,
             max(created) FILTER (WHERE kind = 'program') AS g FROM media_store),
c AS (SELECT coalesce(p, now) AS newest_post, coalesce(a, now) AS newest_news, coalesce(g, now) AS newest_program,
             least(now, coalesce(p, now), coalesce(a, now), coalesce(g, now)) - INTERVAL 10080 MINUTE AS cutoff
      FROM m, n),
cut AS (SELECT *, cutoff + INTERVAL 180 MINUTE AS segment_cutoff FROM c)
SELECT s.url, s.kind, s.program_url FROM segment_store s
WHERE s.kind IN ('asr', 'ocr') AND s.program_url IN (
  SELECT url FROM media_store, cut WHERE kind = 'program' AND created <= cut.cutoff)
