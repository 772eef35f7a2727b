-- Per-table matches of a retention run that changes nothing.
WITH n AS (SELECT max(stored_at) AS now FROM media_store),
m AS (SELECT max(created) FILTER (WHERE kind = 'post') AS p, max(created) FILTER (WHERE kind = 'news') AS a,
             max(created) FILTER (WHERE kind = 'program') AS g FROM media_store),
c AS (SELECT coalesce(p, now) AS newest_post, coalesce(a, now) AS newest_news, coalesce(g, now) AS newest_program,
             least(now, coalesce(p, now), coalesce(a, now), coalesce(g, now)) - INTERVAL 10080 MINUTE AS cutoff
      FROM m, n),
cut AS (SELECT *, cutoff + INTERVAL 180 MINUTE AS segment_cutoff FROM c),
expired AS (SELECT url AS program_url FROM media_store, cut WHERE kind = 'program' AND created <= cut.cutoff),
seg AS (
  SELECT s.kind, coalesce(s.start_time <= cut.segment_cutoff, false) AS by_date,
         s.program_url IN (SELECT program_url FROM expired) AS expired_prog
  FROM segment_store s, cut),
parts AS (
  SELECT CASE kind WHEN 'subtitle' THEN 'subtitles' ELSE kind END AS table_name,
         count(*) FILTER (WHERE by_date) AS by_date, count(*) FILTER (WHERE NOT by_date AND expired_prog) AS by_program
  FROM seg GROUP BY 1
  UNION ALL
  SELECT 'annotations', count(*) FILTER (WHERE insertion_date <= cut.cutoff), 0 FROM mention_store, cut
  UNION ALL
  SELECT CASE kind WHEN 'program' THEN 'programs' WHEN 'post' THEN 'posts' ELSE kind END,
         count(*) FILTER (WHERE created <= cut.cutoff), 0 FROM media_store, cut GROUP BY kind),
names AS (SELECT * FROM (VALUES ('subtitles'), ('ocr'), ('asr'), ('annotations'), ('programs'), ('news'), ('posts')) t(table_name))
SELECT n.table_name, coalesce(p.by_date, 0)::BIGINT AS by_date, coalesce(p.by_program, 0)::BIGINT AS by_program,
       0::BIGINT AS removed
FROM names n LEFT JOIN parts p USING (table_name)
