-- Annotations pointing at expired posts, articles and programme tracks, per group.
WITH n AS (SELECT max(stored_at) AS now FROM media_store),
m AS (SELECT max(created) FILTER (WHERE kind = 'post') AS p, max(created) FILTER (WHERE kind = 'news') AS a,
             max(created) FILTER (WHERE kind = 'program') AS g FROM media_store),
c AS (SELECT coalesce(p, now) AS newest_post, coalesce(a, now) AS newest_news, coalesce(g, now) AS newest_program,
             least(now, coalesce(p, now), coalesce(a, now), coalesce(g, now)) - INTERVAL 10080 MINUTE AS cutoff
      FROM m, n),
cut AS (SELECT *, cutoff + INTERVAL 180 MINUTE AS segment_cutoff FROM c),
expired AS (SELECT url, kind FROM media_store, cut WHERE created <= cut.cutoff),
keys AS (
  SELECT url AS resource_url, kind AS group_name FROM expired WHERE kind IN ('post', 'news')
  UNION ALL SELECT url || '/subtitles', 'subtitles' FROM expired WHERE kind = 'program'
  UNION ALL SELECT url || '/audio', 'audio' FROM expired WHERE kind = 'program'),
groups AS (SELECT * FROM (VALUES ('post'), ('news'), ('subtitles'), ('audio')) g(group_name)),
hits AS (SELECT k.group_name, count(*) AS matched FROM mention_store m JOIN keys k USING (resource_url) GROUP BY 1)
SELECT g.group_name, coalesce(h.matched, 0)::BIGINT AS matched FROM groups g LEFT JOIN hits h USING (group_name)
