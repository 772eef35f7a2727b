-- The newest dated row of each media kind, ties broken by the greatest url.
SELECT kind, url, created FROM (
  SELECT kind, url, created, row_number() OVER (PARTITION BY kind ORDER BY created DESC, url DESC) AS r
  FROM media_store WHERE created IS NOT NULL) WHERE r = 1
