-- Top 25 news items created in February 2024, newest first.
SELECT row_number() OVER (ORDER BY created DESC, url ASC)::INTEGER AS rank, url, created, title
FROM media_store
WHERE kind = 'news' AND created BETWEEN TIMESTAMPTZ '2024-02-01 00:00:00+00' AND TIMESTAMPTZ '2024-02-29 23:59:59.999999+00'
ORDER BY created DESC, url ASC LIMIT 25
