-- Articles per news outlet and UTC day of creation, with their distinct lower-cased languages.
SELECT source, CAST(timezone('UTC', created) AS DATE) AS day, count(*)::BIGINT AS articles,
       coalesce(list_sort(list(DISTINCT lower(lang)) FILTER (WHERE lang IS NOT NULL)), []::VARCHAR[]) AS languages
FROM media_store WHERE kind = 'news' AND source IS NOT NULL AND created IS NOT NULL
GROUP BY 1, 2
