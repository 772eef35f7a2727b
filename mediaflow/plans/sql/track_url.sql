-- Track URLs of every stored programme and its stored segment count.
SELECT p.url, p.url || '/subtitles' AS subtitles_url, p.url || '/audio' AS audio_url, p.url || '/video' AS video_url,
       (SELECT count(*) FROM segment_store s WHERE s.program_url = p.url)::BIGINT AS segments
FROM (SELECT DISTINCT url FROM media_store WHERE kind = 'program') p
