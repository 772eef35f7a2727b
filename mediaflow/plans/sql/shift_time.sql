-- Media dates shifted by -180 minutes and by 7 days of 24 hours, and the earlier of created and stored_at.
SELECT url, created + INTERVAL (-180) MINUTE AS plus_minutes, created + INTERVAL 168 HOUR AS plus_days,
       least(created, stored_at) AS earlier
FROM media_store
