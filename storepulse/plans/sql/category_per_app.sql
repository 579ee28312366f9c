-- Least non-empty trimmed category per trimmed app.
SELECT app, min(category) AS category
FROM (SELECT regexp_replace(app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app, regexp_replace(category, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category FROM store_apps)
WHERE category IS NOT NULL AND category <> ''
GROUP BY app
