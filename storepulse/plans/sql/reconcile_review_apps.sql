-- Reviewed names that no listing has, and the listing whose name differs only in case and white space.
WITH names AS (SELECT DISTINCT regexp_replace(app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app FROM store_apps),
folded AS (
  SELECT regexp_replace(lower(app), '[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS folded,
         min(app) AS catalogue_app
  FROM names GROUP BY ALL),
counts AS (
  SELECT regexp_replace(app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app, count(*) AS reviews,
         count(TRY_CAST(regexp_replace(sentiment_polarity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(21,20))) AS valid_reviews
  FROM app_reviews GROUP BY ALL)
SELECT app, reviews, valid_reviews, catalogue_app
FROM counts LEFT JOIN folded
  ON regexp_replace(lower(app), '[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') = folded
WHERE app NOT IN (SELECT app FROM names WHERE app IS NOT NULL)
