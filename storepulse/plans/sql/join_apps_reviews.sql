-- Per-app review totals joined to one qualifying category per app.
WITH totals AS (
  SELECT app, count(*) AS valid_reviews, sum(polarity) AS polarity_sum
  FROM (SELECT regexp_replace(app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app, sentiment, TRY_CAST(regexp_replace(sentiment_polarity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(21,20)) AS polarity FROM app_reviews)
  WHERE polarity IS NOT NULL GROUP BY app),
cats AS (
  SELECT app, min(category) AS category
  FROM (SELECT regexp_replace(app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app, regexp_replace(category, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category FROM store_apps WHERE content_rating = 'Everyone')
  WHERE category IS NOT NULL AND category <> '' GROUP BY app)
SELECT t.app, c.category, t.valid_reviews, t.polarity_sum FROM totals t JOIN cats c USING (app)
