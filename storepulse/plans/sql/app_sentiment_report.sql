-- Everyone apps with >= 50 valid reviews and exact mean polarity >= 0.3.
WITH totals AS (
  SELECT app, count(*) AS valid_reviews, sum(polarity) AS polarity_sum
  FROM (SELECT regexp_replace(app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app, sentiment, TRY_CAST(regexp_replace(sentiment_polarity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(21,20)) AS polarity FROM app_reviews)
  WHERE polarity IS NOT NULL GROUP BY app),
cats AS (
  SELECT app, min(category) AS category
  FROM (SELECT regexp_replace(app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app, regexp_replace(category, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category FROM store_apps WHERE content_rating = 'Everyone')
  WHERE category IS NOT NULL AND category <> '' GROUP BY app)
SELECT t.app, c.category, t.valid_reviews, CASE WHEN valid_reviews > 0 THEN CAST(CASE WHEN CAST(replace(CAST(polarity_sum AS VARCHAR), '.', '') AS HUGEINT) < 0 THEN -((200 * abs(CAST(replace(CAST(polarity_sum AS VARCHAR), '.', '') AS HUGEINT)) + CAST('100000000000000000000' AS HUGEINT) * valid_reviews) // (2 * CAST('100000000000000000000' AS HUGEINT) * valid_reviews)) ELSE ((200 * abs(CAST(replace(CAST(polarity_sum AS VARCHAR), '.', '') AS HUGEINT)) + CAST('100000000000000000000' AS HUGEINT) * valid_reviews) // (2 * CAST('100000000000000000000' AS HUGEINT) * valid_reviews)) END AS DOUBLE) / 100 END AS avg_polarity
FROM totals t JOIN cats c USING (app) WHERE valid_reviews >= 50 AND 10 * CAST(replace(CAST(polarity_sum AS VARCHAR), '.', '') AS HUGEINT) >= 3 * CAST('100000000000000000000' AS HUGEINT) * valid_reviews
