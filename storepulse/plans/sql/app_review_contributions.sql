-- Additive rows: one per qualifying listing, one per valid review.
SELECT app, category, CAST(0 AS BIGINT) AS valid_reviews, CAST(0 AS DECIMAL(38,20)) AS polarity_sum
FROM (SELECT regexp_replace(app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app, regexp_replace(category, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category FROM store_apps WHERE content_rating = 'Everyone')
WHERE category IS NOT NULL AND category <> ''
UNION ALL
SELECT regexp_replace(app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app, CAST(NULL AS VARCHAR) AS category, CAST(1 AS BIGINT) AS valid_reviews,
       CAST(TRY_CAST(regexp_replace(sentiment_polarity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(21,20)) AS DECIMAL(38,20)) AS polarity_sum
FROM app_reviews WHERE TRY_CAST(regexp_replace(sentiment_polarity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(21,20)) IS NOT NULL
