-- The 20 words of each category whose share of negative reviews most exceeds their share of positive ones.
WITH categories AS (
  SELECT app, min(category) AS category
  FROM (SELECT regexp_replace(app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app, regexp_replace(category, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category FROM store_apps)
  WHERE category <> '' GROUP BY app),
voiced AS (
  SELECT category, sentiment = 'Negative' AS negative,
         list_distinct(regexp_extract_all(lower(translated_review), '[\p{L}\p{M}]+(?:[''’][\p{L}\p{M}]+)*')) AS words
  FROM app_reviews r JOIN categories c ON regexp_replace(r.app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = c.app
  WHERE sentiment IN ('Negative', 'Positive') AND translated_review <> 'nan'),
totals AS (
  SELECT category, count(*) FILTER (negative) AS all_n, count(*) FILTER (NOT negative) AS all_p FROM voiced GROUP BY category),
counts AS (
  SELECT category, word, count(*) FILTER (negative) AS n, count(*) FILTER (NOT negative) AS p
  FROM (SELECT category, negative, unnest(words) AS word FROM voiced) GROUP BY category, word),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY (n + 1) / (p + 1) DESC, n DESC, word) AS INTEGER) AS rank
  FROM counts WHERE n > 0)
SELECT category, rank, word, n AS negative_reviews, p AS positive_reviews,
       ((n + 1) / (all_n + 2)) / ((p + 1) / (all_p + 2)) AS score
FROM ranked JOIN totals USING (category) WHERE rank <= 20
