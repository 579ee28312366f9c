-- Free and paid counts and rounded mean paid price per category.
WITH typed AS (
  SELECT *, coalesce(type = 'Paid', false) AS is_paid,
         CASE WHEN coalesce(type = 'Paid', false) THEN TRY_CAST(regexp_replace(replace(price, '$', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(12,2)) END AS price_amount
  FROM (SELECT regexp_replace(app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app, regexp_replace(category, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category, rating, reviews, size, installs, regexp_replace(type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS type, price, content_rating, genres, last_updated, current_ver, android_ver FROM store_apps)),
agg AS (
  SELECT category, count(*) FILTER (WHERE NOT is_paid) AS free_apps, count(*) FILTER (WHERE is_paid) AS paid_apps,
         count(price_amount) AS priced_apps, sum(price_amount) AS price_sum
  FROM typed  GROUP BY category)
SELECT category, free_apps, paid_apps, CASE WHEN priced_apps > 0 THEN CAST(CASE WHEN CAST(replace(CAST(price_sum AS VARCHAR), '.', '') AS HUGEINT) < 0 THEN -((200 * abs(CAST(replace(CAST(price_sum AS VARCHAR), '.', '') AS HUGEINT)) + 100 * priced_apps) // (2 * 100 * priced_apps)) ELSE ((200 * abs(CAST(replace(CAST(price_sum AS VARCHAR), '.', '') AS HUGEINT)) + 100 * priced_apps) // (2 * 100 * priced_apps)) END AS DOUBLE) / 100 END AS avg_paid_price FROM agg
