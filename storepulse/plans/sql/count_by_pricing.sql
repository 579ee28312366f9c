-- Free and paid listing counts per category.
WITH typed AS (
  SELECT *, coalesce(type = 'Paid', false) AS is_paid,
         CASE WHEN coalesce(type = 'Paid', false) THEN TRY_CAST(regexp_replace(replace(price, '$', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(12,2)) END AS price_amount
  FROM (SELECT regexp_replace(app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app, regexp_replace(category, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category, rating, reviews, size, installs, regexp_replace(type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS type, price, content_rating, genres, last_updated, current_ver, android_ver FROM store_apps))
SELECT category, count(*) FILTER (WHERE NOT is_paid) AS free_apps, count(*) FILTER (WHERE is_paid) AS paid_apps
FROM typed GROUP BY category
