-- Flight-weighted mean delay per airport, direction and month, over the twelve months up to it and the twelve before.
WITH months AS (
  SELECT airport, direction, year, month, year * 12 + month AS m,
         sum(CAST(flights AS HUGEINT) * CAST(avg_delay * 100000000 AS HUGEINT)) AS delay, sum(CAST(flights AS HUGEINT)) AS n
  FROM flight_stats
  WHERE direction IN ('A', 'D') AND month BETWEEN 1 AND 12 AND flights IS NOT NULL AND avg_delay IS NOT NULL
  GROUP BY ALL),
spans AS (
  SELECT *, sum(delay) OVER y AS delay_y, sum(n) OVER y AS n_y, sum(delay) OVER p AS delay_p, sum(n) OVER p AS n_p
  FROM months
  WINDOW y AS (PARTITION BY airport, direction ORDER BY m RANGE BETWEEN 11 PRECEDING AND CURRENT ROW),
         p AS (PARTITION BY airport, direction ORDER BY m RANGE BETWEEN 23 PRECEDING AND 12 PRECEDING))
SELECT airport, direction, year, month,
       CASE WHEN n <> 0 THEN CAST(delay AS DOUBLE) / CAST(n * 100000000 AS DOUBLE) END AS month_delay,
       CASE WHEN n_y <> 0 THEN CAST(delay_y AS DOUBLE) / CAST(n_y * 100000000 AS DOUBLE) END AS year_delay,
       CASE WHEN n_p <> 0 THEN CAST(delay_p AS DOUBLE) / CAST(n_p * 100000000 AS DOUBLE) END AS previous_year_delay
FROM spans
