-- Per airport and direction: the least delays that 50, 90 and 99 % of its flights don't exceed.
WITH delays AS (
  SELECT airport, direction, avg_delay, sum(flights) AS n FROM flight_stats
  WHERE direction IN ('A', 'D') AND flights > 0 AND avg_delay IS NOT NULL
  GROUP BY ALL),
reached AS (
  SELECT *, sum(n) OVER (PARTITION BY airport, direction ORDER BY avg_delay) AS upto,
         sum(n) OVER (PARTITION BY airport, direction) AS total
  FROM delays)
SELECT airport, direction, CAST(max(total) AS BIGINT) AS flights,
       min(avg_delay) FILTER (upto * 100 >= total * 50) AS p50_delay,
       min(avg_delay) FILTER (upto * 100 >= total * 90) AS p90_delay,
       min(avg_delay) FILTER (upto * 100 >= total * 99) AS p99_delay
FROM reached
GROUP BY airport, direction
