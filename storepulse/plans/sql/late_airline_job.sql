-- Written lines of the late airline job.
SELECT key || chr(9) || value AS line FROM (
SELECT airline || ',' || CAST(year AS VARCHAR) AS key, coalesce(CAST(late_pct AS VARCHAR), '') AS value FROM (
SELECT airline, year, CAST(100 * sum(CAST(late_flights AS HUGEINT)) AS DOUBLE) / CAST(sum(CAST(flights AS HUGEINT)) AS DOUBLE) AS late_pct
FROM flight_stats WHERE flights IS NOT NULL AND late_flights IS NOT NULL
GROUP BY airline, year
HAVING sum(flights) > 0 AND 100 * sum(CAST(late_flights AS HUGEINT)) >= 50 * sum(CAST(flights AS HUGEINT))
)
)
