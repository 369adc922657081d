-- The months that the 120-day window touches, and how many of their days it holds.
SELECT
    date_trunc('month', DATE '2023-11-16' + n::INT)::DATE AS month_start,
    count(*)::INT AS day_count
FROM range(120) AS days(n)
GROUP BY month_start
