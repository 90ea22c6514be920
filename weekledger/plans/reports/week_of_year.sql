WITH days AS (
    SELECT date, count(*) AS row_count FROM fact_date_customer_campaign WHERE date IS NOT NULL GROUP BY date
),
neighbours AS (SELECT *, date + CAST(unnest(range(-6, 7)) AS INTEGER) AS neighbour FROM days)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(strftime(date, '%U') AS INTEGER) AS raw_week,
       strftime(date, '%U_%Y') AS week, min(neighbour) AS week_start, max(neighbour) AS week_end, row_count
FROM neighbours
WHERE strftime(neighbour, '%U_%Y') = strftime(date, '%U_%Y')
GROUP BY date, row_count
