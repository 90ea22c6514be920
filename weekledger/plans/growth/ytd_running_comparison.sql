WITH facts AS (
    -- include: ../compared_facts.sql
),
days AS (
    SELECT segment, DATE '2018-01-01' + CAST(unnest(range(266)) AS INTEGER) AS day
    FROM (SELECT DISTINCT segment FROM facts WHERE segment IS NOT NULL)
)
SELECT d.segment, day AS date,
       CAST(sum(if(year = 2018, row_net, 0)) AS DECIMAL(22, 2)) AS net_ytd,
       CAST(sum(if(year = 2018, row_gross, 0)) AS DECIMAL(22, 2)) AS gross_ytd,
       count(DISTINCT customer_id) FILTER (year = 2018) AS customers_ytd,
       CAST(sum(if(year = 2017, row_net, 0)) AS DECIMAL(22, 2)) AS net_ytd_2017,
       CAST(sum(if(year = 2017, row_gross, 0)) AS DECIMAL(22, 2)) AS gross_ytd_2017,
       count(DISTINCT customer_id) FILTER (year = 2017) AS customers_ytd_2017,
       100 * CAST(net_ytd - net_ytd_2017 AS DOUBLE) / nullif(net_ytd_2017, 0) AS net_growth_pct
FROM days d LEFT JOIN facts f ON f.segment = d.segment AND make_date(2018, month(f.date), day(f.date)) <= d.day
GROUP BY 1, 2
