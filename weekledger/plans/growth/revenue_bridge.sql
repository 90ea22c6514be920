SELECT segment,
       CASE WHEN first_year = 2018 THEN 'new'
            WHEN last_year = 2017 THEN 'lost'
            WHEN new > old THEN 'grown'
            WHEN new < old THEN 'shrunk'
            ELSE 'flat'
       END AS movement,
       count(*) AS customers,
       CAST(sum(old) AS DECIMAL(22, 2)) AS net_2017,
       CAST(sum(new) AS DECIMAL(22, 2)) AS net_2018,
       CAST(sum(new - old) AS DECIMAL(22, 2)) AS net_change,
       100 * CAST(net_change AS DOUBLE) / nullif(sum(sum(old)) OVER (PARTITION BY segment), 0) AS contribution_pct
FROM (
    -- include: customer_years.sql
)
GROUP BY 1, 2
