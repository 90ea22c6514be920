WITH facts AS (
    SELECT *,
           CAST(loaded_at AS DATE) > least(date + CAST(6 - dayofweek(date) AS INTEGER), DATE '2018-09-23') + 1 AS late
    FROM (
        -- include: ../compared_facts.sql
    )
    WHERE segment IS NOT NULL AND year = 2018
)
SELECT segment, raw_week,
       CAST(sum(if(late, 0, row_net)) AS DECIMAL(22, 2)) AS published_net,
       CAST(sum(if(late, 0, row_gross)) AS DECIMAL(22, 2)) AS published_gross,
       CAST(sum(row_net) AS DECIMAL(22, 2)) AS current_net,
       CAST(sum(row_gross) AS DECIMAL(22, 2)) AS current_gross,
       count(*) FILTER (late) AS late_rows,
       count(DISTINCT customer_id) FILTER (late) AS late_customers,
       100 * CAST(current_net - published_net AS DOUBLE) / nullif(published_net, 0) AS net_change_pct
FROM facts
GROUP BY 1, 2
