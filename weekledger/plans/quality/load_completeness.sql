WITH facts AS (
    SELECT segment, date, coalesce(revenue, 0) AS net, CAST(loaded_at AS DATE) - date AS lag,
           CAST(unnest(range(31)) AS INTEGER) AS lag_days
    FROM fact_date_customer_campaign JOIN dim_customer USING (customer_id)
    WHERE segment IS NOT NULL AND date BETWEEN '2017-01-01' AND '2018-09-23'
),
days AS (
    SELECT segment, lag_days, date, count(*) AS day_rows, sum(net) AS day_net,
           count(*) FILTER (lag <= lag_days) AS known_rows, sum(if(lag <= lag_days, net, 0)) AS known_net
    FROM facts
    GROUP BY 1, 2, 3
)
SELECT segment, lag_days, CAST(sum(known_rows) AS BIGINT) AS rows_known,
       CAST(sum(known_net) AS DECIMAL(22, 2)) AS net_known,
       rows_known / sum(day_rows) AS row_share,
       CAST(net_known AS DOUBLE) / nullif(sum(day_net), 0) AS net_share,
       count(*) FILTER (known_rows = day_rows) AS days_complete
FROM days
GROUP BY 1, 2
