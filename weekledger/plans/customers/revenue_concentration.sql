WITH nets AS (
    SELECT customer_id, segment, CAST(sum(revenue) AS DECIMAL(22, 2)) AS net
    FROM fact_date_customer_campaign JOIN dim_customer USING (customer_id)
    WHERE date BETWEEN '2018-01-01' AND '2018-09-23'
    GROUP BY 1, 2
    HAVING net > 0
)
SELECT customer_id, segment, net, row_number() OVER by_size AS position,
       row_number() OVER (PARTITION BY segment ORDER BY net DESC, customer_id) AS segment_position,
       sum(net) OVER by_size / sum(net) OVER () AS running_share,
       CASE WHEN sum(net) OVER by_size - net < 0.8 * sum(net) OVER () THEN 'top'
            WHEN sum(net) OVER by_size - net < 0.95 * sum(net) OVER () THEN 'middle'
            ELSE 'tail'
       END AS tier
FROM nets
WINDOW by_size AS (ORDER BY net DESC, customer_id)
