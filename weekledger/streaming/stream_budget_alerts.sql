WITH running AS (
    SELECT campaign_id, loaded_at, budget,
           sum(coalesce(revenue, 0) + coalesce(cost, 0) + coalesce(datacost, 0))
               OVER (PARTITION BY campaign_id ORDER BY loaded_at) AS spend
    FROM fact_date_customer_campaign JOIN dim_campaign USING (campaign_id)
    WHERE budget > 0
)
SELECT campaign_id, threshold_pct, min(loaded_at) AS reached_at,
       CAST(arg_min(spend, loaded_at) AS DECIMAL(22, 2)) AS spend, budget
FROM (SELECT *, unnest([80, 100]) AS threshold_pct FROM running)
WHERE 100 * spend >= threshold_pct * budget
GROUP BY campaign_id, threshold_pct, budget
