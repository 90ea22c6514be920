SELECT date, customer_id, campaign_id, revenue, cost, datacost, loaded_at, count(*) OVER same_key AS versions,
       CAST(coalesce(sum(revenue) OVER same_key, 0) - coalesce(revenue, 0) AS DECIMAL(22, 2)) AS dropped_revenue
FROM fact_date_customer_campaign
WHERE date IS NOT NULL AND customer_id IS NOT NULL AND campaign_id IS NOT NULL
WINDOW same_key AS (PARTITION BY date, customer_id, campaign_id)
QUALIFY row_number() OVER (
    same_key ORDER BY loaded_at DESC, revenue DESC NULLS LAST, cost DESC NULLS LAST, datacost DESC NULLS LAST
) = 1
