WITH winners AS (
    SELECT *
    FROM fact_corrections
    WHERE change_type IN ('upsert', 'delete') AND date IS NOT NULL AND customer_id IS NOT NULL
      AND campaign_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, customer_id, campaign_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT date, customer_id, campaign_id, revenue, cost, datacost, loaded_at, CAST(NULL AS BIGINT) AS change_id
FROM fact_date_customer_campaign ANTI JOIN winners USING (date, customer_id, campaign_id)
UNION ALL
SELECT date, customer_id, campaign_id, revenue, cost, datacost, changed_at, change_id
FROM winners
WHERE change_type = 'upsert'
