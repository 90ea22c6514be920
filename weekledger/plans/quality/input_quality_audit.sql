WITH facts AS (
    SELECT f.*, c.customer_id AS listed_id, segment, start_date, end_date,
           count(*) OVER (PARTITION BY date, f.customer_id, f.campaign_id) AS copies
    FROM fact_date_customer_campaign f
    LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
    LEFT JOIN dim_campaign b ON b.campaign_id = f.campaign_id
),
failures AS (
    SELECT revenue, unnest([
        if(date IS NULL, 'null_date', NULL),
        if(customer_id IS NULL, 'null_customer', NULL),
        if(campaign_id IS NULL, 'null_campaign', NULL),
        if(customer_id IS NOT NULL AND listed_id IS NULL, 'unknown_customer', NULL),
        if(listed_id IS NOT NULL AND segment IS NULL, 'null_segment', NULL),
        if(segment <> 'Segment A' AND translate(segment, 'SEGMNTA ' || chr(160), 'segmnta') = 'segmenta',
           'near_segment', NULL),
        if(revenue IS NULL OR cost IS NULL OR datacost IS NULL, 'null_amount', NULL),
        if(revenue < 0, 'negative_revenue', NULL),
        if(copies > 1 AND date IS NOT NULL AND customer_id IS NOT NULL AND campaign_id IS NOT NULL,
           'repeated_key', NULL),
        if(date < start_date OR date > end_date, 'outside_booking', NULL)
    ]) AS failed
    FROM facts
),
checks AS (
    SELECT unnest(['null_date', 'null_customer', 'null_campaign', 'unknown_customer', 'null_segment', 'near_segment',
                   'null_amount', 'negative_revenue', 'repeated_key', 'outside_booking']) AS check_name
)
SELECT check_name, count(failed) AS failed_rows, CAST(coalesce(sum(revenue), 0) AS DECIMAL(22, 2)) AS revenue,
       (SELECT count(*) FROM fact_date_customer_campaign) AS total_rows
FROM checks LEFT JOIN failures ON failed = check_name
GROUP BY check_name
