WITH winners AS (
    SELECT *
    FROM segment_changes
    WHERE effective_date <= '2018-09-23'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY effective_date DESC, recorded_at DESC, change_id DESC
    ) = 1
)
SELECT coalesce(c.customer_id, w.customer_id) AS customer_id, customer_name,
       CASE WHEN w.customer_id IS NULL THEN c.segment ELSE w.segment END AS segment,
       industry, market, parent_customer_id, c.segment AS old_segment,
       CASE WHEN c.customer_id IS NULL THEN 'inserted'
            WHEN w.customer_id IS NOT NULL AND w.segment IS DISTINCT FROM c.segment THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM dim_customer c FULL JOIN winners w ON w.customer_id = c.customer_id
