SELECT c.change_id, count(f.loaded_at) AS matches, max(f.loaded_at) AS last_loaded_at,
       CAST(sum(f.revenue) AS DECIMAL(22, 2)) AS old_revenue, c.revenue AS new_revenue
FROM (SELECT DISTINCT * FROM fact_corrections) c
LEFT JOIN fact_date_customer_campaign f
    ON f.date = c.date AND f.customer_id = c.customer_id AND f.campaign_id = c.campaign_id
   AND f.loaded_at BETWEEN c.changed_at - INTERVAL 720 HOURS AND c.changed_at
GROUP BY c.change_id, c.revenue
