SELECT time_bucket(INTERVAL 6 HOURS, loaded_at) - to_hours(hours_back) AS window_start,
       count(*) AS row_count,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > 1) AS late_rows,
       count(*) FILTER (WHERE date IS NULL) AS undated_rows,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22, 2)) AS revenue
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM fact_date_customer_campaign)
GROUP BY 1
