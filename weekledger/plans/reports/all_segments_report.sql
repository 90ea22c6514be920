WITH reports AS (
    SELECT DISTINCT segment AS report_key, DATE '2018-09-23' AS cutoff FROM dim_customer WHERE segment IS NOT NULL
),
report_facts AS (
    SELECT segment AS report_key, date, revenue, cost, datacost
    FROM fact_date_customer_campaign JOIN dim_customer USING (customer_id)
),
-- include: report_figures.sql
SELECT report_key AS segment, * EXCLUDE (report_key) FROM report_rows
