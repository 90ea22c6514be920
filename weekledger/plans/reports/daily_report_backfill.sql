WITH reports AS (
    SELECT CAST(day AS DATE) AS report_key, CAST(day AS DATE) AS cutoff
    FROM generate_series(DATE '2018-01-01', DATE '2018-09-23', INTERVAL 1 DAY) AS days (day)
),
report_facts AS (
    SELECT report_key, date, revenue, cost, datacost
    FROM fact_date_customer_campaign
    JOIN dim_customer USING (customer_id)
    JOIN reports ON CAST(loaded_at AS DATE) <= cutoff + 1
    WHERE segment = 'Segment A'
),
-- include: report_figures.sql
SELECT report_key AS cutoff, * EXCLUDE (report_key) FROM report_rows
