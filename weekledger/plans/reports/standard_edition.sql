-- The figures of the standard edition: Segment A, run on 24 September 2018.
reports AS (SELECT 'Segment A' AS report_key, DATE '2018-09-23' AS cutoff),
report_facts AS (
    SELECT segment AS report_key, date, revenue, cost, datacost
    FROM fact_date_customer_campaign JOIN dim_customer USING (customer_id)
),
-- include: report_figures.sql
