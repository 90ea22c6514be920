WITH report_facts AS (
    SELECT customer_id AS report_key, date, revenue, cost, datacost
    FROM (
        -- include: ../compared_facts.sql
    )
),
reports AS (SELECT DISTINCT report_key, DATE '2018-09-23' AS cutoff FROM report_facts),
-- include: report_figures.sql
SELECT c.customer_id, c.segment, r.* EXCLUDE (report_key)
FROM report_rows r JOIN dim_customer c ON c.customer_id = r.report_key
