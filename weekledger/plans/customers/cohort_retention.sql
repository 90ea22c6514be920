WITH facts AS (
    SELECT customer_id, revenue, date,
           CAST(date_trunc('month', min(date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort
    FROM fact_date_customer_campaign
    WHERE customer_id IS NOT NULL AND revenue > 0 AND date BETWEEN '2016-01-01' AND '2018-08-31'
),
cohorts AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
           sum(revenue) FILTER (date_trunc('month', date) = cohort) AS first_net
    FROM facts
    GROUP BY cohort
),
months AS (
    SELECT *, CAST(unnest(generate_series(0, date_diff('month', cohort, DATE '2018-08-01'))) AS INTEGER) AS months_since
    FROM cohorts
)
SELECT m.cohort, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22, 2)) AS net,
       active_customers / cohort_size AS customer_retention, net / first_net AS net_retention
FROM months m LEFT JOIN facts f ON f.cohort = m.cohort AND date_diff('month', f.cohort, date) = months_since
GROUP BY m.cohort, months_since, cohort_size, first_net
