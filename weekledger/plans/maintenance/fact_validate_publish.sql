WITH judged AS (
    SELECT f.*,
           CASE WHEN date IS NULL THEN 'no_date'
                WHEN date < '2000-01-01' OR date > CAST(loaded_at AS DATE) THEN 'bad_date'
                WHEN c.customer_id IS NULL THEN 'unknown_customer'
                WHEN revenue IS NULL AND cost IS NULL AND datacost IS NULL THEN 'no_amounts'
                ELSE 'published'
           END AS status
    FROM fact_date_customer_campaign f LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
)
SELECT status,
       CASE WHEN status = 'published' THEN CAST(year(date) AS INTEGER) END AS year,
       CASE WHEN status = 'published' THEN CAST(strftime(date, '%U') AS INTEGER) END AS raw_week,
       count(*) AS row_count,
       -- include: ../amount_sums.sql
FROM judged
GROUP BY 1, 2, 3
