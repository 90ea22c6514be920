WITH customers AS (
    SELECT *, old_gross > 0 AND new_gross > 0 AS kept
    FROM (
        -- include: customer_years.sql
    )
)
SELECT segment, count(*) FILTER (kept) AS kept_customers,
       100 * sum(old) / nullif(sum(old_gross), 0) AS margin_2017,
       100 * sum(old) FILTER (kept) / sum(old_gross) FILTER (kept) AS kept_margin_2017,
       sum(100 * old / nullif(old_gross, 0) * new_gross) FILTER (kept) / sum(new_gross) FILTER (kept) AS mix_margin,
       100 * sum(new) FILTER (kept) / sum(new_gross) FILTER (kept) AS kept_margin_2018,
       100 * sum(new) / nullif(sum(new_gross), 0) AS margin_2018
FROM customers
GROUP BY segment
