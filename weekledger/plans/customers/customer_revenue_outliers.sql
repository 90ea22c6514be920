WITH days AS (
    SELECT customer_id, date, CAST(sum(revenue) AS DECIMAL(22, 2)) AS net,
           CAST(CAST(100 * net AS BIGINT) AS DOUBLE) AS cents
    FROM fact_date_customer_campaign
    WHERE customer_id IS NOT NULL AND revenue IS NOT NULL AND date BETWEEN '2016-01-01' AND '2018-09-23'
    GROUP BY 1, 2
),
histories AS (
    SELECT d.*, h.cents AS earlier, median(h.cents) OVER (PARTITION BY d.customer_id, d.date) AS middle
    FROM days d JOIN days h ON h.customer_id = d.customer_id AND h.date BETWEEN d.date - 28 AND d.date - 1
),
measured AS (
    SELECT customer_id, date, net, cents, middle, count(*) AS n, median(abs(earlier - middle)) AS deviation
    FROM histories
    GROUP BY 1, 2, 3, 4, 5
)
SELECT customer_id, date, net, CAST(n AS INTEGER) AS history_days, middle / 100 AS median_net,
       deviation / 100 AS spread, (cents - middle) / deviation AS score
FROM measured
WHERE n >= 14 AND deviation > 0 AND abs(cents - middle) > 6 * deviation
