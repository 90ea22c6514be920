WITH active AS (
    SELECT customer_id, (week_start - DATE '2017-01-01') // 7 AS week, CAST(100 * net AS HUGEINT) AS cents
    FROM (
        -- include: ../customer_weeks.sql
    )
    WHERE week_start >= '2017-01-01'
    QUALIFY count(*) OVER (PARTITION BY customer_id) >= 8
),
-- The squared deviation within the two stretches is numerator / denominator, in whole numbers.
splits AS (
    SELECT customer_id, k, sum(if(week < k, cents, 0)) AS earlier, sum(if(week < k, 0, cents)) AS later,
           sum(cents * cents) AS squares, k * (90 - k) AS denominator,
           squares * denominator - earlier * earlier * (90 - k) - later * later * k AS numerator
    FROM (SELECT *, CAST(unnest(generate_series(4, 86)) AS INTEGER) AS k FROM active)
    GROUP BY 1, 2
)
SELECT customer_id, DATE '2017-01-01' + 7 * k AS break_date, earlier / (100 * k) AS mean_before,
       later / (100 * (90 - k)) AS mean_after,
       1 - 90 * (numerator / denominator) / nullif(90 * squares - (earlier + later) * (earlier + later), 0) AS explained
FROM splits
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY numerator // denominator, numerator % denominator / denominator, k
) = 1
