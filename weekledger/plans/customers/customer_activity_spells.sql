WITH facts AS (
    SELECT * FROM fact_date_customer_campaign
    WHERE customer_id IS NOT NULL AND date BETWEEN '2016-01-01' AND '2018-09-23'
),
days AS (
    SELECT customer_id, date, date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS gap
    FROM facts
    GROUP BY 1, 2
),
numbered AS (
    SELECT *, CAST(1 + count(*) FILTER (gap > 28) OVER (PARTITION BY customer_id ORDER BY date) AS INTEGER) AS spell_no
    FROM days
),
spells AS (
    SELECT customer_id, spell_no, min(date) AS first_date, max(date) AS last_date,
           CAST(count(DISTINCT date) AS INTEGER) AS active_days, count(DISTINCT campaign_id) AS campaigns,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(22, 2)) AS net
    FROM facts JOIN numbered USING (customer_id, date)
    GROUP BY 1, 2
)
SELECT *, CAST(first_date - lag(last_date) OVER in_order AS INTEGER) AS days_away,
       CASE WHEN lead(spell_no) OVER in_order IS NOT NULL THEN 'returned'
            WHEN DATE '2018-09-23' - last_date > 28 THEN 'lapsed'
            ELSE 'running'
       END AS status
FROM spells
WINDOW in_order AS (PARTITION BY customer_id ORDER BY spell_no)
