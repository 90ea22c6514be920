WITH bookings AS (
    SELECT campaign_id, greatest(start_date, DATE '2016-01-01') AS first_due,
           least(coalesce(end_date, DATE '2018-09-23'), DATE '2018-09-23') AS last_due
    FROM dim_campaign
    WHERE start_date IS NOT NULL
),
due AS (SELECT *, first_due + CAST(unnest(range(last_due - first_due + 1)) AS INTEGER) AS date FROM bookings),
missing AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY date) AS INTEGER) AS run
    FROM due ANTI JOIN fact_date_customer_campaign USING (campaign_id, date)
)
SELECT campaign_id, min(date) AS gap_start, max(date) AS gap_end, CAST(count(*) AS INTEGER) AS days,
       CASE WHEN count(*) = last_due - first_due + 1 THEN 'never_reported'
            WHEN gap_start = first_due THEN 'late_start'
            WHEN gap_end = last_due THEN 'stopped'
            ELSE 'hole'
       END AS kind
FROM missing
GROUP BY campaign_id, first_due, last_due, run
