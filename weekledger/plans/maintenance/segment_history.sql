WITH winners AS (
    SELECT *
    FROM segment_changes
    WHERE effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date ORDER BY recorded_at DESC, change_id DESC) = 1
),
openings AS (
    SELECT *
    FROM winners
    WINDOW by_date AS (PARTITION BY customer_id ORDER BY effective_date)
    QUALIFY row_number() OVER by_date = 1 OR segment IS DISTINCT FROM lag(segment) OVER by_date
)
SELECT customer_id, CAST(row_number() OVER by_date AS INTEGER) AS version, segment, effective_date AS valid_from,
       lead(effective_date) OVER by_date AS valid_to, change_id
FROM openings
WINDOW by_date AS (PARTITION BY customer_id ORDER BY effective_date)
