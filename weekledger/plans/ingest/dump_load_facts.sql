WITH statements AS (
    SELECT line_id, regexp_extract_all(line, '\(([^)]*)\)', 1) AS tuples
    FROM dump_lines
    WHERE starts_with(line, 'INSERT INTO `fact_date_customer_campaign` VALUES ')
),
tuples AS (
    SELECT line_id, generate_subscripts(tuples, 1) AS tuple_no, string_split(unnest(tuples), ',') AS f FROM statements
)
SELECT line_id, CAST(tuple_no AS INTEGER) AS tuple_no, TRY_CAST(f[1][2:11] AS DATE) AS date,
       TRY_CAST(f[2] AS BIGINT) AS customer_id, TRY_CAST(f[3] AS BIGINT) AS campaign_id,
       TRY_CAST(f[4] AS DECIMAL(12, 2)) AS revenue, TRY_CAST(f[5] AS DECIMAL(12, 2)) AS cost,
       TRY_CAST(f[6] AS DECIMAL(12, 2)) AS datacost
FROM tuples
WHERE len(f) = 6
  AND (f[1] = 'NULL' OR regexp_full_match(f[1], '''[1-9]\d{3}-\d\d-\d\d''') AND date IS NOT NULL)
  AND list_bool_and([regexp_full_match(id, 'NULL|\d{1,18}') FOR id IN f[2:3]])
  AND list_bool_and([regexp_full_match(amount, 'NULL|-?\d{1,10}(\.\d\d?)?') FOR amount IN f[4:6]])
