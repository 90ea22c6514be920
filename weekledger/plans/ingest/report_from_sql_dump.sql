WITH customer_tuples AS (
    SELECT regexp_extract(unnest(regexp_extract_all(line, $$(?s)\((?:[^')]|'(?:[^'\\]|\\.)*')*\)|\(.*$$)),
                          $$(?s)^\((-?\d+),(?:NULL|'(?:[^'\\]|\\.)*'),(NULL|'(?:[^'\\]|\\.)*')\)\z$$,
                          ['id', 'segment']) AS fields
    FROM dump_lines
    WHERE starts_with(line, 'INSERT INTO `dim_customer` VALUES ')
),
customers AS (
    SELECT TRY_CAST(fields.id AS BIGINT) AS customer_id,
           -- include: decoded_literal.sql
           AS segment
    FROM (SELECT fields, fields.segment AS literal FROM customer_tuples)
),
fact_tuples AS (
    SELECT string_split(unnest(regexp_extract_all(line, '\(([^)]*)\)', 1)), ',') AS f
    FROM dump_lines
    WHERE starts_with(line, 'INSERT INTO `fact_date_customer_campaign` VALUES ')
),
facts AS (
    SELECT TRY_CAST(f[1][2:11] AS DATE) AS date, TRY_CAST(f[2] AS BIGINT) AS customer_id,
           [CAST(100 * TRY_CAST(amount AS DECIMAL(12, 2)) AS BIGINT) FOR amount IN f[4:6]] AS cents
    FROM fact_tuples
    WHERE len(f) = 6
      AND regexp_full_match(f[1], '''\d{4}-\d\d-\d\d''')
      AND list_bool_and([
          id = 'NULL' OR regexp_full_match(id, '-?\d{1,19}') AND TRY_CAST(id AS BIGINT) IS NOT NULL FOR id IN f[2:3]
      ])
      AND list_bool_and([regexp_full_match(amount, 'NULL|-?\d{1,10}(\.\d\d?)?') FOR amount IN f[4:6]])
),
weeks AS (
    SELECT CAST(year(date) AS INTEGER) AS year, CAST(strftime(date, '%U') AS INTEGER) AS raw_week,
           sum(cents[1]) AS net, net + sum(cents[2]) + sum(cents[3]) AS gross
    FROM facts JOIN customers USING (customer_id)
    WHERE segment = 'Segment A'
      AND (date BETWEEN '2017-01-01' AND '2017-09-23' OR date BETWEEN '2018-01-01' AND '2018-09-23')
    GROUP BY 1, 2
)
SELECT year, raw_week, CAST(round(gross / 100) AS BIGINT) AS gross_revenue,
       CAST(round(net / 100) AS BIGINT) AS net_revenue,
       CAST(round(100 * net / nullif(gross, 0)) AS BIGINT) AS margin_percentage
FROM weeks
