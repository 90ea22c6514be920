-- Each step takes one tuple off the front of what is left of a statement.
WITH RECURSIVE steps AS (
    SELECT line_id, 0 AS tuple_no, {id: '', name: '', segment: '', rest: ',' || line[35:]} AS taken
    FROM dump_lines
    WHERE starts_with(line, 'INSERT INTO `dim_customer` VALUES ')
    UNION ALL
    SELECT line_id, tuple_no + 1,
           regexp_extract(taken.rest, $$(?s)^,\((\d{1,18}),(NULL|'(?:[^'\\]|\\.)*'),(NULL|'(?:[^'\\]|\\.)*')\)(.*)$$,
                          ['id', 'name', 'segment', 'rest'])
    FROM steps
    WHERE taken.rest <> ''
),
tuples AS (
    SELECT line_id, tuple_no, CAST(taken.id AS BIGINT) AS customer_id,
           [
               -- include: decoded_literal.sql
               FOR literal IN [taken.name, taken.segment]
           ] AS texts
    FROM steps
    WHERE taken.id <> ''
)
SELECT customer_id, texts[1] AS customer_name, texts[2] AS segment, line_id,
       count(*) OVER (PARTITION BY customer_id) AS times_listed
FROM tuples
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_id DESC, tuple_no DESC) = 1
