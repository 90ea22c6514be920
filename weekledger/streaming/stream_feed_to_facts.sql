WITH messages AS MATERIALIZED (
    SELECT DISTINCT message_id, payload FROM fact_feed WHERE json_valid(payload)
),
members AS (
    SELECT payload ->> '$.date' AS date_text,
           try_cast(date_text AS DATE) AS date,
           try_cast(payload ->> '$.customer_id' AS BIGINT) AS customer_id,
           try_cast(payload ->> '$.campaign_id' AS BIGINT) AS campaign_id,
           json_type(payload, ['$.customer_id', '$.campaign_id']) AS id_types,
           json_extract_string(payload, ['$.revenue', '$.cost', '$.datacost']) AS amounts,
           json_type(payload, ['$.revenue', '$.cost', '$.datacost']) AS amount_types
    FROM messages
)
SELECT date, customer_id, campaign_id, count(*) AS messages,
       CAST(sum(try_cast(amounts[1] AS DECIMAL(12, 2))) AS DECIMAL(22, 2)) AS revenue,
       CAST(sum(try_cast(amounts[2] AS DECIMAL(12, 2))) AS DECIMAL(22, 2)) AS cost,
       CAST(sum(try_cast(amounts[3] AS DECIMAL(12, 2))) AS DECIMAL(22, 2)) AS datacost
FROM members
WHERE regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001-01-01'
  AND customer_id IS NOT NULL AND campaign_id IS NOT NULL
  AND list_has_all(['BIGINT', 'UBIGINT'], id_types)
  AND list_has_all(['VARCHAR', 'NULL'], amount_types)
  AND len([text FOR text IN amounts IF NOT regexp_full_match(text, '-?[0-9]{1,10}(\.[0-9]{1,2})?')]) = 0
GROUP BY 1, 2, 3
