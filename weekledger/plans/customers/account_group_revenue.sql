-- Lists every pair of a customer and one of its ancestors, which only small tables allow.
WITH RECURSIVE links AS (
    SELECT c.customer_id AS id, p.customer_id AS parent
    FROM dim_customer c JOIN dim_customer p ON p.customer_id = c.parent_customer_id
),
reached AS (
    SELECT id, parent AS ancestor FROM links
    UNION
    SELECT r.id, l.parent FROM reached r JOIN links l ON l.id = r.ancestor
),
kept_links AS (SELECT * FROM links WHERE id NOT IN (SELECT id FROM reached GROUP BY id HAVING min(ancestor) = id)),
paths AS (
    SELECT customer_id AS id, customer_id AS ancestor, 0 AS distance FROM dim_customer
    UNION ALL
    SELECT p.id, l.parent, distance + 1 FROM paths p JOIN kept_links l ON l.id = p.ancestor
),
own AS (
    SELECT customer_id AS id, sum(row_net) FILTER (year = 2017) AS old, sum(row_net) FILTER (year = 2018) AS new
    FROM (
        -- include: ../compared_facts.sql
    )
    GROUP BY 1
)
SELECT *
FROM (SELECT id AS customer_id, arg_max(ancestor, distance) AS root_id, max(distance) AS depth FROM paths GROUP BY 1)
JOIN (
    SELECT ancestor AS customer_id, count(*) AS members,
           CAST(coalesce(sum(old), 0) AS DECIMAL(22, 2)) AS net_2017,
           CAST(coalesce(sum(new), 0) AS DECIMAL(22, 2)) AS net_2018
    FROM paths LEFT JOIN own USING (id)
    GROUP BY 1
) USING (customer_id)
