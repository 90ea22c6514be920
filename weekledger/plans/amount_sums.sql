CAST(sum(revenue) AS DECIMAL(22, 2)) AS revenue,
CAST(sum(cost) AS DECIMAL(22, 2)) AS cost,
CAST(sum(datacost) AS DECIMAL(22, 2)) AS datacost
