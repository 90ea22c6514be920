WITH facts AS (
    SELECT segment, industry, market, channel, if(year = 2017, row_net, 0) AS old, if(year = 2018, row_net, 0) AS new
    FROM (
        -- include: ../compared_facts.sql
    )
    LEFT JOIN dim_campaign USING (campaign_id)
),
slices AS (
    SELECT segment, industry, market, channel, 4 - bit_count(grouping(segment, industry, market, channel)) AS fixed,
           CAST(sum(old) AS DECIMAL(22, 2)) AS net_2017, CAST(sum(new) AS DECIMAL(22, 2)) AS net_2018,
           (SELECT sum(old) FROM facts) AS all_old, (SELECT sum(new) FROM facts) AS all_new
    FROM facts
    GROUP BY CUBE (segment, industry, market, channel)
),
measured AS (
    SELECT *, (net_2017 * all_new - net_2018 * all_old) / nullif(all_old, 0) AS shortfall
    FROM slices
    WHERE fixed BETWEEN 1 AND 3 AND fixed = list_count([segment, industry, market, channel])
)
SELECT CAST(row_number() OVER (
           ORDER BY shortfall DESC, fixed, segment NULLS FIRST, industry NULLS FIRST, market NULLS FIRST,
                    channel NULLS FIRST
       ) AS INTEGER) AS position,
       segment, industry, market, channel, net_2017, net_2018, shortfall
FROM measured
WHERE shortfall > 0
QUALIFY position <= 25
