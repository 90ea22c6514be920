WITH fed AS (
    SELECT date, customer_id, campaign_id, coalesce(revenue, 0) AS fed
    FROM (
        -- include: ../../streaming/stream_feed_to_facts.sql
    )
),
loaded AS (
    SELECT date, customer_id, campaign_id, coalesce(sum(revenue), 0) AS loaded
    FROM fact_date_customer_campaign
    WHERE date IN (SELECT date FROM fed)
    GROUP BY 1, 2, 3
)
SELECT date,
       count(*) FILTER (WHERE f.fed IS NOT NULL AND l.loaded IS NOT NULL) AS keys_in_both,
       count(*) FILTER (WHERE l.loaded IS NULL) AS keys_only_in_feed,
       count(*) FILTER (WHERE f.fed IS NULL) AS keys_only_in_facts,
       CAST(coalesce(sum(f.fed), 0) AS DECIMAL(22, 2)) AS feed_net,
       CAST(coalesce(sum(l.loaded), 0) AS DECIMAL(22, 2)) AS fact_net,
       CAST(sum(abs(coalesce(f.fed, 0) - coalesce(l.loaded, 0))) AS DECIMAL(22, 2)) AS absolute_gap,
       100 * CAST(feed_net - fact_net AS DOUBLE) / nullif(fact_net, 0) AS net_gap_pct
FROM fed f FULL JOIN loaded l USING (date, customer_id, campaign_id)
GROUP BY 1
