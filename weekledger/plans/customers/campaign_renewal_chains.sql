-- Spreads every id along the links, in both directions, to all greater ids that it can reach.
WITH RECURSIVE links AS (
    SELECT unnest([c.campaign_id, p.campaign_id]) AS one, unnest([p.campaign_id, c.campaign_id]) AS other
    FROM dim_campaign c JOIN dim_campaign p ON p.campaign_id = c.renews_campaign_id
),
reached AS (
    SELECT campaign_id, campaign_id AS origin FROM dim_campaign
    UNION
    SELECT other, origin FROM reached JOIN links ON one = campaign_id WHERE origin < other
),
families AS (SELECT campaign_id, min(origin) AS family_id FROM reached GROUP BY 1),
facts AS (SELECT * FROM fact_date_customer_campaign WHERE date BETWEEN '2016-01-01' AND '2018-09-23')
SELECT family_id, count(DISTINCT campaign_id) AS campaigns, min(date) AS first_date, max(date) AS last_date,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22, 2)) AS net_revenue,
       CAST(net_revenue + coalesce(sum(cost), 0) + coalesce(sum(datacost), 0) AS DECIMAL(22, 2)) AS gross_revenue,
       100 * net_revenue / nullif(gross_revenue, 0) AS margin_pct
FROM families LEFT JOIN facts USING (campaign_id)
GROUP BY family_id
