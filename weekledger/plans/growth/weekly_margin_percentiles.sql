WITH campaigns AS (
    SELECT segment, year, raw_week, sum(row_gross) AS gross, 100 * sum(row_net) / nullif(gross, 0) AS margin
    FROM (
        -- include: ../compared_facts.sql
    )
    WHERE segment IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY segment, year, raw_week, campaign_id
    HAVING gross > 0
),
weighted AS (
    SELECT *, 2 * sum(gross) OVER (same_week ORDER BY margin) >= sum(gross) OVER same_week AS holds_half
    FROM campaigns
    WINDOW same_week AS (PARTITION BY segment, year, raw_week)
)
SELECT segment, year, raw_week, count(*) AS campaigns, quantile_cont(margin, 0.1) AS margin_p10,
       quantile_cont(margin, 0.5) AS margin_p50, quantile_cont(margin, 0.9) AS margin_p90,
       min(margin) FILTER (holds_half) AS weighted_median
FROM weighted
GROUP BY 1, 2, 3
