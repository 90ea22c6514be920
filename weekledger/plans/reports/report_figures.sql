-- The figures of any number of reports. Expects reports(report_key, cutoff) and
-- report_facts(report_key, date, revenue, cost, datacost). Sums are in whole cents, so that a
-- quotient lands on a half only if it is one.
week_sums AS (
    SELECT report_key, year(date) AS year, CAST(strftime(date, '%U') AS INTEGER) AS raw_week,
           min(date) AS first_date,
           CAST(least(7, max(last_day) - min(date) + 1) AS INTEGER) AS days,
           sum(CAST(revenue * 100 AS BIGINT)) AS net,
           net + sum(CAST(cost * 100 AS BIGINT)) + sum(CAST(datacost * 100 AS BIGINT)) AS gross
    FROM report_facts
    JOIN (SELECT report_key, unnest([cutoff, CAST(cutoff - INTERVAL 1 YEAR AS DATE)]) AS last_day FROM reports)
        USING (report_key)
    WHERE year(date) = year(last_day) AND date <= last_day
    GROUP BY 1, 2, 3
),
shown_weeks AS (
    SELECT report_key, year, raw_week FROM week_sums
    UNION
    SELECT report_key, unnest([year(cutoff), year(cutoff) - 1]), 0 FROM reports
),
figures AS (
    SELECT report_key, cutoff, CAST(year AS INTEGER) AS year, raw_week, first_date, days, net, gross,
           printf('%02d_%04d', raw_week, year) AS week,
           CAST(round(gross / 100) AS BIGINT) AS gross_revenue,
           CAST(round(gross / (100 * days)) AS BIGINT) AS daily_avg_gross_revenue,
           CAST(round(net / 100) AS BIGINT) AS net_revenue,
           CAST(round(net / (100 * days)) AS BIGINT) AS daily_avg_net_revenue,
           CAST(round(100 * net / nullif(gross, 0)) AS BIGINT) AS margin_percentage,
           CAST(round(100 * (gross - lag(gross) OVER w) / nullif(lag(gross) OVER w, 0)) AS BIGINT)
               AS gross_percentage_period_over_period_growth,
           CAST(round(100 * (net - lag(net) OVER w) / nullif(lag(net) OVER w, 0)) AS BIGINT)
               AS net_percentage_period_over_period_growth
    FROM shown_weeks
    JOIN reports USING (report_key)
    LEFT JOIN week_sums USING (report_key, year, raw_week)
    WINDOW w AS (PARTITION BY report_key, year ORDER BY raw_week)
),
report_rows AS (
    SELECT t.report_key, t.raw_week, t.week, t.gross_revenue, t.daily_avg_gross_revenue, t.net_revenue,
           t.daily_avg_net_revenue, t.margin_percentage, t.gross_percentage_period_over_period_growth,
           t.net_percentage_period_over_period_growth,
           CAST(round(100 * (t.gross - l.gross) / nullif(l.gross, 0)) AS BIGINT)
               AS gross_percentage_year_over_year_growth,
           CAST(round((t.net - l.net) / nullif(l.net, 0)) AS BIGINT) AS net_percentage_year_over_year_growth,
           l.week AS week_2017,
           l.gross_revenue AS gross_revenue_2017,
           l.daily_avg_gross_revenue AS daily_avg_gross_revenue_2017,
           l.net_revenue AS net_revenue_2017,
           l.daily_avg_net_revenue AS daily_avg_net_revenue_2017,
           l.margin_percentage AS margin_percentage_2017,
           l.gross_percentage_period_over_period_growth AS gross_percentage_period_over_period_growth_2017,
           l.net_percentage_period_over_period_growth AS net_percentage_period_over_period_growth_2017
    FROM figures t
    LEFT JOIN figures l ON l.report_key = t.report_key AND l.raw_week = t.raw_week AND l.year = t.year - 1
    WHERE t.year = year(t.cutoff)
)
