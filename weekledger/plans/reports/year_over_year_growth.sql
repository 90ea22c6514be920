WITH
-- include: standard_edition.sql
SELECT raw_week, t.week, l.week AS week_2017,
       CAST(round(100 * (t.gross - l.gross) / nullif(l.gross, 0)) AS BIGINT) AS gross_percentage_year_over_year_growth,
       CAST(round((t.net - l.net) / nullif(l.net, 0)) AS BIGINT) AS net_percentage_year_over_year_growth,
       CAST(round(100 * (t.net - l.net) / nullif(l.net, 0)) AS BIGINT) AS net_yoy_growth_pct
FROM figures t JOIN figures l USING (raw_week)
WHERE t.year = 2018 AND l.year = 2017
