SELECT raw_week, week, week_2017, net_yoy_growth_pct
FROM (
    -- include: year_over_year_growth.sql
)
