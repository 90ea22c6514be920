SELECT raw_week, week, week_2017, net_percentage_year_over_year_growth
FROM (
    -- include: year_over_year_growth.sql
)
