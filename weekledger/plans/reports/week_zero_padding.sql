WITH
-- include: standard_edition.sql
SELECT raw_week, week, gross_revenue, net_revenue, margin_percentage FROM figures WHERE year = 2017
