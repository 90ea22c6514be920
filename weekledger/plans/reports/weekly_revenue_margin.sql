WITH
-- include: standard_edition.sql
SELECT year, raw_week, week, gross_revenue, net_revenue, margin_percentage FROM figures
