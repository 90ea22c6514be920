WITH
-- include: standard_edition.sql
SELECT * EXCLUDE (report_key) FROM report_rows
