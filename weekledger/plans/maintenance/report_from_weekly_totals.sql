-- include: ../reports/weekly_business_report.sql
