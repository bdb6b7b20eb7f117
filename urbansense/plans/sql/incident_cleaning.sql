-- Incident reports of kept types with their month.
WITH inc AS (
    SELECT traffic_report_id, published_date, issue_reported,
           strftime(published_date, '%Y-%m') AS year_month
    FROM incident_reports
    WHERE issue_reported IS NOT NULL
      AND issue_reported NOT IN ('BLOCKED DRIV/ HWY', 'BOAT ACCIDENT', 'LOOSE LIVESTOCK', 'N / HZRD TRFC VIOL')
)
SELECT * FROM inc
