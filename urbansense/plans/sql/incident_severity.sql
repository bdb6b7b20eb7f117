-- Kept incident reports with their severity level.
WITH inc AS (
    SELECT traffic_report_id, published_date, issue_reported,
           strftime(published_date, '%Y-%m') AS year_month
    FROM incident_reports
    WHERE issue_reported IS NOT NULL
      AND issue_reported NOT IN ('BLOCKED DRIV/ HWY', 'BOAT ACCIDENT', 'LOOSE LIVESTOCK', 'N / HZRD TRFC VIOL')
),
sev AS (
    SELECT traffic_report_id, published_date, issue_reported, year_month,
           CASE WHEN issue_reported IN ('TRAFFIC FATALITY', 'FLEET ACC/ FATAL', 'AUTO/ PED', 'Crash Urgent') THEN 3
                WHEN issue_reported IN ('COLLISION WITH INJURY', 'COLLISN/ LVNG SCN', 'FLEET ACC/ INJURY') THEN 2
                ELSE 1 END AS severity_level
    FROM inc
)
SELECT * FROM sev
