-- The latest row of each incident report by its status time; rows equal in both are copies.
SELECT traffic_report_id, published_date, issue_reported, address, latitude, longitude,
       traffic_report_status, traffic_report_status_date_time
FROM incident_reports
QUALIFY row_number() OVER (PARTITION BY traffic_report_id ORDER BY traffic_report_status_date_time DESC) = 1
