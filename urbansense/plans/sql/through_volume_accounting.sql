-- Through traffic per month by what becomes of it in the Traffic Score.
SELECT strftime(read_date, '%Y-%m') AS month,
       CASE WHEN movement <> 'THRU' THEN 'spelling'
            WHEN atd_device_id NOT IN (SELECT atd_device_id FROM posted_limits) THEN 'no limit'
            WHEN intersection_name IS NULL THEN 'no name'
            ELSE 'used' END AS fate,
       count(*) AS n_rows, CAST(sum(volume) AS BIGINT) AS volume
FROM traffic_counts
WHERE upper(trim(movement)) = 'THRU'
GROUP BY ALL
