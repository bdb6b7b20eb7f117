-- Heavy-vehicle share of counted through volume per device, intersection and month.
SELECT atd_device_id, intersection_name, strftime(read_date, '%Y-%m') AS month,
       CAST(sum(CASE WHEN volume IS NULL THEN NULL WHEN heavy_vehicle THEN volume ELSE 0 END) AS BIGINT) AS heavy_volume,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       sum(CASE WHEN volume IS NULL THEN NULL WHEN heavy_vehicle THEN volume ELSE 0 END)
         / nullif(CAST(sum(volume) AS DOUBLE), 0) AS share
FROM traffic_counts
WHERE movement = 'THRU'
GROUP BY 1, 2, 3
