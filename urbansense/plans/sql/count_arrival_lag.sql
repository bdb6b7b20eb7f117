-- How late through-traffic count rows arrive, per month of their bin.
WITH lagged AS (
    SELECT strftime(read_date, '%Y-%m') AS month,
           (epoch_us(ingested_at) - epoch_us(read_date)) / 86400000000.0 AS lag
    FROM traffic_counts
    WHERE movement = 'THRU'
)
SELECT month, count(*) AS n_rows,
       count(*) FILTER (WHERE lag <= 1) AS n_within_1d,
       count(*) FILTER (WHERE lag <= 7) AS n_within_7d,
       count(*) FILTER (WHERE lag <= 30) AS n_within_30d,
       count(*) FILTER (WHERE lag > 30) AS n_later,
       max(lag) AS max_lag_days
FROM lagged
GROUP BY month
