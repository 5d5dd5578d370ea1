-- Messages more than one second older than an earlier message of their partition.
WITH m AS (SELECT partition, "offset", "timestamp",
                  max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
           FROM rating_events)
SELECT partition, "offset", "timestamp", max_seen, epoch_ms(max_seen) - epoch_ms("timestamp") AS lag_ms
FROM m WHERE epoch_ms(max_seen) - epoch_ms("timestamp") > 1000
