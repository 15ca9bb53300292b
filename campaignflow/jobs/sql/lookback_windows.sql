SELECT id, environment, fetched_at,
       CAST(floor((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(fetched_at)) / 86400000000) + 1 AS INTEGER) AS cycle
FROM prepared_messages
WHERE fetched_at <= TIMESTAMP '2024-07-01 00:00:00'
  AND fetched_at > TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 900 DAY
