SELECT unnest(generate_series(greatest(today - INTERVAL 10 YEAR, TIMESTAMP '2000-01-01'),
                              today + INTERVAL 30 DAY, INTERVAL 1 DAY))::DATE AS date_day
FROM (SELECT max(received_at)::DATE AS today FROM deliveries)
