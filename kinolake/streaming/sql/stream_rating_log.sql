SELECT DISTINCT *, make_timestamp(epoch_us(observed_at))::DATE AS observed_date,
       epoch_us(received_at) - epoch_us(observed_at) > 86400000000 AS late
FROM rating_updates
