-- Every rating with its epoch seconds formatted as a UTC date-time.
SELECT user_id, item_id, rating, unix_epoch_time,
       strftime(make_timestamp(unix_epoch_time * 1000000), '%Y-%m-%d %H:%M:%S') AS rated_at
FROM ratings
