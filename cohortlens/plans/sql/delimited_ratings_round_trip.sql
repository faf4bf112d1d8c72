-- Ratings survive the delimited round trip unchanged.
SELECT user_id, item_id, rating, unix_epoch_time FROM ratings
