-- Behaviour rows whose behavior is exactly 'pv', repeats kept.
SELECT seq, user_id, item_id, category_id, behavior, ts_ms FROM user_behavior WHERE behavior = 'pv'
