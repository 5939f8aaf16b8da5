-- Redistribution keeps every click row unchanged.
SELECT seq, user_name, url, ts_ms, arrival_ms FROM click_events
