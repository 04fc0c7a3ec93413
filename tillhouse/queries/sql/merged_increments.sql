SELECT * EXCLUDE (merge_action)
FROM winning_increments
WHERE (SELECT mark FROM shared_mark) IS NULL OR last_updated_ts > (SELECT mark FROM shared_mark)
