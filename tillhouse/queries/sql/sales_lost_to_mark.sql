SELECT transaction_id, source_system, last_updated_ts, total_amount,
       if(merge_action = 'inserted', 'insert', 'update') AS lost_action,
       date_diff('second', last_updated_ts, (SELECT mark FROM shared_mark)) AS seconds_behind
FROM winning_increments ANTI JOIN merged_increments USING (transaction_id)
