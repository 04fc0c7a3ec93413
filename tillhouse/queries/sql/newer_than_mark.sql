SELECT *
FROM conform_sales
WHERE export_date IS NOT NULL
  AND ((SELECT mark FROM shared_mark) IS NULL OR last_updated_ts > (SELECT mark FROM shared_mark))
