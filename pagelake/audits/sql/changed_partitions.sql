SELECT table_name, data_file.partition.dt AS dt,
    bool_or(place > start_place) AS by_time, bool_or(snapshot_id > last_snapshot_id) AS by_id
FROM {{placed_commits}} JOIN file_entries USING (snapshot_id)
WHERE status = 1 AND data_file.partition.dt IS NOT NULL AND start_place IS NOT NULL
GROUP BY ALL HAVING by_time OR by_id
