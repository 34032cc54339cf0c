WITH {snapshot_rows}
SELECT poll_id, position, id, type, properties, geometry FROM raw_rows
