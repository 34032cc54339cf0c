SELECT DISTINCT * FROM stream_quakes
