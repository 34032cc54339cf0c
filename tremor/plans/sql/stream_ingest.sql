WITH {stream_survivors}
SELECT id, properties_mag, properties_place, properties_time, properties_updated, properties_tz, properties_url, properties_detail FROM survivors
