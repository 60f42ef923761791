"""Reference SQL for the transit feed jobs that need no geometry."""

STAGE_STOP_TIMES_SQL = r"""
SELECT trip_id, arrival_time, departure_time, stop_id,
       CAST(nullif(stop_sequence, '') AS INTEGER) AS stop_sequence,
       nullif(stop_headsign, '') AS stop_headsign,
       CAST(nullif(pickup_type, '') AS INTEGER) AS pickup_type,
       CAST(nullif(drop_off_type, '') AS INTEGER) AS drop_off_type,
       CAST(nullif(regexp_replace(shape_dist_traveled, '^"|"$', '', 'g'), '') AS DOUBLE) AS shape_dist_traveled
FROM stop_times"""

GTFS_KEY_CHECK_SQL = f"""
WITH st AS ({STAGE_STOP_TIMES_SQL})
SELECT 'pk:routes' AS check_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM routes
       GROUP BY route_id HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'pk:trips', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM trips
       GROUP BY trip_id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL SELECT 'pk:stop_times', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM st
       WHERE stop_sequence IS NOT NULL GROUP BY trip_id, stop_sequence HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL SELECT 'notnull:stop_times.stop_sequence', CAST(count(*) AS BIGINT) FROM st WHERE stop_sequence IS NULL
UNION ALL SELECT 'fk:trips.route_id', CAST(count(*) AS BIGINT) FROM trips
       WHERE route_id NOT IN (SELECT route_id FROM routes)
UNION ALL SELECT 'fk:stop_times.trip_id', CAST(count(*) AS BIGINT) FROM st
       WHERE trip_id NOT IN (SELECT trip_id FROM trips)
UNION ALL SELECT 'fk:stop_times.stop_id', CAST(count(*) AS BIGINT) FROM st
       WHERE stop_id NOT IN (SELECT stop_id FROM stops)"""

LABEL_VEHICLE_TYPES_SQL = """
SELECT route_id, route_type,
       CASE route_type WHEN 0 THEN 'Tram/Light rail' WHEN 1 THEN 'Subway/Metro' WHEN 2 THEN 'Rail'
                       WHEN 3 THEN 'Bus' WHEN 4 THEN 'Ferry' WHEN 5 THEN 'Cable tram'
                       WHEN 6 THEN 'Aerial lift' WHEN 7 THEN 'Funicular' WHEN 11 THEN 'Trolleybus'
                       WHEN 12 THEN 'Monorail' ELSE 'Other' END AS vehicle
FROM routes"""

_POINT = """CASE WHEN stop_lon BETWEEN -180 AND 180 AND stop_lat BETWEEN -90 AND 90
            THEN {'x': stop_lon, 'y': stop_lat} END"""

STOP_POINTS_SQL = f"SELECT stop_id, stop_name, stop_lon, stop_lat, {_POINT} AS point FROM stops"

STOP_ROUTES_SQL = f"""
SELECT DISTINCT s.stop_id, s.stop_name, {_POINT} AS point, r.route_short_name AS route_number,
       r.route_long_name AS route_name, r.route_type AS vehicle_type
FROM stops s
JOIN stop_times st ON st.stop_id = s.stop_id
JOIN trips t ON t.trip_id = st.trip_id
JOIN routes r ON r.route_id = t.route_id
WHERE r.route_type = 3"""

METRO_BLOCKS_SQL = "SELECT * FROM mesh_blocks WHERE starts_with(lower(gcc_name21), 'greater melbourne')"

QUERIES = {
    "stage_stop_times": STAGE_STOP_TIMES_SQL,
    "gtfs_key_check": GTFS_KEY_CHECK_SQL,
    "label_vehicle_types": LABEL_VEHICLE_TYPES_SQL,
    "stop_points": STOP_POINTS_SQL,
    "stop_routes": STOP_ROUTES_SQL,
    "metro_blocks": METRO_BLOCKS_SQL,
}
