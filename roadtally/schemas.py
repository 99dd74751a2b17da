"""Explicit schemas as DDL strings. No job uses schema inference."""

# Sensor event fields, in payload order.
EVENT_TYPES = {
    "sensor_id": "string",
    "road_id": "string",
    "road_type": "string",
    "zone": "string",
    "vehicle_count": "bigint",
    "average_speed": "double",
    "occupancy_rate": "double",
    "event_time": "timestamp_ntz",
}
EVENT_FIELDS = tuple(EVENT_TYPES)
EVENT = ", ".join(f"{name} {dtype}" for name, dtype in EVENT_TYPES.items())

READING = f"reading_id bigint, {EVENT}, received_at timestamp_ntz"
MESSAGE = (
    "msg_partition bigint, msg_offset bigint, broker_time timestamp_ntz, payload binary"
)

_RUN_COLUMNS = "run_date date, run_ts timestamp_ntz"
PROCESSED = {
    "traffic_by_zone": f"zone string, avg_vehicle_count double, avg_occupancy_rate double, {_RUN_COLUMNS}",
    "speed_by_road": f"road_id string, road_type string, avg_speed double, {_RUN_COLUMNS}",
    "congestion_alerts": (
        f"zone string, global_congestion_rate double, measurements_count bigint, status string, {_RUN_COLUMNS}"
    ),
}
PROCESSED_KEYS = {
    "traffic_by_zone": ("zone",),
    "speed_by_road": ("road_id", "road_type"),
    "congestion_alerts": ("zone",),
}

# Base columns of the four KPI tables. The analytics and serving layers each add their own timestamp columns.
_TRAFFIC_KPIS = "zone string, vehicle_count_avg double, occupancy_rate_avg double, traffic_level string"
KPIS = {
    "traffic_by_zone": _TRAFFIC_KPIS,
    "speed_by_road": "road_id string, road_type string, speed_avg_kmh double, speed_category string",
    "congestion_alerts": (
        "zone string, congestion_rate_pct double, measurements_count bigint, status string, congestion_priority string"
    ),
    "mobility_summary": f"{_TRAFFIC_KPIS}, congestion_rate_pct double, congestion_priority string, alert_status string",
}

# Archive table schemas. Each table is stored as NAME.parquet in the archive folder.
ARCHIVE = {
    "sensor_readings": READING,
    "topic_messages": MESSAGE,
    "lake_lines": "folder_date date, folder_zone string, file_name string, line_no bigint, line_text string",
    "processed_traffic": PROCESSED["traffic_by_zone"],
    "processed_speed": PROCESSED["speed_by_road"],
    "processed_congestion": PROCESSED["congestion_alerts"],
    "sensors": "sensor_id string, road_id string, zone string, installed_at timestamp_ntz",
    "roads": "road_id string, road_type string",
    "zones": "zone string",
    "road_types": "road_type string, max_speed int, capacity int",
    "speed_regimes": "road_type string, occupancy_from double, speed_min double, speed_max double",
}
