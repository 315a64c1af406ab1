"""Input table schemas. Timestamps are wall-clock values; speeds and speed limits are in km/h."""

PINGS_SCHEMA = (
    "ping_id bigint, received_at timestamp_ntz, car_id bigint, ts timestamp_ntz, "
    "lat string, lon string, speed double"
)
MESSAGES_SCHEMA = "message_id bigint, received_at timestamp_ntz, payload string"
CSV_FILES_SCHEMA = "file_name string, delivered_at timestamp_ntz, csv_text string"
GPX_FILES_SCHEMA = "file_name string, gpx_text string"
ROUTE_FILES_SCHEMA = "file_name string, json_text string"

# The columns of a road segment file, in file order.
SEGMENT_TYPES = {
    "road_id": "bigint",
    "start_lat": "string",
    "start_lon": "string",
    "end_lat": "string",
    "end_lon": "string",
    "speed_limit": "double",
    "road_name": "string",
}

# Accident report fields as (CSV header, column name, data type).
ACCIDENT_FIELDS = (
    ("ID", "accident_id", "string"),
    ("Feed", "feed", "string"),
    ("Severity", "severity", "int"),
    ("Start_Time", "start_time", "timestamp_ntz"),
    ("End_Time", "end_time", "timestamp_ntz"),
    ("Start_Lat", "start_lat", "double"),
    ("Start_Lng", "start_lng", "double"),
    ("Distance(mi)", "distance_mi", "double"),
    ("Description", "description", "string"),
    ("Street", "street", "string"),
    ("City", "city", "string"),
    ("County", "county", "string"),
    ("State", "state", "string"),
    ("Temperature(F)", "temperature_f", "double"),
    ("Humidity(%)", "humidity_pct", "double"),
    ("Visibility(mi)", "visibility_mi", "double"),
    ("Precipitation(in)", "precipitation_in", "double"),
    ("Weather_Condition", "weather_condition", "string"),
    ("Junction", "junction", "boolean"),
    ("Traffic_Signal", "traffic_signal", "boolean"),
)
ACCIDENT_TYPES = {name: data_type for _, name, data_type in ACCIDENT_FIELDS}

SEGMENTS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in SEGMENT_TYPES.items()
)
ACCIDENTS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ACCIDENT_TYPES.items()
)

TABLE_SCHEMAS = {
    "pings": PINGS_SCHEMA,
    "ping_messages": MESSAGES_SCHEMA,
    "road_segments": SEGMENTS_SCHEMA,
    "segment_files": CSV_FILES_SCHEMA,
    "accidents_raw": ACCIDENTS_SCHEMA,
    "accident_files": CSV_FILES_SCHEMA,
    "gpx_tracks": GPX_FILES_SCHEMA,
    "route_files": ROUTE_FILES_SCHEMA,
}
