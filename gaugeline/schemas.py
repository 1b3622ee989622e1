"""Column names and declared schemas of the inputs."""

METRICS = ("min_temp", "max_temp", "rainfall")
TEMPERATURES = ("min_temp", "max_temp")
MEANS = ("avg_min_temp", "avg_max_temp", "avg_rainfall")

# The first five fields of a parsed observation line.
RECORD_FIELDS = ("date", "location", *METRICS)

# A message's unique key within its topic, and the sort keys that determine the latest message or reading.
MESSAGE_ID = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_offset", "msg_partition")
READING_ORDER = ("received_at", "reading_id")
LINE_ORDER = ("file_id", "line_no")

METRIC_COLUMNS = "min_temp double, max_temp double, rainfall double"
MEAN_COLUMNS = "avg_min_temp double, avg_max_temp double, avg_rainfall double"
RECORD_COLUMNS = f"date string, location string, {METRIC_COLUMNS}"
MESSAGE_ID_COLUMNS = "msg_partition bigint, msg_offset bigint"

LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
INPUT_FILE_SCHEMA = "file_id bigint, file_name string, arrived_at timestamp"
MESSAGE_SCHEMA = f"topic string, {MESSAGE_ID_COLUMNS}, msg_key string, msg_value string, msg_time timestamp"
READING_SCHEMA = f"reading_id bigint, d string, location string, {METRIC_COLUMNS}, received_at timestamp"
STORE_CELL_SCHEMA = (
    "put_id bigint, row_key string, cell_family string, qualifier string, cell_value binary, "
    "written_at timestamp"
)
INDEX_DOCUMENT_SCHEMA = "doc_key string, indexed_at timestamp, doc_json string"
STATION_SCHEMA = "location string, district string, latitude double, longitude double, elevation_m double"
