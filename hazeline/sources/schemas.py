"""Explicit schemas for all inputs. Schema inference is never used."""

# One station's reading of one pollutant. The feed sends all ten fields as strings.
RECORD_FIELDS = (
    "station",
    "pollutant_id",
    "city",
    "state",
    "latitude",
    "longitude",
    "min_value",
    "max_value",
    "avg_value",
    "last_update",
)
RECORD_SCHEMA = (
    "struct<" + ", ".join(f"{field}: string" for field in RECORD_FIELDS) + ">"
)

# The JSON envelope that wraps each record in the log.
ENVELOPE_SCHEMA = f"schema_version int, source string, ingested_at string, event_time string, raw {RECORD_SCHEMA}"

# Raw log messages, and archived messages with the envelope already decoded.
LOG_SCHEMA = "message_id bigint, arrived_at timestamp, msg_key string, payload string"
ARCHIVE_SCHEMA = (
    "message_id bigint, arrived_at timestamp, msg_key string, schema_version int, "
    f"feed_source string, ingested_at string, event_time string, raw {RECORD_SCHEMA}"
)

FEED_PAGES_SCHEMA = f"page_id bigint, poll_id bigint, polled_at timestamp, page_offset int, total_records int, records array<{RECORD_SCHEMA}>"

# The nested fields of a location in the second provider's directory.
LOCATION_DETAILS_SCHEMA = (
    "coordinates struct<latitude: double, longitude: double>, provider struct<name: string>, "
    "sensors array<struct<parameter: struct<name: string, units: string>>>"
)

INPUT_SCHEMAS = {
    "readings_raw": ARCHIVE_SCHEMA,
    "topic_messages": LOG_SCHEMA,
    "feed_pages": FEED_PAGES_SCHEMA,
    "directory_locations": f"location_id bigint, location_name string, {LOCATION_DETAILS_SCHEMA}, datetime_last string",
    "directory_measurements": (
        "location_id bigint, measured_at timestamp, parameter_name string, concentration double, units string"
    ),
    "nearest_requests": "request_id bigint, requested_at timestamp, latitude double, longitude double, max_results int",
    "history_requests": "request_id bigint, requested_at timestamp, endpoint string, station string, window_hours int",
}
