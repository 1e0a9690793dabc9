"""Domain constants: the AQI scale, its calculation rules and the data quality thresholds."""

# Maps each pollutant name in the feed to its column in the hourly AQI table.
POLLUTANT_COLUMNS = {
    "PM2.5": "pm25",
    "PM10": "pm10",
    "NO2": "no2",
    "SO2": "so2",
    "CO": "co",
    "OZONE": "o3",
    "NH3": "nh3",
}
SUB_INDEX_COLUMNS = tuple(POLLUTANT_COLUMNS.values())

# Tie-break order: if several pollutants share the highest sub-index, the first listed is dominant.
DOMINANCE_ORDER = ("PM2.5", "PM10", "OZONE", "NO2", "SO2", "CO", "NH3")

# Sub-index range and the inclusive upper bound of each category.
INDEX_MIN = 0
INDEX_MAX = 500
CATEGORY_CEILINGS = {
    "Good": 50,
    "Satisfactory": 100,
    "Moderate": 200,
    "Poor": 300,
    "Very Poor": 400,
}
TOP_CATEGORY = "Severe"
UNHEALTHY_CATEGORIES = ("Poor", "Very Poor", "Severe")

# An AQI requires this many pollutants, including PM2.5 or PM10; otherwise a reason is recorded.
MIN_POLLUTANTS = 3
TOO_FEW_POLLUTANTS = "fewer than 3 pollutants"
NO_PARTICULATES = "neither PM2.5 nor PM10 available"

# A station should report in at least 16 hours of any 24-hour window.
COMPLETENESS_HOURS = 24
REQUIRED_HOURS = 16
TOO_FEW_HOURS = "fewer than 16 of 24 hours"

# A jump is implausible if it exceeds this many points within this many whole minutes.
JUMP_POINTS = 150
JUMP_GAP_MINUTES = 120

# A sensor is stuck after this many identical readings in the trailing window. Values below
# STUCK_FLOOR are exempt because rounding makes clean-air readings appear constant.
STUCK_HOURS = 6
STUCK_READINGS = 5
STUCK_FLOOR = 20

# Allowed lateness for streaming readings, and the state TTL for idle sensors.
ALLOWED_LATENESS_MINUTES = 30
IDLE_EXPIRY_HOURS = 48

# Age thresholds for feed freshness and for a station's live and dark (offline) statuses.
FRESH_MINUTES = 120
LIVE_HOURS = 3
DARK_HOURS = 6

# Feed timestamps are in local time at this fixed UTC offset.
FEED_OFFSET = "+05:30"
FEED_OFFSET_MINUTES = 330

# Mean Earth radius, and the distances below which a station is representative or indicative of a location.
EARTH_RADIUS_KM = 6371.0088
REPRESENTATIVE_KM = 5
INDICATIVE_KM = 25

# Sensor key columns, and the sort key that puts log messages in arrival order.
SENSOR = ("station", "pollutant")
ARRIVAL_ORDER = ("arrived_at", "message_id")
