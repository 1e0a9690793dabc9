"""A small synthetic station network with frequent edge cases, ties and values at rule thresholds.

The malformed payloads and invalid values are intentional.
"""

import json
import random
from datetime import datetime, timedelta, timezone

FIRST_HOUR = datetime(2025, 11, 6, 0, 30, tzinfo=timezone.utc)
LOG_START = datetime(2025, 11, 11, tzinfo=timezone.utc)
FEED_ZONE = timezone(timedelta(hours=5, minutes=30))

# Includes stations with identical coordinates, on both sides of the antimeridian and at the pole.
STATIONS = {
    "Alder": ("Velmora", 10.0, 20.0),
    "alder": ("VELMARA", 10.0, 20.0),
    " Alder\u00a0": ("Port Velmora", 10.02, 20.01),
    "Birch": ("Velmora", 10.09, 20.0),
    "\U0001f332 Fir": ("Velmora ", 10.17, 20.03),
    "\uff21sh": ("Velmora", 10.05, 19.9),
    "": ("", 0.0, 0.0),
    "East": ("Dateline", -16.5, 179.99),
    "West": ("Dateline", -16.5, -179.98),
    "Pole": (None, 90.0, 45.0),
    "Busy": ("Oakford", 48.0, -3.0),
}
POLLUTANTS = (
    "PM2.5",
    "PM10",
    "NO2",
    "SO2",
    "CO",
    "OZONE",
    "NH3",
    "BENZENE",
    " PM10",
    "",
)
INVALID_NUMBERS = (
    None,
    "",
    "NA",
    " na ",
    "None",
    "12d",
    "NaN",
    "1e999",
    "-1",
    "500.01",
    "4,5",
    "\u0664\u0662",
    "1_0",
)
EDGE_CASE_NUMBERS = (
    "0",
    "500",
    "50.9",
    "1e2",
    "+200",
    "\u2003300\t",
    ".5",
    "400.",
    "20",
    "170",
    "171",
)
EDGE_CASE_CONCENTRATIONS = (None, float("nan"), -999.0, 0.0, 250.0, 2000.0, 2001.0)
INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2025-11-31T00:30:00Z",
    "2025-11-07 00:30:00",
    "2025-11-07T24:00:00",
)
# Minutes between reports: usually an hour, but often at or near a rule threshold.
STEP_MINUTES = (60,) * 60 + (
    30,
    120,
    120 + 59 / 60,
    121,
    180,
    360,
    360 + 1 / 60,
    24 * 60,
    48 * 60,
    49 * 60,
)


def _maybe_replace(rng, value, replacements, probability=0.03):
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_records(rng):
    """Yield ``(event_time, record)`` pairs for every sensor over six days."""
    for station, (city, latitude, longitude) in STATIONS.items():
        sensors = {
            name: rng.randint(0, 320)
            for name in ("PM2.5", "PM10", "NO2", rng.choice(POLLUTANTS))
        }
        event_time = FIRST_HOUR
        end_time = LOG_START + timedelta(hours=-30 if station == "West" else 20)
        while event_time < end_time:
            city = _maybe_replace(rng, city, ("Newtown", None), 0.003)
            for pollutant, level in sensors.items():
                sensors[pollutant] = level = _maybe_replace(
                    rng, level, range(0, 400, 5), 0.25
                )
                record = {
                    "station": _maybe_replace(rng, station, (None, " "), 0.01),
                    "pollutant_id": _maybe_replace(
                        rng, pollutant, (None, "pm2.5"), 0.01
                    ),
                    "city": _maybe_replace(rng, city, (None, "Zed"), 0.01),
                    "state": _maybe_replace(rng, "Westmark", (None, "")),
                    "latitude": _maybe_replace(
                        rng, str(latitude), (None, "NA", "91", "-90")
                    ),
                    "longitude": _maybe_replace(
                        rng, str(longitude), (None, "", "181", "1e1")
                    ),
                    "min_value": _maybe_replace(
                        rng, str(level - 5), INVALID_NUMBERS + EDGE_CASE_NUMBERS, 0.1
                    ),
                    "max_value": _maybe_replace(
                        rng, str(level + 5), INVALID_NUMBERS + EDGE_CASE_NUMBERS, 0.1
                    ),
                    "avg_value": _maybe_replace(
                        rng, str(level), INVALID_NUMBERS + EDGE_CASE_NUMBERS, 0.08
                    ),
                    "last_update": event_time.astimezone(FEED_ZONE).strftime(
                        "%d-%m-%Y %H:%M:%S"
                    ),
                }
                yield _maybe_replace(
                    rng, event_time, (datetime(1970, 1, 1, tzinfo=timezone.utc),), 0.001
                ), record
            minutes = (
                rng.choice((1 / 60, 0.5, 7, 9, 90))
                if station == "Busy"
                else rng.choice(STEP_MINUTES)
            )
            event_time += timedelta(seconds=round(minutes * 60))
            if station != "Busy" and minutes == 60:
                event_time = event_time.replace(minute=30, second=0)


def _messages(rng, records):
    message_ids = iter(rng.sample(range(-50_000, 50_000), 30_000))
    for ts, record in records:
        for attempt in range(_maybe_replace(rng, 1, (2, 3), 0.06)):
            delay = _maybe_replace(
                rng, 60, (0, 89, 90, 150, 600, 3000, 9000), 0.6 if attempt else 0.1
            )
            arrived_at = max(ts, FIRST_HOUR).replace(second=0) + timedelta(
                minutes=delay
            )
            iso_time = ts.strftime("%Y-%m-%dT%H:%M:%S")
            variants = (
                iso_time,
                iso_time + "Z",
                iso_time + ".25Z",
                iso_time + " tail",
                ts.astimezone(FEED_ZONE).isoformat(),
            )
            raw = (
                {**record, "avg_value": rng.choice(INVALID_NUMBERS + EDGE_CASE_NUMBERS)}
                if attempt
                else record
            )
            message = {
                "message_id": next(message_ids),
                "arrived_at": arrived_at,
                "schema_version": _maybe_replace(rng, 1, (2, None)),
                "ingested_at": _maybe_replace(
                    rng, arrived_at.isoformat(), INVALID_TIMESTAMPS, 0.01
                ),
                "event_time": _maybe_replace(
                    rng,
                    iso_time + "+00:00",
                    variants + INVALID_TIMESTAMPS,
                    0.03 if ts.day < 10 else 0,
                ),
                "raw": _maybe_replace(rng, raw, (None,), 0.003),
            }
            yield from [message] * _maybe_replace(rng, 1, (2, 3))


def _encode_message(message):
    rng = random.Random(message["message_id"])
    envelope = {
        name: message[name]
        for name in ("raw", "schema_version", "event_time", "ingested_at")
    }
    text = json.dumps({**envelope, "source": "feed.example"})
    malformed = (
        None,
        "",
        "ping",
        "{}",
        "7",
        f"[{text}]",
        text[:-9],
        text + "x",
        text + text,
        f"\n{text} ",
        '{"raw": 3}',
    )
    return {**message, "payload": _maybe_replace(rng, text, malformed, 0.08)}


def _generate_pages(rng, records):
    page_ids = iter(rng.sample(range(10_000), 1000))
    edge_case_times = (
        None,
        "",
        " 11-11-2025 06:00:00",
        "31-11-2025 06:00:00",
        "1-11-2025 06:00:00",
        "01-01-2030 00:00:00",
    )
    for poll_id in range(10):
        polled_at = LOG_START + timedelta(minutes=40 * (poll_id // 2))
        latest = {
            (row["station"], row["pollutant_id"]): row
            for ts, row in records
            if ts <= polled_at
        }
        snapshot = [
            {
                **row,
                "last_update": _maybe_replace(rng, row["last_update"], edge_case_times),
            }
            for row in latest.values()
        ]
        for offset in range(0, len(snapshot), 20):
            overlapping_rows = snapshot[offset : offset + 21]
            page_records = [
                _maybe_replace(rng, row, (None, {**row, "avg_value": "7"}))
                for row in overlapping_rows
            ]
            yield {
                "page_id": next(page_ids),
                "poll_id": poll_id,
                "polled_at": polled_at
                + timedelta(microseconds=_maybe_replace(rng, 0, (1, 300_000), 0.2)),
                "page_offset": offset,
                "total_records": (
                    None if poll_id == 1 else len(snapshot) + rng.randint(-40, 3)
                ),
                "records": (
                    None
                    if (poll_id, offset) == (2, 20)
                    else [] if poll_id == 5 else page_records
                ),
            }


def _random_nearby_coordinates(rng, spreads):
    _, latitude, longitude = rng.choice(list(STATIONS.values()))
    spread = rng.choice(spreads)
    invalid_values = (None, float("nan"), 200.0)
    return {
        "latitude": _maybe_replace(
            rng, min(latitude + rng.uniform(-spread, spread), 90.0), invalid_values
        ),
        "longitude": _maybe_replace(
            rng,
            (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
            invalid_values,
        ),
    }


def _generate_locations(rng):
    parameter_names = (
        "pm25",
        "pm10",
        "no2",
        "so2",
        "co",
        "o3",
        "pb",
        "PM25",
        "temperature",
        None,
    )
    for _ in range(60):
        sensors = [
            {"parameter": {"name": rng.choice(parameter_names), "units": "ug/m3"}}
            for _ in range(rng.randint(0, 7))
        ]
        yield {
            "location_id": rng.randint(1, 30),
            "location_name": rng.choice(("Rooftop", "", None)),
            "coordinates": _maybe_replace(
                rng, _random_nearby_coordinates(rng, (0, 0.004, 0.01)), (None,)
            ),
            "provider": _maybe_replace(
                rng, {"name": rng.choice("ABCDEFGHIJa?")}, (None, {"name": None}), 0.1
            ),
            "sensors": _maybe_replace(
                rng, sensors, (None, [None, {"parameter": None}, *sensors]), 0.2
            ),
            "datetime_last": rng.choice(("2025-11-10T00:00:00Z", "", None)),
        }


def _generate_measurements(rng):
    for _ in range(9000):
        yield {
            "location_id": rng.randint(1, 31),
            "measured_at": FIRST_HOUR + timedelta(hours=rng.randrange(120)),
            "parameter_name": _maybe_replace(
                rng, rng.choice(("pm25", "pm10")), ("no2", "PM25", None)
            ),
            "concentration": _maybe_replace(
                rng, rng.uniform(0, 550), EDGE_CASE_CONCENTRATIONS
            ),
            "units": _maybe_replace(rng, "ug/m3", ("ppb", None)),
        }


def generate_edge_case_tables(seed):
    """Generate rows for all seven input tables, keyed by table name."""
    rng = random.Random(seed)
    records = list(_generate_records(rng))
    messages = list(_messages(rng, records))
    rng.shuffle(messages)

    def make_request(request_id):
        offset = timedelta(
            minutes=30 * rng.randint(-8, 240),
            microseconds=rng.choice((0, 0, -1, 1, 421_000_000)),
        )
        return {"request_id": request_id, "requested_at": FIRST_HOUR + offset}

    limits = (None, None, 1, 2, 5, 10, 0, 11)
    windows = (None, 1, 12, 24, 336, 0, 337, 2**31 - 1)
    return {
        "readings_raw": [
            message for message in messages if message["arrived_at"] < LOG_START
        ],
        "topic_messages": [
            _encode_message(message)
            for message in messages
            if message["arrived_at"] >= LOG_START
        ],
        "feed_pages": list(_generate_pages(rng, records)),
        "directory_locations": list(_generate_locations(rng)),
        "directory_measurements": list(_generate_measurements(rng)),
        "nearest_requests": [
            {
                **make_request(i),
                **_random_nearby_coordinates(rng, (0, 0.05, 0.3, 0.8, 60)),
                "max_results": rng.choice(limits),
            }
            for i in range(400)
        ],
        "history_requests": [
            {
                **make_request(i),
                "endpoint": rng.choice(("history", "jumps", "History")),
                "station": rng.choice((*STATIONS, None, "Nowhere")),
                "window_hours": rng.choice(windows),
            }
            for i in range(90)
        ],
    }
