"""Small edge-case tables made up largely of boundary values, nulls, duplicates and malformed documents.

All data here, including the corrupted JSON, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import count, product

from dockwatch.operators.feeds import DIALECTS, GBFS_LAYOUT
from tests.support.rows import at, write_tables

# The last two IDs sort differently by code point than by UTF-16 code unit.
STATION_IDS = ["a1", "A1", "1", "01", "1 ", "", "ｚ", "\U0001f6b2"]
CITIES = ["ville", "Ville", "l'été "]
REGISTRY = [
    ("ville", "https://a.example/records", None),
    ("Ville", "https://b.example/information.json?lang=fr", "number"),
    ("l'été ", "https://c.example/.json/status", None),
    ("shouting", "https://d.example/RECORDS.JSON", "unheard-of"),
    ("libelle", "https://e.example/records", "libelle"),
    ("number", "https://f.example/records", "number"),
    ("id", "https://g.example/records", "id"),
    ("silent", "https://h.example/records", "id"),
]
CODES = [
    ("ville", "2A004", 2),
    ("Ville", "2A004", 2),
    ("shouting", "2A004", 3),
    ("l'été ", "75", 1),
]

INVALID_VALUES = [None, True, "7", "n/a", "", 7.5, [1], {"value": 1}]
EPOCH = 1_705_442_400
EPOCHS = [
    EPOCH,
    EPOCH - 1,
    f"{EPOCH}",
    f"{EPOCH}.0",
    f"{EPOCH + 3599}.9",
    EPOCH + 3600.5,
    0,
    -1,
]
BAD_EPOCHS = [
    None,
    True,
    "",
    " 5",
    "5\n",
    "1e9",
    "2024-01-16T22:00:00",
    253_402_300_800,
    "9" * 30,
]
ISO_TIMES = [
    f"2024-01-19T08:10:00{offset}"
    for offset in ("+01:00", "-04:00", "+00:00", "Z", "+0100", "", ".5+01:00")
]
BAD_ISO_TIMES = [
    None,
    "",
    5,
    "2024-02-30T08:10:00+01:00",
    "2024-01-19 08:10:00+01:00",
    "2024-1-9T8:10:00+01:00",
]
POSITIONS = [
    (45.0, 5.0),
    (45.0, 5.0),
    (45.001, 5.001),
    (45.004, 5),
    (0, 0),
    (0, 5.5),
    (91.0, 5.0),
    (86.0, 180),
]


def _make_station(rng):
    def choose_mostly_valid(valid, invalid=INVALID_VALUES):
        return rng.choice(valid if rng.random() < 0.8 else invalid)

    lat, lon = choose_mostly_valid(
        POSITIONS, [(None, 5.0), ("45.0", "NaN"), (True, [5.0])]
    )
    return {
        "station_id": choose_mostly_valid(
            [*STATION_IDS, 1, -1], [None, True, 1.5, ["1"], {"id": 1}]
        ),
        "station_name": choose_mostly_valid(
            ["Gare", "Gare", "gare ", 'Cœur "\\" 🚲\n', 12], [None, False]
        ),
        "lat": lat,
        "lon": lon,
        "capacity": choose_mostly_valid([0, 10, 10, 11]),
        "bikes": choose_mostly_valid([-1, 0, 1, 5, 12], [*INVALID_VALUES, 7.0, 2**31]),
        "docks": choose_mostly_valid([3]),
        "is_installed": choose_mostly_valid([0, 1], ["OUI", True]),
        "is_renting": choose_mostly_valid([1]),
        "is_returning": choose_mostly_valid([1]),
        "last_reported": choose_mostly_valid(EPOCHS, BAD_EPOCHS),
    }


def _make_record(rng, layout):
    if rng.random() < 0.05:
        return rng.choice([None, 5, "text", [], {}])
    values = _make_station(rng)
    if layout.iso_times:
        values["last_reported"] = rng.choice(ISO_TIMES * 3 + BAD_ISO_TIMES)
    record = {"extra field": rng.choice(INVALID_VALUES)}
    for column, path in layout.fields.items():
        *parent, leaf = path.split(".")
        if rng.random() < 0.95:
            (record.setdefault(parent[0], {}) if parent else record)[leaf] = values[
                column
            ]
    for name in ("geo", "position", "coordonnees_geo"):
        if name in record and rng.random() < 0.1:
            record[name] = rng.choice(INVALID_VALUES)
    return record


def _make_records(rng, layout):
    if rng.random() < 0.08:
        return rng.choice([None, "", {}, []])
    return [_make_record(rng, layout) for _ in range(rng.randrange(9))]


def _make_response_body(rng, document):
    text = json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    malformed = [
        None,
        "",
        " ",
        "null",
        "5",
        "<html>",
        text[:-1],
        f"{text} x",
        f"{text}]",
        f"{text},{text}",
        f"[{text}]",
    ]
    return (
        rng.choice(malformed)
        if rng.random() < 0.15
        else rng.choice([text, f" {text}\n"])
    )


def _generate_feed_responses(rng):
    ids = count(1)
    for poll, (city, url, dialect) in product(
        range(14), [*REGISTRY[:-1], ("stranger", ".json", None)]
    ):
        is_gbfs = ".json" in url
        kinds = (
            ["information", "status"] * 6 + ["page"]
            if is_gbfs
            else ["page"] * 12 + ["status"]
        )
        for kind in rng.choices(kinds, k=rng.randint(1, 4)):
            if kind == "page":
                results = _make_records(
                    rng, DIALECTS.get(dialect, DIALECTS["stationcode"])
                )
                document = {
                    "total_count": rng.choice([*range(8), *range(8), "3", 3.0, None]),
                    "results": results,
                }
            else:
                document = {"data": {"stations": _make_records(rng, GBFS_LAYOUT)}}
            fetched_at = at("07:20", 19) + timedelta(
                minutes=5 * poll, milliseconds=rng.choice([0, 0, 0, 1])
            )
            yield next(ids), poll, city, kind, None, fetched_at, _make_response_body(
                rng, document
            )


def _generate_messages(rng):
    published_at = at("22:00", 16)
    for message_id in range(-5, 90):
        published_at += timedelta(seconds=rng.choice([0, 0.5, 120, 300]))
        document = {
            "stations": _make_records(rng, GBFS_LAYOUT),
            "city": rng.choice([*CITIES * 5, None, 75, True]),
        }
        body = _make_response_body(rng, document)
        yield message_id, published_at, rng.choice(
            [None, b"other"]
        ), body and body.encode()
    # The final messages make these stations neighbours; they also have hourly histories to compare.
    for message_id, city in enumerate(CITIES, start=90):
        stations = [
            {
                "station_id": station_id,
                "lat": lat,
                "lon": lon,
                "num_bikes_available": bikes,
            }
            for station_id, (lat, lon), bikes in zip(
                STATION_IDS, POSITIONS, [None, 1, 5]
            )
        ]
        yield message_id, published_at, None, json.dumps(
            {"stations": stations, "city": city}
        ).encode()
    yield 99, published_at + timedelta(seconds=300.5), None, None


def _generate_readings(rng):
    seqs, bikes = count(-20), {}
    for poll, city, station_id in product(
        range(70), [*CITIES[:2], None], [*STATION_IDS[:3], *STATION_IDS[-2:], None]
    ):
        polled_at = at("00:30", 17) + timedelta(minutes=30 * (poll - poll // 10))
        is_frozen = station_id == "1" and poll % 40
        if not is_frozen and rng.random() < 0.5 or poll == 0:
            bikes[city, station_id] = (
                4
                if station_id == "1"
                else rng.choice([None, -1, 0, 0, 0, 0, 1, 3, 10, 11])
            )
        age = timedelta(
            seconds=rng.choice(
                [0] * 9 + [1, -300, -301, 1800, 3600, 3601, 7200, 86400, 86401]
            )
        )
        reported_at = rng.choice(
            [polled_at - age] * 20
            + [None, datetime(1970, 1, 1), datetime(1969, 12, 31, 23, 30)]
        )
        if (city, station_id) == ("Ville", "A1"):
            reported_at = None
        elif station_id == STATION_IDS[-1] and poll > 30:
            reported_at = at("16:00", 17)
        capacity = rng.choice([10] * 9 + [0, None])
        reading = (
            next(seqs),
            city,
            station_id,
            bikes[city, station_id],
            capacity,
            reported_at,
            polled_at,
        )
        yield from [reading] * rng.choice([0, 1, 1, 1, 1, 1, 2])


def _generate_hourly_rows(rng):
    start = datetime(2023, 12, 17, 20)
    for city, station_id in product(CITIES, STATION_IDS[:3] + STATION_IDS[-1:]):
        coverage = rng.choice([0.97, 0.97, 0.6, 0.02])
        for hour in range(31 * 24):
            in_outage = city == "ville" and 200 <= hour < 260
            minutes = [0] * (rng.random() < coverage) + [30] * (rng.random() < 0.03)
            for minute in [] if in_outage else minutes:
                bikes = rng.choice(
                    [None, -1.0, 0.0, 0.5, 1.0] + [3.0 + hour % 24 / 7] * 40 + [20.0]
                )
                bikes = (
                    {"A1": 0.1, "1": 0.0}.get(station_id, bikes)
                    if city == "Ville"
                    else bikes
                )
                capacity = rng.choice([None, 0.0, -2.0, 0.5] + [20.0] * 30)
                yield city, station_id, start + timedelta(
                    hours=hour, minutes=minute
                ), bikes, capacity
    yield "ville", "a1", datetime(1970, 1, 1), 2.0, 20.0
    yield "ville", "a1", datetime(1969, 12, 31, 22), 2.0, 20.0
    yield "ville", "unknown", at("10:00", 10), None, None
    yield from (
        ("ville", "seeded", at(time, 10), float(time[-2:]), 20.0)
        for time in ("10:10", "10:20", "12:15")
    )
    yield from (("hamlet", "1", at("05:00", day), 0.0, 5.0) for day in range(1, 16))


def _generate_daily_rows(rng):
    for city, station_id, day in product(CITIES, STATION_IDS[:3], range(-20, 16)):
        if rng.random() < (0.15 if station_id == "1" else 0.8):
            bikes = 0.1 if station_id == "A1" else rng.choice([None, *range(9)])
            yield city, station_id, at("23:00", 1) + timedelta(
                days=day
            ), bikes, rng.choice([None, 0.25, 1.5])


def _generate_forecast_responses(rng):
    ids = count()
    for run_at in (at("12:00", 16), at("00:00", 17), at("00:00", 16)):
        for _ in range(8):
            forecast = [
                {
                    "insee": rng.choice(
                        ["2A004"] * 6 + ["75", 75, "2a004", None, True]
                    ),
                    "datetime": f"2024-01-16T{rng.randint(20, 23)}:00:00"
                    + rng.choice(
                        ["Z", "+0100", "+01:00", "-04:00", "+05:30", "", "+01", " UTC"]
                    ),
                    "probarain": rng.choice([0, 49, 50, 120, -5] * 4 + INVALID_VALUES),
                }
                for _ in range(rng.randrange(10))
            ]
            yield next(ids), run_at, "ville", _make_response_body(
                rng, {"forecast": forecast + rng.choice([[], [], [None, 5]])}
            )


def _generate_weather_rows(rng, start, hours):
    for city, hour in product([*CITIES[:2], "hamlet", "silent"], range(hours)):
        if rng.random() < 0.9:
            yield city, start + timedelta(hours=hour), rng.choice(
                [None, -5, 9, 10, 49, 50, 90, 120]
            )


def write_edge_case_tables(folder, seed=0):
    """Write edge-case data for every exported table, with rows in random order."""
    rng = random.Random(seed)
    state_times = [None, datetime(1970, 1, 1), at("16:00", 17), datetime(2025, 1, 1)]
    tables = {
        "feed_registry": REGISTRY,
        "city_codes": CODES,
        "feed_responses": _generate_feed_responses(rng),
        "snapshot_messages": _generate_messages(rng),
        "station_readings": _generate_readings(rng),
        "station_hours": _generate_hourly_rows(rng),
        "station_days": _generate_daily_rows(rng),
        "station_state": [
            (*station, rng.choice(state_times), 7, None)
            for station in product(CITIES, STATION_IDS[1:])
        ],
        "forecast_responses": _generate_forecast_responses(rng),
        "weather": _generate_weather_rows(rng, at("22:00", 16), 12),
        "weather_history": _generate_weather_rows(rng, datetime(2023, 12, 18), 30 * 24),
    }
    return write_tables(
        folder,
        **{
            name: sorted(rows, key=lambda _: rng.random())
            for name, rows in tables.items()
        },
    )
