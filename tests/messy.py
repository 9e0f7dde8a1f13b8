"""Generate random input tables dense with edge cases. All data, including the corruption, is synthetic.

Values are drawn from small pools to produce duplicate keys, tied versions and one hot key per key type.
The raw tables exclude only values that would legitimately fail staging.
"""

import json
import random
from codecs import BOM_UTF8
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.samples import add_file

START = datetime(2026, 12, 18, tzinfo=UTC)
DAYS = 16
ABSENT = object()
NULL_LIKE_VALUES = [ABSENT, None, {"label": "x"}, [], [1]]
EDGE_CASE_NAMES = [
    "",
    " ",
    "[withheld]",
    "{}",
    "{{a",
    'say "[x]"',
    "Ünï\n😀",
    "\uffff",
    "null",
    7,
    True,
]

MEASURES = ("temperature_2m", "precipitation", "wind_speed_10m", "relative_humidity_2m")
SNAKE_CASE = {"Entities": "entity", "StopTimeUpdates": "stop_time_update"}
RENAMES = {
    "status_description": "case_state",
    "agency_responsible": "handled_by",
    "neighborhoods_sffind_boundaries": "area_name",
    "source": "intake",
}
NAMES = {
    "status_description": ["Open", "Closed", "CLOSED", "Closed ", "Reopened"],
    "agency_responsible": ["Roads", "Parks", "Noise"],
    "service_name": ["Pothole", "Tree", "Música"],
    "address": ["1 Main St", "2 Side St", "3 Far Rd"],
    "neighborhoods_sffind_boundaries": ["North", "NORTH", "South", "South ", "Éast"],
    "source": ["App", "Phone"],
}
DOCUMENTED_FIELDS = [
    ("weather", "hourly.time[]", "string"),
    ("weather", "current_weather.temperature", "number"),
    *(("weather", f"hourly.{key}[]", "number") for key in MEASURES),
    ("transit", "Entities[].TripUpdate.Timestamp", "number"),
    ("transit", "Entities[].TripUpdate.StopTimeUpdates[].StopId", "string"),
    *(
        ("transit", f"Entities[].TripUpdate.Trip.{key}", "string")
        for key in ("TripId", "RouteId")
    ),
    ("transit", "Entities[].TripUpdate.StopTimeUpdates[].Arrival.Delay", "number"),
    ("transit", "Entities[].TripUpdate.StopTimeUpdates[].Departure.Delay", "number"),
    *(
        ("incidents", f"[].{key}", "string")
        for key in ("service_request_id", "requested_datetime", "lat", "long")
    ),
    *(("incidents", f"[].{key}", "string") for key in NAMES),
]


class MessyDataGenerator(random.Random):
    def odd(self, default: object, *edge_cases: object, rate: float = 0.1) -> object:
        """Return an edge case or null-like value with probability ``rate``, otherwise ``default``."""
        return (
            self.choice([*edge_cases, *NULL_LIKE_VALUES])
            if self.random() < rate
            else default
        )

    def skewed(self, pool: list) -> object:
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def name(self, pool: list) -> object:
        return self.odd(self.skewed(pool), *EDGE_CASE_NAMES)

    def moment(self) -> datetime:
        """Return a random timestamp near midnight, so that runs, intervals and groups cross date boundaries."""
        return START + timedelta(
            days=self.randrange(DAYS), minutes=15 * self.randint(-8, 8)
        )

    def weather(self, now: datetime) -> dict:
        hours = [
            now.replace(hour=0, minute=0) + timedelta(hours=offset)
            for offset in range(self.choice([0, 30, 48]))
        ]
        hourly = {
            "time": [
                self.odd(f"{hour:%Y-%m-%dT%H:%M}", f"{hour:%Y-%m-%dT%H}:30", rate=0.02)
                for hour in hours
            ]
        }
        rate = self.choice([0, 0, 0, 0.1])
        for key in MEASURES:
            length = len(hours) + self.choice([0, 0, 0, -3, 3])
            values = [self.choice([0, 0, 0.25, 2.5, 7, -1.5]) for _ in range(length)]
            hourly[key] = self.odd(
                [self.odd(value, str(value), rate=rate) for value in values],
                "x",
                rate=0.05,
            )
        current = {
            "temperature": self.odd(self.randint(0, 9) / 2, "3.5", "mild"),
            "weathercode": self.odd(3, 2.5, "4"),
        }
        return {
            "current_weather": self.odd(current),
            "hourly": self.odd(hourly, 5, rate=0.05),
        }

    def transit(self, now: datetime) -> dict:
        def make_stop(time: int, sequence: int) -> dict:
            delay = self.odd(
                self.choice([-61, -60, 0, 300, 301, 900, 901]),
                "12",
                "late",
                "",
                1.5,
                12.0,
                2**63,
            )
            arrival = {
                "Delay": delay,
                "Time": self.odd(
                    time + 60 * (sequence % 8) + self.choice([-1, 0, 120]), "soon"
                ),
            }
            return {
                "StopSequence": self.odd(sequence, str(sequence), 0.5, rate=0.05),
                "StopId": self.name(
                    [f"s{(sequence + offset) % 12}" for offset in range(3)]
                ),
                "Arrival": self.odd(arrival, "x", rate=0.03),
                "Departure": self.odd(None, {"Delay": 7}, {"Delay": "held"}, rate=0.3),
            }

        def make_entity() -> dict:
            time = int(now.timestamp()) - self.choice(
                [0, 0, 1, 900, 1800, 1801, 3600, 86400, -900]
            )
            first_seq = self.choice([0, 0, 2, -2, 1022])
            ids = {
                "TripId": self.name(["t1", "t2", "t3", "t4", "s1"]),
                "RouteId": self.name(["7T", "7t", "07T", "9"]),
                "DirectionId": self.odd(self.randrange(2), "1"),
                "StartDate": self.odd(f"{now:%Y%m%d}"),
            }
            update = {
                "Trip": self.odd(ids, rate=0.03),
                "Timestamp": self.odd(time, str(time), 0),
                "StopTimeUpdates": self.odd(
                    [
                        self.odd(make_stop(time, first_seq + n), 5, rate=0.02)
                        for n in range(5)
                    ],
                    "[{}]",
                ),
            }
            return {"Id": self.name(["e1"]), "TripUpdate": self.odd(update, rate=0.03)}

        entities = [
            self.odd(make_entity(), "x", rate=0.03) for _ in range(self.randrange(7))
        ]
        payload = {"Entities": self.odd(entities, make_entity())}
        if self.random() < 0.15:
            payload = _restyle_keys(payload) | self.choice(
                [{}, {}, {"Entities": None}, {"Entities": []}]
            )
        return payload

    def incidents(self, now: datetime) -> list:
        def make_record() -> dict:
            requested_at = now - timedelta(
                days=self.choice([0, 0, 0, 1, 9]), minutes=self.choice([0, 30, 60, 61])
            )
            updated_at = f"{requested_at + timedelta(hours=self.randint(-2, 90)):%Y-%m-%dT%H:%M:%S}"
            fields = {key: self.name(pool) for key, pool in NAMES.items()} | {
                "service_request_id": self.name([str(number) for number in range(400)]),
                "requested_datetime": self.odd(
                    f"{requested_at:%Y-%m-%dT%H:%M:%S}{self.choice(['', '.000', '.250'])}"
                ),
                "updated_datetime": self.odd(updated_at, "yesterday", f"{updated_at}Z"),
                "lat": self.odd(
                    f"{self.gauss(35, 0.0003):.7f}", 35.0001, "35,2", "unknown", "NaN"
                ),
                "long": self.odd(f"{self.gauss(-128, 0.0003):.7f}", "", "-128.5"),
            }
            for key, new_key in RENAMES.items():
                if self.random() < 0.08:
                    fields[new_key] = fields.pop(key)
            return fields | (
                {"ward": self.choice(["1", "North"])} if self.random() < 0.1 else {}
            )

        return [
            self.odd(make_record(), 7, '{"service_request_id": "9"}', rate=0.04)
            for _ in range(self.randrange(14))
        ]

    def payload(self, feed: str, now: datetime) -> str:
        text = json.dumps(
            _without_absent(getattr(self, feed)(now)), ensure_ascii=self.random() < 0.5
        )
        malformed = [
            text[:-1],
            text[: len(text) // 2],
            f"{text} x",
            text.replace('"', "'"),
            "",
        ]
        return (
            self.choice([*malformed, "null", '"x"', "{}", "[]"])
            if self.random() < 0.12
            else text
        )

    def snapshots(self, feed: str, count: int) -> list[tuple]:
        times = [
            self.moment() + timedelta(microseconds=self.choice([0, 0, 1, 999_999]))
            for _ in range(count)
        ]
        rows = [(time, feed, self.payload(feed, time)) for time in times]
        return (
            rows
            + self.sample(rows, 5)
            + [(self.moment(), feed, text) for _, _, text in self.sample(rows, 5)]
        )

    def response(self, response_id: int) -> tuple:
        feed = self.choice(["weather", "transit", "incidents"])
        time = self.moment()
        body = self.choice([b"", b"", BOM_UTF8]) + self.payload(feed, time).encode()
        body = self.choice(
            [
                None,
                b"\xff" + body,
                BOM_UTF8 * 2 + body,
                "é😀".encode() * 400,
                *[body] * 16,
            ]
        )
        status = self.choice([None, 204, 500, *[200] * 15])
        fetched_at = time + timedelta(microseconds=self.choice([0, 1, -1]))
        feed = self.choice([feed] * 12 + ["Weather", "a b/c", ""])
        return (
            response_id,
            feed,
            self.randrange(25),
            time,
            self.randint(1, 3),
            fetched_at,
            status,
            body,
        )

    def offered_row(self) -> tuple:
        feed = self.choice(["weather", "transit", "incidents"])
        time = self.moment()
        text = self.payload(feed, time)
        for valid, invalid in (
            ("0.25", '"mild"'),
            ("T01:00", "T24:00"),
            (".250", ".250Z"),
            ('00, "Stop', '00.5, "Stop'),
        ):
            text = text.replace(valid, invalid, self.randrange(2))
        fields = [
            None if self.random() < 0.05 else value for value in (time, feed, text)
        ]
        return self.randrange(15), self.choice([feed] * 9 + ["other"]), *fields

    def provider_row(self, row_id: int) -> dict:
        requested_at = START + timedelta(
            days=self.skewed([19, *range(-70, 21)]), seconds=self.random() * 86400
        )
        fields = {key: self.skewed(pool) for key, pool in NAMES.items()} | {
            "service_request_id": self.skewed(["", *map(str, range(500))]),
            "requested_datetime": requested_at,
            "updated_datetime": requested_at + timedelta(hours=self.randint(-30, 200)),
            "status_notes": self.choice(list(map(str, EDGE_CASE_NAMES))),
            "lat": self.choice(
                [f"{self.gauss(0, 0.003):.5f}"] * 9 + ["0", "91", "unknown"]
            ),
            "long": self.choice([f"{self.gauss(0, 0.003):.5f}"] * 9 + ["0", ""]),
        }
        return {key: value for key, value in fields.items() if self.random() > 0.05} | {
            "row_id": row_id
        }


def write_messy_tables(data_dir: Path, seed: int) -> None:
    """Write all input tables, splitting each of the larger ones across two files."""
    generator = MessyDataGenerator(seed)
    row_ids = {
        *range(-150, 300),
        *(generator.randrange(-(2**63), 2**63) for _ in range(300)),
    }
    tables = {
        "raw_weather": generator.snapshots("weather", 90),
        "raw_transit": generator.snapshots("transit", 200),
        "raw_incidents": generator.snapshots("incidents", 120),
        "feed_responses": [
            generator.response(response_id) for response_id in range(120)
        ],
        "append_batches": [generator.offered_row() for _ in range(80)],
        "provider_requests": [
            generator.provider_row(row_id) for row_id in sorted(row_ids)
        ],
    }
    for name, rows in tables.items():
        add_file(data_dir, name, rows[::2])
        add_file(data_dir, name, rows[1::2])
    add_file(data_dir, "expected_fields", DOCUMENTED_FIELDS)


def _without_absent(value: object) -> object:
    if isinstance(value, dict):
        return {
            key: _without_absent(member)
            for key, member in value.items()
            if member is not ABSENT
        }
    if isinstance(value, list):
        return [
            None if element is ABSENT else _without_absent(element) for element in value
        ]
    return value


def _restyle_keys(value: object) -> object:
    def to_snake_case(key: str) -> str:
        return SNAKE_CASE.get(key) or "".join(
            f"_{c.lower()}" if c.isupper() else c for c in key
        ).lstrip("_")

    if isinstance(value, dict):
        return {
            to_snake_case(key): _restyle_keys(member) for key, member in value.items()
        }
    return (
        [_restyle_keys(element) for element in value]
        if isinstance(value, list)
        else value
    )
