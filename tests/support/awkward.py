"""Generate small tables of edge cases that still conform to the schemas.

All data is synthetic, and the malformed strings are intentional. The data is skewed: a third of the rows
share one contributor, place, record key, node or location. Values cover the boundary conditions of every rule.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from waystone.sources.schemas import REGION_BOXES

FIRST_NAMES = [
    "Jan",
    " JAN",
    "Anna",
    "anna\t",
    "Łucja",
    "Piotr",
    "",
    " ",
    None,
    True,
    "[Ewa]",
    ["Ewa"],
    {"a": 1},
]
SURNAMES = ["Nowak"] * 5 + [
    "NOWAK\xa0",
    "Nowąk",
    "Nowakk",
    "Owak",
    "Kowak",
    "Wójcik",
    "Wojcik",
    "Bąk",
]
SURNAMES += ["  ", "", None, 7, "{x"]
BIRTHS = ["1880"] * 4 + [
    1881,
    "ok. 1883",
    "1590",
    "1800",
    "0999",
    "18??",
    "",
    None,
    [1880],
]
DEATHS = ["1945"] * 4 + [1900, "12.03.1901", "1918/1920", "1930", "1931", "1605"]
DEATHS += ["123456", "2100", "2101", "１９００", None]
AGES = [None] * 6 + [
    "17",
    18,
    " 44 ",
    "+45",
    "064",
    "65",
    "130",
    "131",
    "-1",
    "6 mies.",
    "3.0",
    "",
    "9" * 20,
]
TYPES = ["1"] * 8 + [
    "2",
    "2",
    "3",
    " 01\n",
    "+2",
    "5",
    "6",
    "9",
    "12",
    "3.0",
    "",
    "?",
    "unknown",
    None,
]
PLACES = ["Łąka"] * 4 + [
    " ŁĄKA\t",
    "łąka",
    "Laka",
    "Wola",
    "Wola <&> 'Duża'",
    "\x85",
    "",
    None,
]
ADDRESSES = [
    "ul. Długa 1",
    "UL. DŁUGA 12 ",
    "ul. Dluga 1",
    'Rynek &amp; "2"',
    "🕯 3",
    " ",
    None,
]
NOTES = [
    "stary krzyż",
    "Stary  KRZYŻ\nz\xa0drewna",
    "krzyż, krzyż",
    "kamień",
    "\t",
    "",
    None,
]
YEARS = ["1905", "ok. 1905", "1890-1895", "XIX w.", " 1900 ", "", None]
CREATORS = (
    ["u1"] * 6
    + ["U1", "u1 ", "", " ", None]
    + [f"u{number}" for number in range(2, 16)]
)
MALFORMED_LISTS = [
    None,
    "[]",
    " [ ] ",
    "",
    "null",
    '{"LastName":"Nowak"}',
    '[{"LastName":"Now',
    "[{'LastName':'Nowak'}]",
]
MALFORMED_LISTS += ['[{"LastName":"Nowak"}] and more', '[{"LastName":"Nowak"}],[1]']
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "0000-00-00 00:00:00",
    "2025-06-31 10:00:00",
    " 2025-07-02 10:00:00",
    "2025-07-02",
]
MALFORMED_TIMESTAMPS += [
    f"2025-07-02 {time}"
    for time in ("10:00:00Z", "24:00:00", "10:00:00.1234567", "10:00:00\n")
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>Busy</html>",
    "[]",
    '{"elements":[{"id":1',
    '{"elements":[{"id":1}]} {}',
]
EDGE_CASE_POINTS = [
    (None, "20"),
    (" ", "20"),
    ("50,1", "20,2"),
    ("20.2", "50.1"),
    ("20,2", "50.1"),
    ("NaN", "NaN"),
]
EDGE_CASE_POINTS += [
    ("1e999", "1"),
    ("95", "20"),
    ("50°N", "20"),
    ("0", "-0"),
    ("0", "0"),
    ("5.01E+1", "\t20."),
]
EDGE_CASE_POINTS += [(".0001", "-.00000004"), ("-33.5", "151")]
EDGE_CASE_POINTS += [
    ("0", "179.9999"),
    ("0", "-179.9999"),
    ("0", "180"),
    ("89.9999", "0"),
    ("89.9999", "180"),
    ("90", "17"),
]

BOXES = [
    ("malopolskie", 49.2, 19.1, 50.5, 21.5, 1, True),
    ("swietokrzyskie", 50.2, 19.8, 51.4, 21.6, 2, True),
    ("equal_priority", 50.9, 19.0, 51.6, 20.5, 2, True),
    ("inactive", 49.0, 19.9, 50.05, 24.0, 0, False),
]
RUN_DATES = [date(2025, 7, 1), date(2025, 7, 2), date(2025, 7, 3)]
LOGGED_CURSOR = datetime(2025, 6, 29, tzinfo=UTC)


class EdgeCaseTableGenerator:
    """Generate edge-case rows deterministically for a given seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        # Include keys that differ only in case or whitespace, and two that sort differently in UTF-16.
        self.uids = [
            "a",
            "A",
            "a ",
            "10",
            "9",
            "<b>",
            "ｚ",
            "🕯",
            *(f"r{number:03d}" for number in range(232)),
        ]

    def build(self) -> dict[str, list[dict]]:
        """Return the generated rows for all tables, keyed by table name."""
        return {
            "registry_objects": [
                self._stored(self._document(uid)) for uid in self.uids
            ],
            "registry_object_changes": self._changes(self._document, 150),
            "registry_census": [
                self._stored(self._page(uid)) for uid in self.uids[:40]
            ],
            "registry_census_changes": self._changes(self._page, 40),
            "osm_objects": self._with_copies([self._stored_node() for _ in range(130)]),
            "osm_elements": self._with_copies(
                [
                    self._element(number, element_type)
                    for number in range(20, 130)
                    for element_type in self._kinds()
                ]
            ),
            "osm_responses": self._with_copies(
                [self._response(number) for number in range(50)]
            ),
            "osm_sync_log": [
                {
                    "osm_base_timestamp": LOGGED_CURSOR + timedelta(offset),
                    "run_at": LOGGED_CURSOR.replace(hour=hour),
                }
                for offset, hour in ((0, 5), (-1, 5), (1, 4))
            ],
            "region_boxes": [dict(zip(REGION_BOXES.names, box)) for box in BOXES],
            "duplicate_reviews": [self._review(number) for number in range(400)],
        }

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 6)
        return self.random.sample(rows, len(rows))

    def _point(self) -> tuple[float, float]:
        """Return a point at or near a hotspot, on a line at 40 m steps, on a bounding box edge or anywhere in the region."""
        uniform = self.random.uniform
        lat, lon = self.pick(
            [
                (50.0, 20.0),
                (50.0, 20.0 + self.pick((0, 0, -0.0002, 0.0002))),
                (50 + uniform(-0.0007, 0.0007), 20 + uniform(-0.001, 0.001)),
                (50.3 + 0.00036 * self.random.randrange(20), 20.5),
                self.pick(
                    [
                        (49.2, 19.1),
                        (50.5, 21.5),
                        (51.0, 20.0),
                        (uniform(49, 52), uniform(19, 22)),
                    ]
                ),
                (uniform(49, 52), uniform(19, 22)),
            ]
        )
        return round(lat, 7), round(lon, 7)

    def _list(self, make_entry) -> str | None:
        if self.random.random() < 0.2:
            return self.pick(MALFORMED_LISTS)
        invalid_entries = [
            None,
            3,
            '{"LastName":"Nowak"}',
            [{"LastName": "Nowak"}],
            {},
            {"lastname": "Nowak"},
        ]
        length = self.random.randrange(1, 7)
        entries = [
            make_entry() if self.random.random() < 0.9 else self.pick(invalid_entries)
            for _ in range(length)
        ]
        return json.dumps(
            entries + entries[: self.random.randrange(2)],
            ensure_ascii=self.random.random() < 0.5,
        )

    def _member(self) -> dict:
        relation = self.pick(["head", "spouse", " child", "CHILD", "", None])
        names = {"FirstName": self.pick(FIRST_NAMES), "LastName": self.pick(SURNAMES)}
        return {**names, "Age": self.pick(AGES), "Relation": relation}

    def _person(self) -> dict:
        if self.random.random() < 0.4:
            # Draw from one small family so that the same people appear in many documents.
            first_name = self.pick(
                ["Jan", "Jan", "Anna", "Piotr", "Łucja", "Zofia", "Adam"]
            )
            return {
                "FirstName": first_name,
                "LastName": "Nowak",
                "BirthYear": "1880",
                "DeathYear": "1945",
            }
        extra_fields = {
            "MaidenName": self.pick(["", None, "Lis", "LIS ", "Kot"]),
            "AddInfo": self.pick(NOTES),
        }
        return {
            **self._member(),
            "BirthYear": self.pick(BIRTHS),
            "DeathYear": self.pick(DEATHS),
            **extra_fields,
        }

    def _record(self, uid: str) -> dict:
        lat, lon = (
            self.pick(EDGE_CASE_POINTS)
            if self.random.random() < 0.3
            else map(str, self._point())
        )
        common_fields = {
            "CreateUserID": self.pick(CREATORS),
            "Place": self.pick(PLACES),
            "Signature": self.pick(["F1/2", "", None]),
        }
        return {
            "_uid": uid,
            "_id": self.random.randrange(10**6),
            "GeoLat": lat,
            "GeoLon": lon,
            **common_fields,
        }

    def _document(self, uid: str) -> dict:
        text_fields = {
            "Address": self.pick(ADDRESSES),
            "AdditionalInfo": self.pick(NOTES),
            "Year": self.pick(YEARS),
        }
        record = {**self._record(uid), **text_fields}
        return {
            **record,
            "CustomDocumentTypeID": self.pick(TYPES),
            "Persons": self._list(self._person),
        }

    def _page(self, uid: str) -> dict:
        years = ["1898", "1900", "1925", "1946", "?"]
        return {
            **self._record(uid),
            "Year": self.pick(years),
            "FamilyInfo": self._list(self._member),
        }

    def _stored(self, record: dict) -> dict:
        # The third value falls in the Europe/Warsaw daylight saving time gap.
        timestamps = [
            None,
            datetime(2021, 1, 31, 23, 59),
            datetime(2025, 3, 30, 2, 30),
            datetime(2025, 6, 30, 1, 0, 0, 5),
        ]
        return {
            **record,
            "_createdAt": self.pick(timestamps),
            "_updatedAt": self.pick(timestamps),
        }

    def _stamp(self, run_date: date) -> str | None:
        """Return a timestamp string, always stale or malformed on day two. 30-minute steps hit the session gap limit."""
        stale_timestamps = [
            "2025-03-30 02:30:00",
            "2025-06-30T01:00:00.000005",
            "2025-03-30 03:00:00.0",
            self.pick(MALFORMED_TIMESTAMPS),
        ]
        if run_date == RUN_DATES[1] or self.random.random() < 0.3:
            return self.pick(stale_timestamps)
        day_start = datetime(2025, 6, 30, 1) + (run_date - RUN_DATES[0])
        timestamp = day_start + timedelta(minutes=30 * self.random.randrange(14))
        return (timestamp + timedelta(microseconds=self.pick((0, 0, 1)))).isoformat(
            self.pick(" T")
        )

    def _changes(self, make_record, count: int) -> list[dict]:
        changes = []
        for change_id in range(count):
            uid = self.pick(
                ["a", self.pick(self.uids[:50]), f"new{self.random.randrange(15)}"]
            )
            run_date = self.pick(RUN_DATES)
            timestamps = {
                "_createdAt": self._stamp(run_date),
                "_updatedAt": self._stamp(run_date),
            }
            tags = {
                "extraTags": self.pick(
                    [None, [], ["a", "ż"], ['"quoted" \\ /', None, "line\nbreak", "🕯"]]
                )
            }
            changes.append(
                {
                    **make_record(uid),
                    **timestamps,
                    **tags,
                    "change_id": change_id,
                    "run_date": run_date,
                }
            )
        return self._with_copies(changes)

    def _osm_id(self) -> int | None:
        return self.pick(
            [None, 30, 30, *(self.random.randrange(140) for _ in range(6))]
        )

    def _tags(self) -> dict:
        historic = self.pick(
            ["wayside_cross"] * 4
            + ["wayside_shrine", "Wayside_Cross", "memorial", None]
        )
        description = self.pick([None, None, "", " stary "])
        return {
            "historic": historic,
            "description": description,
            "start_date": self.pick([None, "1900"]),
        }

    def _region(self) -> str:
        return self.pick(
            ["malopolskie"] * 4
            + ["swietokrzyskie", "swietokrzyskie", "inactive", "Malopolskie"]
        )

    def _instant(self) -> datetime | None:
        return self.pick(
            [
                None,
                *(
                    LOGGED_CURSOR + timedelta(microseconds=offset)
                    for offset in (-1, 0, 1, 1)
                ),
            ]
        )

    def _stored_node(self) -> dict:
        edge_case_points = [(None, 20.0), (95.0, 20.0), (0.0, -180.0)]
        lat, lon = (
            self.pick(edge_case_points) if self.random.random() < 0.1 else self._point()
        )
        tags = self._tags()
        node = {
            "osm_id": self._osm_id(),
            "osm_type": "node",
            "historic_type": tags.pop("historic"),
        }
        return {
            **node,
            "lat": lat,
            "lon": lon,
            **tags,
            "voivodeship": self._region(),
            "fetched_at": self._instant(),
        }

    def _kinds(self) -> list[str]:
        return self.pick([["node"], ["node"], ["node", "way"], ["relation"]])

    def _element(self, element_id: int, element_type: str) -> dict:
        lat, lon = self._point() if self.random.random() < 0.9 else (None, None)
        tags = [
            {"key": key, "value": value}
            for _ in range(2)
            for key, value in self._tags().items()
        ]
        tags = self.pick(
            [tags] * 5 + [[None, {"key": None, "value": "x"}, *tags], [], None]
        )
        return {
            "id": element_id,
            "type": element_type,
            "lat": lat,
            "lon": lon,
            "tags": tags,
            "edited_at": self._instant(),
        }

    def _response(self, response_id: int) -> dict:
        """Generate an OSM response. Day two has no elements, and day three has no valid snapshot timestamp."""
        run_date = self.pick(RUN_DATES)
        elements = []
        for _ in range(0 if run_date == RUN_DATES[1] else self.random.randrange(8)):
            lat, lon = self._point()
            element = {
                "type": "node",
                "id": self._osm_id(),
                "lat": self.pick([lat, lat, str(lat), "n/a"]),
                "lon": lon,
            }
            elements.append(
                self.pick(
                    [{**element, "tags": self._tags()}] * 6 + [element, {}, None, 5]
                )
            )
        has_valid_timestamp = run_date != RUN_DATES[2]
        snapshot_time = (
            f"{run_date}T02:{response_id:02d}:00Z"
            if has_valid_timestamp
            else self.pick(["", "2025-07-03 02:00:00"])
        )
        body = json.dumps(
            {"osm3s": {"timestamp_osm_base": snapshot_time}, "elements": elements}
        )
        return {
            "response_id": response_id,
            "run_date": run_date,
            "voivodeship": self._region(),
            "fetched_at": LOGGED_CURSOR + timedelta(days=self.random.randrange(2, 5)),
            "body": self.pick(
                [body] * 8
                + ["{}", self.pick(MALFORMED_BODIES), self.pick(MALFORMED_BODIES)]
            ),
        }

    def _review(self, review_id: int) -> dict:
        pair = dict(
            zip(("record_uid_a", "record_uid_b"), self.random.sample(self.uids[:60], 2))
        )
        reviewed_at = self.pick(
            [None, datetime(2024, 12, 31, 23, 59), datetime(2025, 1, 1)]
        )
        is_duplicate = self.pick([True, False, None])
        return {
            "review_id": review_id,
            **pair,
            "reviewed_at": reviewed_at,
            "is_duplicate": is_duplicate,
        }
