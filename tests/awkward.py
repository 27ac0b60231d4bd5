"""Generators for small input tables in which nearly every value is an edge case.

All data is synthetic, and the malformed JSON, CSV and WKT are intentional.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_tables

HOT_WELL_API = "0420000000"
EDGE_CASE_API_NUMBERS = [
    None,
    "",
    "0000000000",
    "042",
    " 0420000001",
    "0420000002\n",
    "042-0000003",
    "٠٤٢٠٠٠٠٠٠٤",
    "420000005",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "ALDER",
    "alder ",
    " AL  DER",
    'say "A", B',
    "ÓRÉ",
    "ORE",
    "a\\b",
    "two\nlines",
    "cr\r\nlf",
    "🛢 1",
]
COUNTIES = ["TARNOVALE"] * 6 + [
    "tarnovale ",
    "EAST",
    None,
    "",
    "../UP",
    "N/A",
    "O'ÑU",
    "X" * 300,
]
EDGE_CASE_COORDINATES = [
    (None, 36.0),
    (math.nan, 36.0),
    (-97.5, math.inf),
    (0.0, 0.0),
    (-0.0, -1e-9),
    (36.0, -97.5),
    (97.5, 36.0),
    (2854041.6, 746348.6),
    (179.99995, 60.0),
    (-179.99995, 60.0),
    (10.0, 89.99999),
    (-97.0, 36.5),
    (-98.0, 35.0),
]
START = datetime(2024, 3, 10, 1, 30)


class _RecordGenerator(random.Random):
    def well(self) -> tuple[str | None, float | None, float | None]:
        """Return an API number and jittered well coordinates. One hot well accounts for about a third of rows."""
        serial = 0 if self.random() < 1 / 3 else self.randrange(1, 70)
        api_number = (
            self.choice(EDGE_CASE_API_NUMBERS)
            if self.random() < 0.1
            else f"{self.choice([42] * 9 + [77]):03d}{serial:07d}"
        )
        if self.random() < 0.1:
            return api_number, *self.choice(EDGE_CASE_COORDINATES)
        jitter = self.choice([0, 0, 1e-4, 1e-3, 2e-2]) * self.random()
        return (
            api_number,
            round(-97.5 + serial // 7 * 0.013 + jitter, 6),
            round(36 + serial % 7 * 1.9e-4 - jitter, 6),
        )

    def time(self) -> datetime:
        """Return a timestamp. Values often tie or are exactly 30 minutes, 1 day or 30 days apart, and skip some months."""
        days = self.choice([0, 0, 1, 30, 31, 205, 238])
        microseconds = self.choice([0, 0, 0, 1])
        return START + timedelta(
            days=days, minutes=30 * self.randrange(5), microseconds=microseconds
        )

    def texts(self, *field_names: str) -> dict:
        return {name: self.choice(EDGE_CASE_TEXTS) for name in field_names}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return self.sample(
            rows + self.choices(rows, k=10) + [rows[0]] * 50, len(rows) + 60
        )

    def occ(self) -> dict:
        api_number, lon, lat = self.well()
        location = {
            "api": api_number,
            "sh_lat": lat,
            "sh_lon": lon,
            "county": self.choice(COUNTIES),
        }
        return location | self.texts("operator", "well_name", "well_num", "wellstatus")

    def env(self) -> dict:
        api_number, lon, lat = self.well()
        location = {
            "API_UWI_Unformatted": api_number,
            "Latitude": lat,
            "Longitude": lon,
            "County": self.choice(COUNTIES),
        }
        state = {"StateProvince": self.choice(["CQ", "CQ", "cq", None])}
        return (
            location
            | state
            | self.texts("ENVOperator", "WellName", "WellNumber", "ENVWellStatus")
        )

    def sp(self) -> dict:
        api_number, lon, lat = self.well()
        full_api = api_number and api_number + self.choice(["0000", "0000", "0100", ""])
        regulatory_api = self.choice([api_number, api_number, None, self.well()[0]])
        location = {
            "API": full_api,
            "Regulatory API": regulatory_api,
            "Latitude": lat,
            "Longitude": lon,
        }
        county = {"County Name": self.choice(COUNTIES)}
        return (
            location
            | county
            | self.texts("Current Operator", "Lease Name", "Well Num", "Final Status")
        )

    def headers(self, make_record) -> list[dict]:
        spud_dates = [None, date(1899, 12, 31), date(1990, 1, 1), date(2019, 12, 31)]
        rows = [
            {
                name.lower().replace(" ", "_"): value
                for name, value in make_record().items()
            }
            for _ in range(220)
        ]
        return self.with_copies(
            [
                row | {"record_id": i, "spuddate": self.choice(spud_dates)}
                for i, row in enumerate(rows)
            ]
        )

    def members(self, record: dict) -> dict:
        """Simulate schema drift in a feed by randomly dropping fields, adding fields and stringifying floats."""
        stringify_floats = self.random() < 0.3
        return {
            name: (
                str(value)
                if isinstance(value, float)
                and (stringify_floats or not math.isfinite(value))
                else value
            )
            for name, value in record.items()
            if self.random() < 0.95
        } | self.choice(
            [
                {},
                {},
                {
                    "COUNTY": 1,
                    "line_id": [1],
                    "a.b": {"": None},
                    "a": {"b": {"": True}},
                },
            ]
        )

    def line(self, document: dict) -> str | None:
        text = json.dumps(document, ensure_ascii=self.random() < 0.5)
        edge_cases = [
            None,
            "",
            "null",
            "{}",
            text[:-1],
            text + "x",
            text + text,
            f"[{text}]",
            "{'a': 1}",
            f" {text}\n",
        ]
        return self.choice(edge_cases) if self.random() < 0.12 else text

    def pages(self) -> list[dict]:
        pages = []
        for pull_id in range(40):
            offset = 0
            num_pages = 30 if pull_id < 2 else self.randrange(1, 5)
            for page_index in range(num_pages):
                page_size = self.randrange(1, 4)
                num_features = (
                    self.randrange(page_size)
                    if page_index == num_pages - 1
                    else page_size
                )
                response = {
                    "features": [
                        {"attributes": self.members(self.occ())}
                        for _ in range(num_features)
                    ],
                    "error": None,
                }
                page = {
                    "pull_id": pull_id,
                    "county": self.choice(["TARNOVALE", "../UP", ""]),
                    "fetched_at": self.time(),
                }
                valid_page = page | {
                    "result_offset": offset,
                    "page_size": page_size,
                    "body": json.dumps(response),
                }
                error_page = valid_page | {
                    "body": self.line({"error": {"code": 500}}),
                    "fetched_at": self.time(),
                }
                misaligned_page = error_page | {
                    "result_offset": offset + 1 if page_size > 1 else -1
                }
                failure_cases = [
                    [],
                    [valid_page, error_page],
                    [valid_page | {"page_size": 0}],
                    [valid_page | {"body": self.line(response)}],
                ]
                pages += self.choice(
                    failure_cases
                    if pull_id >= 2 and self.random() < 0.3
                    else [[valid_page], [valid_page, misaligned_page]]
                )
                offset += page_size
        return [page | {"page_id": i} for i, page in enumerate(pages)]

    def report(self) -> str:
        records = [
            self.sp()
            | {"Depth (ft).": self.choice([5, "", "1e3"]), "api": "2024-02-29"}
            for _ in range(9)
        ]
        header = self.sample(list(records[0]), self.randrange(7, 12))
        rows = [
            [record[name] for name in header]
            for record in records[: self.randrange(10)]
        ]
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n"]))
        writer.writerows(
            [
                header,
                *(
                    self.choice([row] * 6 + [row[:3], [*row, "surplus"], []])
                    for row in rows
                ),
            ]
        )
        return self.choice(
            [buffer.getvalue()] * 6
            + ["", "\ufeff" + buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
        )

    def revision(self) -> dict:
        api_number, lon, lat = self.well()
        return self.texts("operator", "well_name", "well_status") | {
            "vendor": self.choice(["ENV", "OCC", "SP"] * 3 + ["AUX"]),
            "uwi_10": api_number,
            "is_deleted": self.random() < 0.1,
            "longitude": lon,
            "latitude": lat,
            "srid": self.choice([4326] * 8 + [4267] * 3 + [4276, None]),
            "revised_at": self.time(),
            "received_at": self.time(),
        }

    def check(self) -> dict:
        api_number, lon, lat = self.well()
        wkt_templates = ["POINT({} {})"] * 8 + [
            " point\t( {}\n{} )\r\n",
            "POINT({}, {})",
            "MULTIPOINT({} {})",
            "POINT({} {} 1)",
        ]
        wkt = self.choice(wkt_templates).format(lon, lat)
        return {
            "uwi_10": api_number,
            "check_method": self.choice(["GPS", "GPS", "gps", None]),
            "geom_wkt": wkt,
        }

    def document(self) -> dict:
        api_number, lon, lat = self.well()
        lon, lat = (
            value if value is None or math.isfinite(value) else 1e30
            for value in (lon, lat)
        )
        dates = [
            None,
            "",
            "n/a",
            "2019-02-30",
            " 2020-02-29 ",
            "2024-03-10T02:30:00.5",
            "2024-01-01 24:00:00",
            "1500-01-01",
        ]
        return {
            "repo_id": self.choice(
                [None, "", "main", "main", *(f"repo-{i}" for i in range(40))]
            ),
            "uwi": self.choice(
                [
                    {
                        "uwi": api_number
                        and api_number + self.choice(["", "00", "-0100"]),
                        "wsn": 1,
                    }
                ]
                * 9
                + [None]
            ),
            "locat": {"lon": lon, "lat": lat},
            "bhloc": self.choice([None, {"lon": -97.49, "lat": 36.01}]),
            "well": {
                "chgdate": self.choice(dates),
                **self.texts("operator", "leasename", "label"),
            },
            "zdata": {
                name: self.choice([None, 0.0, 9000.0, 9.9e29, -1e30, 1e31])
                for name in ("td", "cumoil", "wtrdepth")
            },
        }


def _make_county(code: str, name: str, *vertices: tuple[float, float]) -> dict:
    ring = [
        {"lon": float(lon), "lat": float(lat)} for lon, lat in [*vertices, vertices[0]]
    ]
    return {
        "county_code": code,
        "county_name": name,
        "state_code": "CQ",
        "boundary": ring,
    }


TWO_COUNTIES = [
    _make_county(
        "042",
        "TARNOVALE",
        (-98, 35),
        (-97.45, 35),
        (-97.48, 36),
        (-97, 36.5),
        (-98, 37),
    ),
    _make_county("007", "EAST", (-97.45, 35), (-96, 35), (-97, 36.5), (-97.48, 36)),
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    generator = _RecordGenerator(seed)
    return write_tables(
        output_dir,
        counties=TWO_COUNTIES,
        occ_headers=generator.headers(generator.occ),
        env_headers=generator.headers(generator.env),
        sp_headers=generator.headers(generator.sp),
        occ_pages=generator.pages(),
        env_records=[
            {
                "line_id": i,
                "fetched_at": generator.time(),
                "json_text": generator.line(generator.members(generator.env())),
            }
            for i in range(200)
        ],
        sp_files=[
            {
                "file_id": i,
                "file_name": f"../é {generator.randrange(40)}.csv",
                "landed_at": generator.time(),
                "csv_text": generator.report(),
            }
            for i in range(-2, 50)
        ],
        header_revisions=generator.with_copies(
            [generator.revision() | {"revision_id": i} for i in range(700)]
        ),
        field_checks=[
            generator.check() | {"check_id": i, "checked_at": generator.time()}
            for i in range(200)
        ],
        well_docs=[
            generator.document() | {"doc_id": i, "exported_at": generator.time()}
            for i in range(300)
        ],
        well_json_lines=[
            {
                "line_id": i,
                "file_name": "wells.json",
                "landed_at": generator.time(),
                "json_text": generator.line(generator.document()),
            }
            for i in range(300)
        ],
        occ_headers_later=generator.headers(generator.occ),
        env_headers_later=generator.headers(generator.env),
        sp_headers_later=generator.headers(generator.sp),
    )
