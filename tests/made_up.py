"""Generators for small test tables with many edge cases. All rows, including the malformed ones, are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickloom.queries.dataset import TABLE_SCHEMAS
from clickloom.schemas import SOURCE_COLUMNS

# Visits begin shortly before these UTC times: day, week, month and load boundaries, the Unix epoch,
# and the end of daylight saving in Seoul (1988) and in New York.
BOUNDARY_TIMES = (
    *(
        datetime(2019, month, day, 15)
        for month, day in ((9, 30), (10, 31), (11, 10), (11, 17), (11, 24), (11, 30))
    ),
    datetime(2019, 10, 31),
    datetime(1970, 1, 1),
    datetime(1988, 10, 8, 17),
    datetime(2019, 11, 3, 6),
)
EVENT_GAPS_SECONDS = (
    0,
    0,
    0,
    1,
    1,
    2,
    5,
    20,
    20,
    30,
    45,
    59,
    60,
    150,
    299,
    299,
    300,
    301,
    450,
    1799,
    1800,
    1801,
)
USERS = (-(2**63), -7, 0, *range(1, 25), 2**63 - 1)
PRODUCTS = (None, -3, 0, 1, 1, 1, 2, 2, 3, 4, 5, 6, 2**63 - 1)
EVENT_TYPES = (
    *["view"] * 8,
    *["cart"] * 4,
    *["purchase"] * 3,
    "remove_from_cart",
    "View",
    "cart ",
    "all",
    "",
    None,
)
CATEGORIES = (
    "a.x",
    "a.y",
    "b",
    "b.x.z",
    "c.",
    "d.x",
    "주방.솥",
    "all.x",
    "unknown.x",
    ".x",
    "",
    None,
)
PRICES = (1.5, 20.0, 20.0, 0.0, -4.25, float("nan"), float("inf"), None)
BAD_TIMES = (
    None,
    "",
    "yesterday",
    "2019-11-31 10:00:00 UTC",
    "2019-10-01T10:00:00Z",
    "2019-10-01 10:00:00.5 UTC",
    "2019-10-01 10:00:00 KST",
    " 2019-10-01 10:00:00",
    "2019-10-01 10:00:00 UTC ",
)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all shop tables to `folder` as Parquet. Tables omitted from `rows` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    user_times = _generate_visit_times(rng, 160) + _generate_bot_session(rng)
    clicks = _generate_clicks(rng, user_times)
    return {
        "shop_events": clicks,
        "late_events": _generate_deliveries(rng, user_times, clicks),
        "event_csv_lines": _generate_csv_lines(rng),
        "run_ledger": _ledger(rng),
        "run_markers": _generate_markers(rng),
        "load_requests": _generate_load_requests(),
        "events": _generate_other_events(rng),
    }


def _generate_visit_times(rng: Random, visit_count: int) -> list[tuple[int, datetime]]:
    user_times = []
    for _ in range(visit_count):
        user = rng.choice(USERS)
        time = rng.choice(BOUNDARY_TIMES) - timedelta(
            seconds=rng.choice((0, 1, 300, 700, 5000))
        )
        for _ in range(rng.choice((1, 2, 6, 15, 25))):
            user_times.append((user, time))
            time += timedelta(seconds=rng.choice(EVENT_GAPS_SECONDS))
    return user_times


def _generate_bot_session(rng: Random) -> list[tuple[int, datetime]]:
    """Generate (user, time) pairs for one session spanning four KST days and a month boundary."""
    return [
        (
            99,
            datetime(2019, 10, 30, 14) + timedelta(seconds=250 * n + rng.randrange(40)),
        )
        for n in range(730)
    ]


def _generate_click(rng: Random, user: int | None, time: datetime) -> dict:
    return {
        "event_time": f"{time:%Y-%m-%d %H:%M:%S}" + rng.choice((" UTC", " UTC", "")),
        "event_type": rng.choice(EVENT_TYPES),
        "product_id": (
            rng.choice(PRODUCTS) if rng.random() < 0.9 else rng.randrange(100, 200)
        ),
        "category_id": rng.choice((9007199254740993, 5, None)),
        "category_code": rng.choice(CATEGORIES),
        "brand": rng.choice(("acme", "Müller, Sohn", "한빛", "back\\slash", "", None)),
        "price": rng.choice(PRICES),
        "user_id": user,
        "user_session": _generate_session_token(rng, user, time),
    }


def _generate_session_token(
    rng: Random, user: int | None, time: datetime
) -> str | None:
    if rng.random() < 0.01:
        return f"shared-{rng.randrange(12)}"
    return rng.choice(
        (f"{user}-{time:%j}", f"{user}-{time:%j}", f"{user}-{time:%j}", "", None)
    )


def _generate_clicks(rng: Random, user_times: list[tuple[int, datetime]]) -> list[dict]:
    """Generate clicks for `user_times`, shuffled with invalid rows, random duplicates and one heavily duplicated row."""
    rows = [_generate_click(rng, user, time) for user, time in user_times]
    rows += [_generate_click(rng, None, time) for time in BOUNDARY_TIMES]
    rows += [{**rng.choice(rows), "event_time": bad_time} for bad_time in BAD_TIMES]
    rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
    return rng.sample(rows, len(rows))


def _generate_deliveries(
    rng: Random, user_times: list[tuple[int, datetime]], clicks: list[dict]
) -> list[dict]:
    rows = [
        {
            "delivery_no": 9,
            "delivered_at": datetime(2019, 12, 4),
            **_generate_click(rng, None, BOUNDARY_TIMES[0]),
        }
    ]
    for delivery_no, delivered_at in (
        (1, datetime(2019, 12, 2, 15)),
        (3, datetime(2019, 12, 3, 15, 0, 0, 250_000)),
    ):
        delays = (-1, 0, 1, 900, 901, 3600, 48 * 3600 - 1, 48 * 3600, 48 * 3600 + 1)
        recent_events = [
            (rng.choice(USERS[:4]), delivered_at - timedelta(seconds=delay))
            for delay in delays * 3
        ]
        offsets = (-300, -299, -150, -1, 0, 1, 150, 299, 300)
        late_events = [
            (user, time + timedelta(seconds=rng.choice(offsets)))
            for user, time in rng.sample(user_times, 120)
        ]
        redelivered_rows = rng.sample(clicks, 40) + rng.choices(rows, k=20)
        delivery = {"delivery_no": delivery_no, "delivered_at": delivered_at}
        rows += [
            {**row, **delivery}
            for row in _generate_clicks(rng, recent_events + late_events)
            + redelivered_rows
        ]
    return rows


def _format_csv_line(rng: Random, click: dict) -> str:
    click = {**click, "price": rng.choice(("1.5", "1.25e2", "-3", None))}
    fields = ["" if value is None else str(value) for value in click.values()]
    if rng.random() < 0.1:
        fields[rng.choice((2, 3, 6, 7))] = rng.choice(("7.0", "guest", str(2**63)))
    if rng.random() < 0.1:
        fields = [*fields, "extra"][: rng.choice((1, 7, 8, 10))]
    return ",".join(
        f'"{field}"' if "," in field or rng.random() < 0.05 else field
        for field in fields
    )


def _generate_csv_lines(rng: Random) -> list[dict]:
    header = ",".join(SOURCE_COLUMNS)
    preambles = {
        "2019-10/a.csv": [header],
        "2019-10/no header.csv": [],
        "2019-11/a.csv": [
            "",
            "  ",
            header.upper(),
            ",,,,,,,,",
            "",
            header,
            "# a stray note",
        ],
    }
    files = {
        path: preamble
        + [
            _format_csv_line(rng, click)
            for click in _generate_clicks(rng, _generate_visit_times(rng, 30))
        ]
        for path, preamble in preambles.items()
    }
    files |= {"2019-11/_only-header.csv": [header], "2019-11/blank.csv": ["", " "]}
    rows = [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return rng.sample(rows, len(rows))


def _ledger(rng: Random) -> list[dict]:
    def generate_date() -> date | None:
        return (
            None
            if rng.random() < 0.05
            else date(2019, 10, 1) + timedelta(days=rng.choice((0, 1, 2, 3, 5, 9)))
        )

    rows = []
    for run_no in range(200):
        run_key = {
            "warehouse": rng.choice(
                ("big", "big", "big", "small", f"lone-{run_no % 20}")
            ),
            "run_id": f"r{run_no}",
        }
        started_at = datetime(2019, 11, 3) + timedelta(minutes=20 * rng.randrange(40))
        if rng.random() < 0.9:
            gap = rng.choice((5, 5, 30, None))
            inputs = rng.choice((["a", "b"], [], None))
            parameters = {
                "start_date": generate_date(),
                "end_date": generate_date(),
                "session_gap_minutes": gap,
                "inputs": inputs,
            }
            rows.append(
                {**run_key, "state": "started", "logged_at": started_at, **parameters}
            )
        for state, probability in (
            ("success", 0.7),
            ("failed", 0.15),
            ("recovered", 0.2),
            ("paused", 0.1),
        ):
            if rng.random() < probability:
                duration = timedelta(
                    seconds=rng.choice(
                        (-5, 0, 0.25, 61.5, 1200, 1200, 3600, 3600.000001, 7200)
                    )
                )
                error = (
                    rng.choice(('bad "line"\n\t디스크', None))
                    if state == "failed"
                    else None
                )
                rows.append(
                    {
                        **run_key,
                        "state": state,
                        "logged_at": started_at + duration,
                        "error_text": error,
                    }
                )
    rows += rng.choices(rows, k=40)
    return rng.sample(rows, len(rows))


def _generate_markers(rng: Random) -> list[dict]:
    body_by_path = {
        "stray/marker.json": "{}",
        "w/_jobs/state=success/r0/marker.json.crc": "{}",
    }
    for _ in range(60):
        state = rng.choice(("started", "success", "success", "failed", "failed"))
        fields = {
            "state": "started",
            "timestamp": f"2019-11-03T06:30:00{rng.choice(('', '.250', '.123456789'))}Z",
        }
        if state == "failed":
            fields["error"] = 'no "space"\n\tleft'
        else:
            fields |= {
                "startDate": "2019-10-01",
                "endDate": "2019-10-02",
                "sessionGapMinutes": 5,
                "inputs": ["b", "a"],
            }
        body = json.dumps(fields).replace("\\t", "\t")
        path = f"lake/{rng.choice('uv')}/_jobs/state={state}/r{rng.randrange(25)}/marker.json"
        body_by_path[path] = rng.choice((body, body, body, body[:-1], ""))
    return [
        {"marker_path": path, "modified_at": datetime(2019, 11, 4), "body": body}
        for path, body in body_by_path.items()
    ]


def _generate_load_requests() -> list[dict]:
    october = ["2019-10"]
    both_months = ["2019-10", "2019-11"]
    requests = [
        (1, None, "2019-10-01", "2019-10-31", None, None),
        (2, october, "2019-10-01", "2019-10-31", None, False),
        (3, ["2019-10", "2019-12"], "2019-10-01", "2019-12-31", None, None),
        (4, both_months, "2019-10-31", "2019-11-11", 30, None),
        (5, both_months, "2019-11-01", "2019-11-31", 5, True),
        (6, both_months, "2019-11-02", "2019-11-01", 5, True),
        (7, both_months, "2019-11-01", "2019-11-30", 0, True),
        (8, october, "2019-11-01", "2019-11-30", 1, False),
    ]
    return [
        dict(zip(TABLE_SCHEMAS["load_requests"].names, request))
        for request in reversed(requests)
    ]


def _generate_other_events(rng: Random) -> list[dict]:
    def generate_timestamp() -> datetime:
        offset_seconds = 43200 * rng.randrange(-1, 3) + rng.choice(
            (-1, -0.5, 0, 0.999999)
        )
        return rng.choice(BOUNDARY_TIMES) + timedelta(seconds=offset_seconds)

    users = (None, -1, 1, 2, 3, 4, 5)
    return [
        {
            "event_id": n // 2,
            "ts": generate_timestamp() if n % 20 else None,
            "user_id": rng.choice(users),
        }
        for n in range(300)
    ]
