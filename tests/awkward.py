"""A small synthetic warehouse of edge-case test data.

Covers nulls, duplicates and a skewed user ID; date gaps; boundary, pre-1970 and future timestamps;
rows arriving right around a day or a week late; and strings that are hard to parse.
"""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from tests.building import MINUTE, parse_utc, feed_row, make_alert_log_row, message_row

EDGE_CASE_CITIES = ["northby", "Northby ", "", None, 'A, "B"', "Öland", "𠮷田", "ｱ"]
CITIES = ["Northby"] * 8 + ["Eastwick"] * 4 + EDGE_CASE_CITIES
OPERATING_SYSTEMS = ["iOS"] * 6 + ["Android"] * 6 + ["Web", "ios", " Android", "", None]
ACTIONS = ["view"] * 12 + ["like"] * 5 + ["Like", "view ", "share", "", None]
USERS = [100001] * 20 + [
    *range(1, 40),
    0,
    -1,
    2**63 - 1,
    -(2**63),
    3_000_000_000,
    None,
    None,
]
DAYS = [8, 9, 14, 15, 16, 17, 21, 22, 23, 24, 27, 29, 30]
BUSY_HOURS = [0, 1, 16, 17, 18, 18, 18, 19, 23]
DELAYS = [0] * 30 + [
    -4,
    14,
    15,
    29,
    30,
    31,
    600,
    1425,
    1440,
    1455,
    1470,
    1485,
    4000,
    10080,
    10095,
    10110,
]

EDGE_TIMES = [
    "1969-12-31 23:59:59.5",
    "1970-01-01",
    "2024-01-14 23:59:59.999999",
    "2024-01-15",
    "2024-01-22",
    "2024-01-28",
    "2024-01-30",
    "2024-01-30 19:00",
    "2024-01-30 19:07",
    "2024-04-06 14:10",
]

# Deliberately malformed lines, mixed with valid lines containing boundary values.
EXPORT_LINES = [
    None,
    "",
    " ",
    "time",
    "time\tuser_id\taction\texp_group\tos",
    "2023-12-30 10:00:00\t1\tview\t1",
    "2023-12-30 10:00:00\t1\tview\t1\tiOS\t",
    '2023-12-30 10:00:00\t-0\t"view"\t007\t',
    "2023-12-30 10:00:00\t\\N\t\\N\t\\N\t\\N",
    *[
        f"{time}\t1\tlike\t2\tiOS"
        for time in (
            *(
                "0001-01-01 00:00:00",
                "1582-10-10 12:00:00",
                "9999-12-31 23:59:59",
                "2024-02-29 02:50:00",
            ),
            *(
                "0000-01-01 00:00:00",
                "1500-02-29 00:00:00",
                "2023-11-31 00:00:00",
                "2023-12-30 24:00:00",
            ),
            *(
                "2023-12-30 23:59:60",
                "2023-12-30T10:00:00",
                "2023-12-30 10:00:00\n",
                "2023-1-3 1:00:00",
            ),
            "\\N",
        )
    ],
    *[
        f"2023-12-31 23:59:59\t{user}\tview\t{group}\tWeb"
        for value in (
            "",
            "+1",
            " 1",
            "1.0",
            "1\n",
            "١",
            "-",
            2**31 - 1,
            2**31,
            -(2**63),
            2**63,
        )
        for user, group in ((value, 1), (1, value))
    ],
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "feed_actions": _make_feed_rows(rng),
        "message_actions": _messages(rng),
        "alerts_log": _make_alert_log_rows(rng),
        "training_set": _make_training_examples(rng),
        "feed_export": [
            {"line_id": line_id, "file_name": "hour.tsv", "line": line}
            for line_id, line in enumerate(EXPORT_LINES * 2)
        ],
        "experiments": _to_records(
            "experiment_id control_group treatment_group first_date last_date",
            (1, 1, 2, date(2024, 1, 15), date(2024, 1, 21)),
            (2, 3, 0, date(2024, 1, 9), date.max),
            (3, 1, 1, date(2024, 1, 8), date(2024, 1, 16)),
            (4, 0, 9, date(2024, 1, 15), date(2024, 1, 21)),
            (5, 1, 2, date(2024, 1, 21), date(2024, 1, 15)),
            (6, 5, 6, date(2024, 1, 1), date(2024, 1, 31)),
            (7, 7, 2, date(1969, 1, 1), date(2024, 1, 31)),
            (-8, 8, 5, date(2024, 1, 16), date(2024, 1, 16)),
        ),
        "monitor_specs": _to_records(
            "monitor_id slice group_levels metrics threshold",
            (1, "total", ["total", "everyone"], ["views", "mpu"], 0.5),
            (
                2,
                "os",
                ["Web", "iOS", "Web", None],
                ["lpu", "messages", "lpu", None],
                None,
            ),
            (
                3,
                "city",
                ["", "Northby", "Nowhere"],
                ["users_feed", "users_msg", "reposts"],
                0.75,
            ),
            (4, "os", [], ["views"], 0.5),
            (5, "carrier", ["Any"], ["views"], 0.5),
            (6, "os", ["iOS"], ["lpu"], 0.0),
        ),
        "alert_owners": _to_records(
            "kind name owner",
            ("metric", "views", "@example_feed"),
            ("metric", "users_feed", "@example_mobile"),
            ("metric", "Likes", "@example_stale"),
            ("metric", "os", "@example_stale"),
            ("slice", "os", "@example_mobile"),
        ),
        "chart_links": _to_records(
            "slice metric url",
            ("total", "views", "https://charts.example.com/c/1"),
            ("os", "users_feed", "https://charts.example.com/c/2?q=100%25"),
        ),
    }


def _to_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _make_events(rng: random.Random, days: list[int], count: int) -> list[dict]:
    """Generate random message rows, which also serve as the base for feed rows."""
    rows = []
    for _ in range(count):
        second = rng.choice([900 * rng.randrange(4), 420, rng.uniform(0, 3599)])
        event_time = parse_utc(f"2024-01-{rng.choice(days):02}") + timedelta(
            hours=rng.choice(BUSY_HOURS), seconds=second
        )
        attributes = {
            "os": rng.choice(OPERATING_SYSTEMS),
            "city": rng.choice(CITIES),
            "receiver_id": rng.choice(USERS),
        }
        loaded_at = event_time + rng.choice(DELAYS) * MINUTE
        rows.append(
            message_row(
                event_time, rng.choice(USERS), loaded_at=loaded_at, **attributes
            )
        )
    return rows


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    reloaded = [
        {**row, "loaded_at": row["loaded_at"] + 45 * MINUTE}
        for row in rng.sample(rows, 30)
    ]
    rows = rows + reloaded + rng.sample(rows, 30) + rows[:1] * 40
    return rng.sample(rows, len(rows))


def _make_feed_rows(rng: random.Random) -> list[dict]:
    rows = _make_events(rng, DAYS, 3000)
    for row in rows:
        default_group = (row["user_id"] or 0) % 4
        group = (
            rng.choice([0, 1, 2, 3, 4, None]) if rng.random() < 0.1 else default_group
        )
        row.update(
            action=rng.choice(ACTIONS),
            exp_group=group,
            post_id=rng.choice([None, *range(9)]),
        )
    rows += [
        feed_row(parse_utc(time), 5, loaded_at=parse_utc("2024-01-22 12:00"))
        for time in EDGE_TIMES
    ]
    rows.append(feed_row(parse_utc("2024-01-03 12:00"), None))
    rows.append(feed_row(parse_utc("2024-01-26 12:00"), 5, "share"))

    # Groups 5 and 6 have a constant CTR, group 7 has no views, and group 8 has a single user.
    noon = parse_utc("2024-01-16 12:00")
    for user in range(500, 507):
        rows += [
            feed_row(noon, user, action, exp_group=5 + user % 2)
            for action in ["like"] + ["view"] * 10
        ]
    rows += [feed_row(noon, user, "like", exp_group=7) for user in (510, 511)]
    rows.append(feed_row(noon, 520, exp_group=8))
    return _add_duplicates(rng, rows)


def _messages(rng: random.Random) -> list[dict]:
    rows = _make_events(rng, [*(day for day in DAYS if day != 24), 25], 900)
    rows.append(
        message_row(parse_utc("1970-01-01"), 900, loaded_at=parse_utc("2024-01-08"))
    )
    return _add_duplicates(rng, rows)


def _make_alert_log_rows(rng: random.Random) -> list[dict]:
    slice_levels = [
        ("total", "total"),
        ("total", "all"),
        ("os", "iOS"),
        ("os", "Web"),
        ("city", ""),
        ("age", "18"),
    ]
    rows = []
    for _ in range(900):
        bucket_time = parse_utc(f"2024-01-{rng.choice([17, 18, 22, 23, 24, 25, 30])}")
        bucket_time += timedelta(
            hours=rng.choice([1, 2, 14, 15, 16] + [18, 23] * (bucket_time.day < 30))
        )
        bucket_time += rng.choice([0, 15, 30, 45, 45, 45, 37.5]) * MINUTE
        dimensions = dict(
            zip(("slice", "group_level"), rng.choice(slice_levels), strict=True)
        )
        values = {
            f"day_{n}_value": rng.choice([0.0, 1.0, 2.0, 5.0] * 9 + [math.nan])
            for n in (0, 1, 7)
        }
        for days in (1, 7):
            values[f"day_{days}_diff"] = rng.choice(
                [0.1, 0.3, 0.7 - 0.4, 0.5, 0.7, 0.9, 1.0, math.nan]
            )
        metric = rng.choice(["users_feed", "views", "ctr", "messages"])
        rows.append(
            make_alert_log_row(
                bucket_time,
                rng.choice([0] * 12 + [1, 2]),
                metric=metric,
                **dimensions,
                **values,
            )
        )
    return rows + [{**row, "is_alert": 1} for row in rng.sample(rows, 20)] + rows[:20]


def _make_training_examples(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(400):
        features = [rng.gauss(0, 1) for _ in range(5)] + [1.7e9 + rng.gauss(0, 50)]
        mask = rng.choice([True, False, False, None])
        label = 3 + 2 * features[0] - features[1] * (3 if mask else 1) + rng.gauss(0, 1)
        retained = int(features[0] + rng.gauss(0, 1) > 0)
        rows.append(
            dict(
                id=7 * i - 50,
                features=features,
                label=label,
                retained=retained,
                mask=mask,
            )
        )
    invalid_features = [
        None,
        [],
        [1.0] * 5,
        [1.0] * 7,
        *([1.0] * 5 + [value] for value in (None, math.nan, -math.inf)),
    ]
    for row, features in zip(rows, invalid_features, strict=False):
        row["features"] = features
    for row, label, retained in zip(
        rows[10:], (None, math.nan, math.inf), (None, 2, 1), strict=False
    ):
        row.update(label=label, retained=retained)
    return rows
