"""Synthetic edge-case tables with many ties, boundary values, unusual strings and a hot key.

Each table is randomly split across more files than a stream reads in one micro-batch.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.builders import (
    EPOCH,
    SECOND,
    bronze_row,
    event_json,
    line_rows,
    metrics_row,
    record_row,
    silver_row,
    write_file,
)
from tillstream import schemas

TABLE_SCHEMAS = {
    "raw_lines": schemas.RAW_LINES,
    "topic_records": schemas.TOPIC_RECORDS,
    "bronze_events": schemas.BRONZE,
    "bronze_clock_faults": schemas.BRONZE,
    "silver_events": schemas.SILVER_CORE,
    "minute_metrics": schemas.METRICS_PER_MINUTE,
}
FILES = 33
MINUTE = timedelta(minutes=1)
TICK = timedelta(microseconds=1)
NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "商品",
    "￮",
    "\U0001f6d2",
    "x||y",
]
DELAYS = [-75, -1, 0, 0, 4, 5, 29, 30, 60, 119, 120, 180, 299, 300, 600, 899, 900, 3600]

# Synthetic lines that are deliberately malformed.
MALFORMED_LINES = [
    "",
    " \t",
    "42",
    '"beat"',
    "null",
    "{}",
    "[{}]",
    "{",
    '{"event_id": "cut',
    '{"qty": 1} x',
    "{'a': 1}",
]


def write_all_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    bronze_rows = _generate_bronze_rows(rng)
    raw_lines = _generate_raw_lines(rng)
    tables = {
        "raw_lines": raw_lines,
        "topic_records": _generate_topic_records(rng, raw_lines),
        "bronze_events": bronze_rows,
        "silver_events": _generate_silver_rows(rng, bronze_rows),
        "minute_metrics": _generate_metrics_rows(rng),
        "bronze_clock_faults": _generate_clock_fault_rows(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for file_index in range(FILES):
            write_file(
                output_dir / f"{name}.parquet" / f"{file_index}.parquet",
                rows[file_index::FILES],
                TABLE_SCHEMAS[name],
            )


def _utc_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 9, day, hour, tzinfo=UTC)


def _random_timestamp_near(
    rng: random.Random, base_ts: datetime, max_offset_minutes: int
) -> datetime:
    """Return a random timestamp around `base_ts`, on or just off a minute or half-minute offset."""
    jitter = rng.choice(
        [
            0 * TICK,
            0 * TICK,
            0 * TICK,
            TICK,
            -TICK,
            999 * TICK,
            30 * SECOND,
            30.25 * SECOND,
        ]
    )
    return (
        base_ts + rng.randint(-max_offset_minutes, max_offset_minutes) * MINUTE + jitter
    )


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    edge_case_values = {
        "event_id": [None, *EDGE_CASE_STRINGS],
        "event_ts": [
            None,
            EPOCH,
            EPOCH - 90.5 * SECOND,
            datetime(2000, 1, 1, tzinfo=UTC),
        ],
        "store_id": [None, 0, -1],
        "sku": [None, *EDGE_CASE_STRINGS],
        "qty": [None, 0, -3, 2**31 - 1],
        "price": [
            None,
            0.0,
            -0.0,
            -1.5,
            NAN,
            INFINITY,
            0.001,
            0.0004,
            9999999.99,
            1e7,
            1.25e7,
            2e23,
        ],
        "channel": [
            None,
            "",
            " web",
            "WEB ",
            "Store",
            "MOBİLE",
            "\tweb",
            "kiosk",
            "mobile",
        ],
    }
    rows = []
    for _ in range(700):
        ingest_ts = _random_timestamp_near(
            rng,
            rng.choice(
                [
                    _utc_datetime(8),
                    _utc_datetime(10, 14),
                    _utc_datetime(10, 14),
                    _utc_datetime(11),
                ]
            ),
            25,
        )
        event_ts = _random_timestamp_near(
            rng, ingest_ts - rng.choice(DELAYS) * SECOND, 0
        )
        row = bronze_row(
            f"b{rng.randrange(550)}",
            event_ts,
            _ingest_ts=ingest_ts,
            store_id=rng.randint(101, 104),
        )
        row |= {
            name: rng.choice(choices)
            for name, choices in edge_case_values.items()
            if rng.random() < 0.09
        }
        rows.append(row | {"_source_file": f"landing/{rng.randrange(9)}.json"})
    for row in rng.sample(rows, 150):
        overrides = rng.choice(
            [{}, {"qty": 7}, {"event_id": f"b{rng.randrange(700)}"}, {"channel": "Web"}]
        )
        rows.append(
            row
            | overrides
            | {"_ingest_ts": row["_ingest_ts"] + rng.choice([0, 1, 30]) * MINUTE}
        )
    return rows + [bronze_row("frequent", _utc_datetime(10, 14) - MINUTE)] * 420


def _generate_clock_fault_rows(rng: random.Random) -> list[dict]:
    clock_skews = [-delay * SECOND for delay in DELAYS] + [
        2 * MINUTE,
        2 * MINUTE + TICK,
        60 * MINUTE,
        timedelta(days=7000),
    ]
    ingest_timestamps = [
        _random_timestamp_near(rng, _utc_datetime(13, rng.choice([12, 16])), 12)
        for _ in range(400)
    ]
    return [
        bronze_row(
            f"c{rng.randrange(250)}",
            ts + rng.choice(clock_skews),
            _ingest_ts=ts,
            qty=rng.choice([1] * 9 + [0]),
        )
        for ts in ingest_timestamps
    ]


def _generate_silver_rows(rng: random.Random, bronze_rows: list[dict]) -> list[dict]:
    time_ranges = [
        (_utc_datetime(4, 14), 45, 900),
        (_utc_datetime(4, 14), 0, 600),
        (_utc_datetime(3), 150, 130),
        (_utc_datetime(6), 5, 40),
        (_utc_datetime(8), 9, 90),
    ]
    event_timestamps = [
        _random_timestamp_near(rng, base_ts, minutes)
        for base_ts, minutes, n_rows in time_ranges
        for _ in range(n_rows)
    ]
    rows = [
        silver_row(
            f"s{i}",
            event_ts,
            rng.choice(DELAYS if rng.random() < 0.3 else [1, 2, 8])
            + (5000 if rng.random() < 0.005 else 0),
            store_id=rng.choice([101, 101, 101, 102, 103, 104, 0, -1]),
            sku=rng.choice(EDGE_CASE_STRINGS),
            qty=rng.choice([1, 1, 2, 2**31 - 1]),
            price=rng.choice([5.0, 19.99, 0.1, NAN, INFINITY]),
            channel=rng.choice(["web", "web", "mobile", "store", "Web"]),
            _run_id=f"run-{rng.randrange(3)}",
            _source_file=f"landing/{rng.randrange(9)}.json",
        )
        for i, event_ts in enumerate(event_timestamps)
    ]
    rows[0]["delay_bucket"] = "LT_5S"
    current_ts = _utc_datetime(2, 21)
    for i, gap in enumerate(
        [30 * MINUTE, 30 * MINUTE + TICK, 60 * MINUTE, 60 * MINUTE - TICK] * 2
    ):
        rows.append(
            silver_row(f"pause{i}", current_ts := current_ts + gap, store_id=200)
        )
    bronze_sample_by_id = {
        row["event_id"]: row
        for row in rng.sample(bronze_rows, 150)
        if None not in row.values()
    }
    return rows + [
        silver_row(**row)
        for row in bronze_sample_by_id.values()
        if row["event_ts"].year == 2025
    ]


def _generate_metrics_rows(rng: random.Random) -> list[dict]:
    rows_by_key = {}
    for _ in range(500):
        start = (
            rng.choice(
                [_utc_datetime(1, 14), _utc_datetime(3, 14), _utc_datetime(4, 14)]
            )
            + rng.randint(-60, 60) * MINUTE
        )
        start += rng.choice([0] * 20 + [1, 30_000_000]) * TICK
        edge_case_values = {
            "window_end": [start, start + 2 * MINUTE],
            "events_valid_count": [None, 0, -1, 2**40],
            "avg_processing_delay_sec": [
                None,
                NAN,
                INFINITY,
                1.005,
                2.675,
                -0.125,
                0.3,
                18.0,
                1e20,
            ],
            "p95_processing_delay_sec": [None, -3, 18, 299, 300, 899, 900],
            "latest_event_ts_seen": [
                None,
                start,
                start - TICK,
                start + MINUTE,
                start + 9 * MINUTE,
            ],
            "computed_at": [
                start + seconds * SECOND for seconds in (60, 68.999, 69, 88.5, 89, 120)
            ],
            "window_date": [start.date()] * 9 + [_utc_datetime(20).date()],
        }
        overrides = {
            name: rng.choice(choices)
            for name, choices in edge_case_values.items()
            if rng.random() < 0.4
        }
        row = metrics_row(start, **overrides)
        rows_by_key[start, row["computed_at"]] = row
    return [*rows_by_key.values(), *rng.sample(list(rows_by_key.values()), 40)]


def _generate_raw_lines(rng: random.Random) -> list[dict]:
    edge_case_values = {
        "event_id": [None, 7, True, {"n": 1}, *EDGE_CASE_STRINGS],
        "event_ts": [
            None,
            "",
            "soon",
            1757714495404,
            "2025-09-12",
            "2025-09-13T05:20:00+05:30",
            "2025-09-12 23:50:00",
        ],
        "store_id": [None, "101", 2**31, -(2**31)],
        "qty": [1.5, True, "2", [1], 0],
        "price": [3, "5.0", "NaN", {}, 1.25e7],
        "currency": ["EUR", None, 5],
        "discount": [0, 0.25, "10%"],
        "device": [{"kind": "till", "build": 3}, {"build": "3"}, {}, "till"],
        "tags": [[], ["b", "a"], "gift", None],
        "Channel": ["web"],
    }

    def generate_line(arrived_at: datetime) -> str:
        if rng.random() < 0.15:
            return rng.choice(MALFORMED_LINES)
        valid_fields = {
            "event_id": f"r{rng.randrange(350)}",
            "event_ts": arrived_at - rng.choice(DELAYS) * SECOND,
        }
        return event_json(
            **valid_fields
            | {
                name: rng.choice(choices)
                for name, choices in edge_case_values.items()
                if rng.random() < 0.1
            }
        )

    rows = []
    for file_index in range(60):
        arrived_at = _random_timestamp_near(rng, _utc_datetime(13), 20)
        lines = [
            generate_line(arrived_at)
            for _ in range(rng.randint(1, 9) if file_index else 150)
        ]
        rows += line_rows(lines, f"landing/{file_index}.json", arrived_at)
        if file_index % 3 == 0:
            redelivered_rows = line_rows(
                rng.choice([lines, lines, lines[::-1]]),
                f"again/{file_index}",
                _random_timestamp_near(rng, arrived_at, 1),
            )
            line_no_step = rng.choice([1, 70_000])
            rows += [
                row | {"line_no": row["line_no"] * line_no_step}
                for row in redelivered_rows
            ]
    return rows + line_rows(['"beat"'] * 200, "landing/beats.json", _utc_datetime(13))


def _generate_topic_records(rng: random.Random, raw_lines: list[dict]) -> list[dict]:
    offsets = {("orders", 0): 2**24 - 90, ("orders", 1): -1, ("Orders", 0): 2**40}
    rows = []
    for line in rng.sample(raw_lines, 450):
        topic, partition = topic_partition = rng.choice([("orders", 0), *offsets])
        offsets[topic_partition] += rng.choice([1] * 25 + [2, 3, 63, 64, 65, 2**25])
        value = rng.choice(
            [line["line_text"].encode()] * 12 + [None, b"", b'{"event_id": "\xc3("}']
        )
        lag = rng.choice(
            [
                0 * TICK,
                1500 * TICK,
                -SECOND,
                10 * MINUTE,
                -10 * MINUTE,
                10 * MINUTE + TICK,
                55 * MINUTE,
            ]
        )
        rows.append(
            record_row(
                offsets[topic_partition],
                value,
                line["arrived_at"] + lag,
                topic=topic,
                partition_no=partition,
            )
        )
    return rows + rng.sample(rows, 40) + rows[:1] * 250
