"""Generate a small synthetic dataset covering the edge cases that the library must handle.

All values, including the deliberately corrupted text lines, are synthetic test data.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from fleetlife.schema import SENSORS
from fleetlife.sources.tables import SCHEMAS
from tests.helpers import arrow_table

_REGIMES = ((0.0, 0.0, 100.0), (20.0, 0.7, 100.0), (-0.5, 0.5, 60.0))

CORRUPT_LINES = (
    "",
    " \t\r",
    "unit cycle altitude",
    "# restarted",
    "1 2.0 3",
    "1 9223372036854775808 3",
    "1 3 1e999",
    "1 3 " + "9" * 309,
    "1 3 inf",
    "1 3 nan",
    "1 3 1,5",
    "1 3 1.5f",
    "1 3 0x1p3",
    "1 3 .",
    "1 3 \u22121.5",
    "1\u00a03 1.5",
    "1 3 1.5\u2028",
    "1 \u0663 1.5",
    "1 3" + " 0.5" * 25,
    "x " * 27,
)

UNUSUAL_LINES = (
    "7",
    "NA NaN",
    "\t+0007\x0b2\f.5 5. -1E-2 +1e+3 NA\r",
    "7 3 -0.0",
    "7 3 0 NaN",
)


def write_edge_case_fleet(data_dir: Path) -> Path:
    rng = np.random.default_rng(7)
    train, test = _train_rows(rng), _test_rows(rng)
    tables = {
        "train_readings": [(3 * i, *row) for i, row in enumerate(train)],
        "test_readings": [(3 * i, *row) for i, row in enumerate(test)],
        "rul_labels": [
            ("mixed", 1, 12),
            ("mixed", 2, None),
            ("mixed", 3, 0),
            ("mixed", 99, 5),
        ]
        + [("unseen", 1, 40), ("rig", 1, 300)],
        "reading_feed": _message_rows(rng),
        "telemetry_lines": _telemetry_lines(train, test),
        "label_lines": _label_lines(),
    }
    for name, rows in tables.items():
        shuffled = [rows[i] for i in rng.permutation(len(rows))]
        write_table(data_dir, name, shuffled, n_files=3)
    return data_dir


def write_table(data_dir: Path, name: str, rows: list[tuple], n_files: int = 1) -> None:
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True)
    for part in range(n_files):
        pq.write_table(
            arrow_table(rows[part::n_files], SCHEMAS[name]),
            table_dir / f"{part}.parquet",
        )


def _history_rows(
    rng, dataset, unit_id, cycles, n_regimes=1, lifetime=None
) -> list[tuple]:
    lifetime = lifetime or max([1, *[cycle for cycle in cycles if cycle is not None]])
    sensor_ids = np.arange(1, len(SENSORS) + 1)
    rows = []
    for row_index, cycle in enumerate(cycles):
        regime = rng.integers(n_regimes)
        settings = np.array(_REGIMES[regime]) + [round(rng.uniform(0, 0.01), 3), 0, 0]
        wear = ((cycle or 0) / lifetime) ** 2
        noise = rng.normal(size=len(sensor_ids)) * (sensor_ids % 4 + 0.2) / 8
        signal = 130 * sensor_ids + 9 * regime + (sensor_ids % 5 - 2) * wear
        sensors = np.round(signal + noise, 2).tolist()
        sensors[0] = 518.67
        sensors[4] = rng.choice([0.0, -0.0, 1.0], p=[0.48, 0.48, 0.04])
        sensors[5] = 21.6 if rng.random() < 0.05 else 21.61
        sensors[15] = None if dataset == "rig" else 0.03
        # sensor_18 varies only in rows where sensor_19 is null.
        sensors[17], sensors[18] = (
            (2388.1, sensors[18]) if row_index % 7 else (float(row_index), None)
        )
        if 5 <= row_index < 14 + (unit_id or 0) % 3 or 100 <= row_index < 260:
            sensors[6] = 910.25
        if 30 <= row_index < 130:
            sensors[7] = None
        values = [*settings.tolist(), *sensors]
        if rng.random() < 0.25:
            values[rng.integers(len(values))] = rng.choice(
                [None, np.nan, np.inf, -np.inf, 9000.0]
            )
        rows.append((dataset, unit_id, cycle, *values))
    return rows


def _train_rows(rng) -> list[tuple]:
    rows = []
    for unit_id in (1, 2, 3, 15, 25, -4, 90):
        rows += _history_rows(
            rng, "mixed", unit_id, range(1, rng.integers(22, 60)), n_regimes=3
        )
    rows += _history_rows(rng, "mixed", 5, [5, 1, 2])
    rows += _history_rows(rng, "mixed", 6, [1])
    rows += _history_rows(rng, "mixed", 7, [None, None])
    rows += _history_rows(rng, "mixed", 8, [-1, 0])
    rows += _history_rows(rng, "mixed", 9, [-3, -1])
    rows += _history_rows(rng, "mixed", None, [3, 400, None])
    rows += _history_rows(
        rng, "rig", 88, [*range(-1, 300), *[150] * 90, *range(1000, 90_000, 1000)]
    )
    rows += _history_rows(rng, "rig", 1, range(1, 31))
    rows += _history_rows(rng, "Mixed", 1, [1])
    rows += _history_rows(rng, "keyless", None, [1, 2, None])
    rows += [("empty", 1, cycle, *[None] * 24) for cycle in range(1, 25)]
    signed_zero_duplicate = tuple(
        -x if isinstance(x, float) and x == 0 else x for x in rows[3]
    )
    return rows + rows[::17] + [rows[3]] * 60 + [signed_zero_duplicate]


def _test_rows(rng) -> list[tuple]:
    rows = _history_rows(rng, "mixed", None, [2]) + _history_rows(
        rng, "unseen", 1, range(1, 12)
    )
    for unit_id, age in ((1, 20), (2, 9), (3, 80), (4, 1)):
        rows += _history_rows(
            rng, "mixed", unit_id, [*range(1, age + 1), None], 3, lifetime=age + 10
        )
    return rows + rows[::9] + _history_rows(rng, "rig", 1, range(20, 140), lifetime=440)


def _message_rows(rng) -> list[tuple]:
    readings = [
        *_history_rows(
            rng, "mixed", 1, [*range(15, 80), 20, 20, 21, None], n_regimes=3
        ),
        *_history_rows(rng, "mixed", 2, [3, 4]),
        *_history_rows(rng, "mixed", 7, [4]),
        *_history_rows(rng, "mixed", 8, [2]),
        *_history_rows(rng, "mixed", 9, [0]),
        *_history_rows(rng, "mixed", None, [1, None]),
        *_history_rows(
            rng,
            "rig",
            88,
            [*range(250, 400), *[260] * 50, *range(90_000, 130_000, 1000)],
        ),
        *_history_rows(rng, "unseen", 1, range(-1, 14)),
    ]
    messages = []
    for message_id, reading in zip(rng.permutation(len(readings)).tolist(), readings):
        # These timestamps span a daylight saving time transition.
        sent_at = datetime(2025, 3, 8) + timedelta(hours=int(rng.integers(72)))
        received_at = sent_at + timedelta(
            seconds=int(rng.choice([-5, 20, 3600, 3601, 200_000]))
        )
        messages.append(
            (message_id, None if rng.random() < 0.1 else sent_at, received_at, *reading)
        )
    return messages + messages[::5] + [messages[0]] * 50


def _as_line(row: tuple) -> str:
    return " ".join(map(str, row[1:])).replace("None", "NA").replace("nan", "NaN")


def _number_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, i + 1, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]


def _telemetry_lines(train: list[tuple], test: list[tuple]) -> list[tuple]:
    files = {
        "train_refused.txt": list(CORRUPT_LINES),
        "notes.txt": ["1 1 1"],
        "test_.txt": ["1 1"],
    }
    for split, rows in (("train", train), ("test", test)):
        for row in rows:
            files.setdefault(f"{split}_{row[0]}.txt", []).append(_as_line(row))
        files[f"{split}_mixed.txt"] += [*CORRUPT_LINES, *UNUSUAL_LINES]
    return _number_lines(files)


def _label_lines() -> list[tuple]:
    invalid_lines = ["", "NA", "-3", "+3", "2.5", "1 2", "7\u00a0", "1" * 19]
    return _number_lines(
        {
            "RUL_mixed.txt": ["12 ", "NA ", "\t007\r", *invalid_lines, "9" * 18],
            "RUL_other.txt": ["5", "5"],
            "rul_rig.txt": ["1"],
            "RUL_.txt": ["1"],
        }
    )
