"""Small edge-case test tables. All values, including malformed ones, are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from demandgrid.schema import CSV_COLUMN_NAMES, INPUT_COLUMNS
from tests.support import cell_at

NAN = float("nan")
INT_MAX = 2**31 - 1

# Cells at both poles, on both sides of the date line, and where the largest map tiles meet.
CELLS = [
    cell_at(x, y)
    for x in (0, 1, 16383, 16384, 32767)
    for y in (0, 255, 256, 16383, 16384, 32767)
]
GEOHASHES = [
    None,
    "",
    " ",
    "0",
    "s",
    "ai!",
    "U33DC0",
    "u33dc0",
    " u33dc0",
    "u33dc0\n",
    "u33dc\N{KELVIN SIGN}",
    "u33dc\N{LATIN SMALL LETTER E WITH ACUTE}",
    "u33dc",
    "u33dc0z",
    "u33dc0zzzzzz",
    "u33dc0bcdefghjkmnp",
    "7zzz" * 700,
]
TIMES = [
    None,
    "",
    ":",
    "13",
    "13:x",
    "8:7",
    "08:00",
    "+8:-0",
    " 9 :\t15\n",
    "8:15:",
    "8:15:x\ny",
    "8.5:0",
    "1_0:0",
    "24:0",
    "-1:45",
    "99:99",
    "999999999:999999999",
    "1234567890:0",
    "\N{FULLWIDTH DIGIT EIGHT}:0",
    "\N{NO-BREAK SPACE}8:0",
]
CLOCK_TIMES = [
    "0:0",
    "0:15",
    "7:45",
    "8:0",
    "11:45",
    "12:0",
    "17:0",
    "20:45",
    "23:30",
    "23:45",
]
VALUES_BY_COLUMN = {
    "geohash": CELLS + GEOHASHES,
    "day_no": [48] * 8 + [49] * 4 + [47, 50, -1, INT_MAX],
    "time_of_day": CLOCK_TIMES * 5 + TIMES,
    "road_type": ["Residential", "Street", "Highway"] * 3
    + [None, "", "Unknown", "highway"],
    "lanes": [1, 2, 3, 4, 5] * 3 + [None, 0, -1, 8, INT_MAX, -INT_MAX - 1],
    "large_vehicles": ["Allowed", "Not Allowed", "Allowed ", None],
    "landmarks": ["Yes", "No", "Y", None],
    "temperature": [
        None,
        NAN,
        0.0,
        -0.0,
        -10.0,
        50.0,
        50.1,
        -99.0,
        16.4,
        21.25,
        1e-300,
        1e12,
    ],
    "weather": ["Sunny", "Rainy", "Foggy", "Snowy"] * 3
    + [None, "Unknown", "\N{UMBRELLA}" * 700],
}
INTEGER_STRINGS = [
    "7",
    " +7 ",
    "-0",
    "7.0",
    "7.00",
    "7.",
    "1e2",
    "two",
    "\t7",
    "0" * 30 + "7",
]
INTEGER_BOUNDARIES = [
    str(value) for bits in (31, 63) for value in (2**bits - 1, 2**bits, -(2**bits))
]
DECIMAL_STRINGS = [
    ".5",
    "5.",
    " -1.5e-3 ",
    "1E+2",
    "1e999",
    "inf",
    "1d",
    "0x1p3",
    ".",
    '"18,25"',
]
NULL_MARKER_CASES = [
    "",
    '""',
    "NA",
    '"N/A"',
    " NA",
    "na",
    "#N/A N/A",
    "-1.#QNAN",
    "None",
    "none",
]
LONG_FIELD = '"' + 'x,""' * 9000 + '"'
QUOTING_CASES = [
    '"a,b"',
    '"say ""hi"""',
    '""""',
    'a"b',
    '"open',
    '"a"b',
    ' "a"',
    LONG_FIELD,
]


def _generate_inputs(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in VALUES_BY_COLUMN.items()}


def _with_duplicates_and_skew(
    rows: list[dict], rng: random.Random, hot: dict
) -> list[dict]:
    """Add duplicates and copies of ``hot`` (about a third of the result), then shuffle the rows."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [hot] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_observations(rng: random.Random) -> list[dict]:
    obs_ids = [-(2**63), *range(-5, 1500, 3), 2**62 + 1, 2**62 + 2, 2**63 - 1]
    rows = [
        {
            "obs_id": obs_id,
            **_generate_inputs(rng),
            "demand": rng.choice([0.0, 0.05, 0.15, 1.0, *[rng.random() ** 4] * 8]),
        }
        for obs_id in obs_ids
    ]
    rows += [{**rows[i], "obs_id": 2000 + i} for i in range(20)]
    rows += [
        {**rows[0], "obs_id": 2100 + i, "temperature": t}
        for i, t in enumerate([None, NAN])
    ]
    rows += [
        {**rows[1], "obs_id": 2200 + i, "temperature": t}
        for i, t in enumerate([0.0, -0.0])
    ]
    full_day_fields = {"geohash": "gcpvj0", "day_no": 48, "demand": 0.5}
    rows += [
        {
            **rows[2],
            **full_day_fields,
            "obs_id": 3000 + i,
            "time_of_day": f"{i // 4}:{i % 4 * 15}",
        }
        for i in range(96)
    ]
    rows.append({**rows[-96], "obs_id": 3100, "day_no": 49})
    return _with_duplicates_and_skew(
        rows, rng, hot={**rows[3], "obs_id": 701, "day_no": 48}
    )


def _generate_csv_lines(rng: random.Random, labelled: bool) -> list[dict]:
    defaults = dict(
        zip(
            [
                "Index",
                *(CSV_COLUMN_NAMES[name] for name in INPUT_COLUMNS),
                "demand",
                "Remarks",
            ],
            "5,u33dc0,48,8:0,Street,2,Allowed,No,20.5,Sunny,0.25,none".split(","),
        )
    )
    edge_cases = (
        INTEGER_STRINGS
        + INTEGER_BOUNDARIES
        + DECIMAL_STRINGS
        + NULL_MARKER_CASES
        + QUOTING_CASES
    )
    columns = list(defaults)[: 11 if labelled else 10]

    def generate_data_lines(header: list[str]) -> list[str]:
        valid_line = ",".join(defaults[name] for name in header)
        lines = [
            valid_line,
            valid_line,
            "",
            " ",
            valid_line + ",",
            valid_line[:-9],
            ",".join(header),
        ]
        for target_column in (
            "Index",
            "day",
            "NumberofLanes",
            "Temperature",
            "Weather",
            header[-1],
        ):
            lines += [
                ",".join(
                    value if name == target_column else defaults[name]
                    for name in header
                )
                for value in (
                    edge_cases if header == columns else rng.sample(edge_cases, 4)
                )
            ]
        rng.shuffle(lines)
        return lines

    headers = [
        columns,
        columns[::-1],
        columns[1:],
        columns[:-1],
        [*columns, "Remarks"],
        [*columns, "day"],
    ]
    files = [[",".join(header), *generate_data_lines(header)] for header in headers]
    files += [
        [",".join(f'"{name}"' for name in columns), *files[0][1:9]],
        [",".join(columns) + ',"', *files[0][1:9]],
        ["", *files[0][:9]],
        [",".join(columns)],
    ]
    rows = [
        {"file_id": file_id - 1, "line_no": -3 + i * 9_000, "line_text": text}
        for file_id, lines in enumerate(files)
        for i, text in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def tables() -> dict[str, list[dict]]:
    """Generate the rows for every test table, keyed by table name."""
    rng = random.Random(7)
    observations = _generate_observations(rng)
    scoring_rows = [
        {"row_id": row_id, **_generate_inputs(rng)} for row_id in range(200)
    ]
    scoring_rows += [
        {**scoring_rows[0], "row_id": 1000 + x, "geohash": cell_at(x, y)}
        for x, y in ((2, 0), (8192, 8000), (24575, 16383), (32766, 24575), (5, 32767))
    ]
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    requests = [
        {
            "request_id": i,
            "requested_at": epoch
            + timedelta(minutes=5 * (i % 9 - 4), microseconds=-(i % 2)),
            **_generate_inputs(rng),
        }
        for i in range(300)
    ]
    runs = [
        {
            "run_id": i,
            "model_name": name,
            "trained_at": epoch + timedelta(days),
            "fast_mode": True,
        }
        for i, (name, days) in enumerate(
            [("forest", 2), ("linear", 1), ("forest", 2), ("", 3)]
        )
    ]
    obs_ids = sorted({row["obs_id"] for row in observations}) + [-77, 99_999]
    forecast_values = [None, NAN, -0.2, 0.0, 0.05, 0.15, 1.0, 1.7]
    forecasts = [
        {
            "obs_id": obs_id,
            "run_id": run_id,
            "raw_forecast": rng.choice([*forecast_values, *[rng.random()] * 6]),
        }
        for run_id in (0, 1, 2, 9)
        for obs_id in rng.sample(obs_ids, 400)
    ]
    forecasts.append({"obs_id": 1, "run_id": 8, "raw_forecast": NAN})
    return {
        "observations": observations,
        "scoring_rows": _with_duplicates_and_skew(scoring_rows, rng, scoring_rows[5]),
        "scenario_requests": _with_duplicates_and_skew(requests, rng, requests[5]),
        "labelled_csv_lines": _generate_csv_lines(rng, labelled=True),
        "scoring_csv_lines": _generate_csv_lines(rng, labelled=False),
        "forecast_runs": runs,
        "outside_forecasts": _with_duplicates_and_skew(
            forecasts, rng, hot={"obs_id": 701, "run_id": 7, "raw_forecast": 0.3}
        ),
    }
