"""Small test tables covering the edge cases that the jobs must handle.

All data is synthetic, including the malformed CSV lines.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

from clickcast.schema import CATEGORICALS, FIELDS, NUMERICS
from tests.helpers import write_tables

NAN, INF = float("nan"), float("inf")
BOM = "\N{BYTE ORDER MARK}"

# The generated data spans New York's daylight saving time gap.
START_TIME = datetime(2024, 3, 9)

EDGE_CASE_CLICKS = [
    None,
    "",
    "1.0",
    " 1",
    "0e0",
    "-0",
    "+1",
    "2",
    "-1",
    "true",
    "0.5",
    "NaN",
    "1d",
    "\t1",
]
EDGE_CASE_HOURS = [
    *(
        None,
        "",
        "unknown",
        "24023005",
        "24031024",
        "24022905",
        "23022905",
        "2024031002",
    ),
    *(
        "202403101130",
        "24031016 ",
        " 24031016",
        "2024-03-10",
        "99123123",
        "1010100",
        "10100",
    ),
    *("２４０３１００２", "+4031002", "2403100\n", "1999123123", "0" * 20),
    *("140102100", "1582101005"),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "1d",
        "1f",
        "1_0",
        "1,5",
        "١",
    ),
    *(
        ".",
        "-",
        "1e",
        "3.5",
        "30e-1",
        " 7 ",
        "+2",
        "-0",
        ".5",
        "5.",
        "007",
        "1E2",
        "5\n",
        "\t5",
    ),
]
EDGE_CASE_LEVELS = [
    *(None, "", " ", "missing", "A", "a ", " a", "1.0", "01", "12e00045", "café"),
    *(
        "cafe\u0301",
        "未知📱",
        "\uffee",
        "a,b",
        'a"b',
        '""',
        "a=b",
        "\\",
        "x" * 5000,
        "null",
    ),
]
EDGE_CASE_NAMES = [
    None,
    "",
    "plain",
    'with, "quotes"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    " pad ",
    "ü\\",
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    impressions = [
        _make_impression(rng, str(10**19 + rng.randrange(500))) for _ in range(500)
    ]
    impressions += [_make_impression(rng, "hot") for _ in range(150)] + [
        impressions[0]
    ] * 100
    scoring_rows = [
        _make_scoring_row(rng, f"s{rng.randrange(250)}") for _ in range(250)
    ]
    scoring_rows += [
        _make_scoring_row(rng, key) for key in [*EDGE_CASE_NAMES, "#1", *["hot"] * 100]
    ] + scoring_rows[:20]
    write_tables(
        output_dir,
        impressions=impressions,
        scoring_impressions=scoring_rows,
        csv_lines=_make_csv_lines(rng),
        trial_runs=[_run(rng, f"r{i}") for i in range(150)],
        metric_logs=_make_metric_logs(rng),
        holdout_scores=_make_holdout_scores(rng, [row["id"] for row in impressions]),
        submissions=_make_submissions(rng, [row["id"] for row in scoring_rows]),
        click_reports=_make_click_reports(rng, scoring_rows),
        **_make_model_tables(rng),
    )


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.25 else default


def _make_impression(rng: random.Random, row_id: str | None) -> dict:
    event_time = START_TIME + timedelta(hours=rng.randrange(96))
    row = {
        name: _maybe_edge_case(rng, str(rng.randrange(4)), EDGE_CASE_LEVELS)
        for name in CATEGORICALS
    }
    row |= {
        name: _maybe_edge_case(rng, str(rng.randrange(-1, 9)), EDGE_CASE_NUMBERS)
        for name in NUMERICS
    }
    clicked = rng.random() < (0.7 if row["site_id"] == "1" else 0.15)
    return row | {
        "id": row_id,
        "click": _maybe_edge_case(rng, str(int(clicked)), EDGE_CASE_CLICKS),
        "hour": _maybe_edge_case(rng, f"{event_time:%y%m%d%H}", EDGE_CASE_HOURS),
        "app_category": "same",
        "c15": "320.1",
        "received_at": event_time + timedelta(minutes=rng.choice([0, 30])),
    }


def _make_scoring_row(rng: random.Random, row_id: str | None) -> dict:
    return _make_impression(rng, row_id) | {
        "device_ip": f"new{rng.randrange(40)}",
        "c21": rng.choice([None, "n/a"]),
        "hour_of_day": _maybe_edge_case(rng, None, [0, 5, 99]),
        "day_of_week": _maybe_edge_case(rng, None, [0, 3, -1]),
    }


def _make_model_tables(rng: random.Random) -> dict[str, list[dict]]:
    """Build model tables with hash collisions, a ``saved_at`` tie and a model without weights."""
    hours_and_bins = {4: (5, 1), 9: (26.5, 7), 1: (40, 1000), 2: (60, 64), 3: (60, 50)}
    fit_params = {"reg_param": 0.1, "elastic_net_param": 1.5, "max_iter": 9}
    models = [
        {
            "model_id": model_id,
            "saved_at": START_TIME + timedelta(hours=hours),
            "hash_bins": bins,
        }
        | {"intercept": rng.uniform(-1, 1), "train_pos": 2, "train_neg": 9}
        | fit_params
        for model_id, (hours, bins) in hours_and_bins.items()
    ]
    weights = [
        {
            "model_id": model_id,
            "slot": slot,
            "weight": _maybe_edge_case(
                rng, rng.gauss(0, 0.5 if slot < bins else 0.003), [0.0]
            ),
        }
        for model_id, (_, bins) in (hours_and_bins | {77: (0, 5)}).items()
        for slot in range(-2, bins + 13)
        if model_id != 2 and rng.random() < 0.9
    ]
    return {"saved_models": models, "model_weights": weights}


def _format_csv_line(values: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue().replace("\n", "")


def _make_csv_lines(rng: random.Random) -> list[dict]:
    def make_file_lines(
        columns: list[str], n_rows: int, quoting: int = csv.QUOTE_MINIMAL
    ) -> list[str]:
        rows = (_make_impression(rng, str(10**19 + i)) for i in range(n_rows))
        table = [
            columns,
            *([row.get(name.lower(), "extra") for name in columns] for row in rows),
        ]
        return [_format_csv_line(values, quoting) for values in table]

    valid_lines = make_file_lines(list(FIELDS), 120)
    commas = "," * (len(FIELDS) - 1)
    edge_case_lines = [
        "",
        " ",
        valid_lines[0],
        valid_lines[1],
        valid_lines[1] + ",",
        valid_lines[1][:30],
        commas,
        '"' + commas,
    ]
    edge_case_lines += [
        f'a"b{commas}',
        f'"a"b{commas}',
        f'"a" {commas}',
        f'""{commas}',
        f'""""{commas}',
    ]
    quoted_lines = make_file_lines([name.upper() for name in FIELDS], 5, csv.QUOTE_ALL)
    numeric_lines = [
        "int,long,long2,decimal,decimal2,double,double2,text,blank,empty",
        f"2147483647,2147483648,-{2**63},{2**63},{'9' * 38},1{'0' * 38},1,NaN, ,",
        f' -2147483648 ,+1,{"0" * 50}7,1,-{"0" * 9}{"9" * 38},1,1e3,1,1,""',
    ]
    files = {
        "plain.csv": valid_lines + edge_case_lines,
        "marked.csv": [BOM + quoted_lines[0], *quoted_lines, BOM + quoted_lines[0]],
        "shuffled.csv": make_file_lines(
            ["other", *rng.sample(FIELDS, len(FIELDS))], 10
        ),
        "twice.csv": [valid_lines[0] + ",HOUR", valid_lines[2] + ",second"],
        "unlabelled.csv": make_file_lines(list(FIELDS[2:]), 5),
        "lacking.csv": [*make_file_lines([" hour", *FIELDS[3:-1]], 5), "x"],
        "header_only.csv": valid_lines[:1],
        "broken_header.csv": [
            '"' + valid_lines[0],
            valid_lines[1],
            "",
            '"' + valid_lines[0],
        ],
        "empty_header.csv": ["", "one", "one,two"],
        "numbers.csv": numeric_lines,
    }
    records = [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [
        *records,
        {"file_name": "headless.csv", "line_no": 2, "line_text": valid_lines[1]},
    ]


def _run(rng: random.Random, run_id: str) -> dict:
    edge_case_values = [None, NAN, INF, -0.05, 0.3]
    config = {
        "regParam": _maybe_edge_case(rng, rng.uniform(0, 0.5), edge_case_values),
        "elasticNetParam": _maybe_edge_case(rng, rng.random(), edge_case_values),
        "hash_bins": _maybe_edge_case(
            rng, rng.choice([131072.0, 262144.0]), [None, 1e300]
        ),
        "MAXITER": 1 / 3,
        "": 5e-324,
    }
    auc = _maybe_edge_case(rng, rng.randrange(50, 70) / 100, [None, NAN, -INF])
    summary = {"val_auc": auc, "maxIter": 9}
    edge_case_tags = [
        None,
        [],
        [None],
        ["Sweep"],
        ["sweep "],
        [None, "sweep", "", "sweep"],
    ]
    return {
        "run_id": run_id,
        "name": rng.choice(EDGE_CASE_NAMES),
        "sweep_id": _maybe_edge_case(rng, "hot", [None, "", "small"]),
        "tags": _maybe_edge_case(rng, ["sweep"], edge_case_tags),
        "config": _maybe_edge_case(rng, config, [None, {}]),
        "summary": _maybe_edge_case(rng, summary, [None, {}]),
        "created_at": f"2024-03-1{rng.randrange(3)}{rng.choice(['T', ' '])}00:00:00",
    }


def _make_metric_logs(rng: random.Random) -> list[dict]:
    logs = [
        {
            "run_id": f"r{i}",
            "step": step,
            "metric": metric,
            "metric_value": _maybe_edge_case(
                rng, rng.randrange(50, 70) / 100, [None, NAN, INF]
            ),
            "logged_at": START_TIME + timedelta(hours=rng.randrange(96)),
        }
        for i in range(50, 170)
        for metric in ("val_auc", "VAL_AUC")
        for step in rng.sample([-(2**31), 0, 1, 7], rng.randrange(4))
    ]
    return rng.sample(logs + logs[:50], len(logs) + 50)


def _make_holdout_scores(rng: random.Random, ids: list[str]) -> list[dict]:
    scorers = {
        "large": (900, lambda label: rng.betavariate(2 + label, 3)),
        "tied": (400, lambda label: rng.randrange(label, 11) / 10),
        "crowded": (300, lambda label: 0.5 + (rng.random() + label / 2) * 1e-7),
        "reversed": (80, lambda label: (1 - label + rng.random()) / 2),
        "perfect": (80, float),
        "constant": (40, lambda label: 0.3),
        "": (3, lambda label: rng.random()),
        "unusable": (5, lambda label: NAN),
    }
    rows = [
        {
            "run_id": run_id,
            "id": rng.choice([*ids, "unknown"]),
            "label": y,
            "probability": scorer(y),
        }
        for run_id, (n_rows, scorer) in scorers.items()
        for y in rng.choices([0, 1], [3, 1], k=n_rows)
    ]
    edge_cases = [
        (None, 0.5),
        (2, 0.5),
        (NAN, 0.5),
        (1, None),
        (1, -0.1),
        (0, 1.1),
        (0, INF),
        (1, 1.0),
    ]
    rows += [
        {"run_id": "large", "id": "hot", "label": y, "probability": p}
        for y, p in edge_cases
    ]
    rows += [
        {"run_id": "one class", "id": key, "label": 0, "probability": 0.2}
        for key in ids[:5]
    ]
    return rows + rows[:30]


def _make_submissions(rng: random.Random, ids: list[str | None]) -> list[dict]:
    complete_submission = [
        {"run_id": "unlisted", "id": key, "click": 0.5} for key in set(ids) - {None}
    ]
    return complete_submission + [
        {
            "run_id": run_id,
            "id": key,
            "click": _maybe_edge_case(rng, rng.random(), [None, NAN, -1, 2, 0, 1]),
        }
        for run_id in ("r1", "r2", "r3", "r4", "../up")
        for key in [*rng.sample(ids, 300), *EDGE_CASE_NAMES, "unknown"]
    ]


def _make_click_reports(rng: random.Random, scoring_rows: list[dict]) -> list[dict]:
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    delays = [
        timedelta(minutes=5),
        day,
        -day,
        day + microsecond,
        -day - microsecond,
        3 * day,
    ]
    reports = [
        {"id": row["id"], "received_at": row["received_at"] + rng.choice(delays)}
        for row in rng.sample(
            [row for row in scoring_rows if row["id"] not in (None, "hot")], 120
        )
    ]
    hot_key_reports = [
        {"id": "hot", "received_at": START_TIME + timedelta(hours=hours)}
        for hours in (0, 1, 70)
    ]
    return (
        reports
        + reports[:10]
        + hot_key_reports * 20
        + [{"id": "unknown", "received_at": START_TIME}]
    )
