"""Synthetic input rows for the tests, many of them deliberately corrupted."""

import random
from datetime import UTC, date, datetime, timedelta

from cleanmart.plans.warehouse.rules import ACCEPTED_ROLES

# A small dataset that fails each of the sixteen source checks, with hand-computed results.
TINY_TABLES = {
    "employees": [
        ("W1", "Ada", "Data Engineer"),
        ("W1", "Ada", "Data Engineer"),
        ("W2", None, "Data Analyst"),
        ("W3", "Kit", None),
        ("W4", "Lou", "Intern"),
        (None, "Max", "Data Analyst"),
    ],
    "projects": [
        ("K1", "Atlas", "1000"),
        ("K1", "Atlas", "1000"),
        ("K2", None, "10-20"),
        ("K3", "Comet", "-1"),
        ("K4", "Dune", "300"),
        (None, "Echo", "50"),
    ],
    "timesheets": [
        ("W1", "K1", "03/02/2023", "8"),
        ("W1", "K1", "03/02/2023", "8"),
        ("W2", "K1", "2023-02-04", "24"),
        ("W1", "K1", "05-Mar-23", "0.5"),
        ("W4", "K2", "06/03/2023", "4"),
        ("W3", "K1", "31/02/2023", "5"),
        ("W3", "K1", "07/03/2023", "0"),
        ("W3", "K1", "08/03/2023", "24.5"),
        ("W3", "K1", "09/03/2023", "x"),
        (None, "K1", "10/03/2023", "1"),
        ("W3", None, "10/03/2023", "1"),
        ("W9", "K1", "10/03/2023", "1"),
        ("W3", "K9", "10/03/2023", "1"),
    ],
}

# Same key as the first timesheet in ``TINY_TABLES``, with the date in a different format.
ALT_DATE_FORMAT_ENTRY = ("W1", "K1", "2023-02-03", "2")

_BOM = "\N{BYTE ORDER MARK}"
_EMPLOYEES = [
    "E001",
    "E002",
    "E003",
    "E004",
    "E005",
    "E06",
    "E006",
    " E7",
    "é8",
    "X:1",
    "",
]
_PROJECTS = [
    "P001",
    "P001",
    "P001",
    "P002",
    "P003",
    "P004",
    "P005",
    "p6 ",
    "🚧",
    "X:1",
    "",
]
_UNMATCHED_IDS = [
    None,
    None,
    "UNASSIGNED",
    "e001",
    "E1 ",
    "E6",
    "p2",
    " P003",
    "E999",
    "P999",
]
_NAMES = [None, "Ann Lee", "ann  lee ", "Anne Lee", "Anne Lea", 'Bo "B", Jr', "Ünal"]
_NAMES += ["～", "😀", " ", ""]
_ROLES = [
    None,
    *ACCEPTED_ROLES[:4],
    "data engineer",
    "Data Analyst ",
    "Lead, Tooling",
    "",
]
_TITLES = [None, "Atlas", "Atlas", ' a, "b"\\', "two\nlines", "two\r\nlines"]
_TITLES += ["🚧", "～", "x" * 3000, ""]
_BUDGETS = [
    None,
    "500",
    "500.00",
    " 9.62 ",
    "0",
    "-0.004",
    "-5",
    "1e3",
    "+70.005",
    "100",
    "1e10",
]
_BAD_BUDGETS = ["10-20", "€5", "1,000", "NaN", "9999999999.995", ""]
_HOURS = [
    "8",
    "8.0",
    "7.5",
    "4",
    "24",
    " 12 ",
    "+6",
    ".5",
    "6.",
    "1e1",
    "7.333",
    "24.004",
    "0.005",
]
_BAD_HOURS = [
    None,
    "0",
    "0.004",
    "-1",
    "24.005",
    "1000",
    "NaN",
    "1d",
    "7,5",
    "8h",
    "7:20",
    "８",
    "",
]
_EDGE_CASE_DATES = [
    *(
        None,
        "",
        "30/02/2024",
        "2024-03",
        "05.03.2024",
        "05-March-2024",
        "Dec 5, 2024",
        "1/1/24",
    ),
    *("2024/11/5", "2024-11-05 09:30", "2024-11-05T25:00", "5/11/2024\n", "01/01/0000"),
    *("05-Mar-69", "05-Mar-68", "29/2/2024", "2025-01-02", "05/11/0224"),
]


def _make_entry(rng: random.Random, days: list[date]) -> tuple:
    day = rng.choice(days)
    padded = f" {day.day}/{day.month}/{day.year} "
    date_strings = [f"{day:%d/%m/%Y}", padded, f"{day}", f"{day:%d-%b-%y}"]
    value_pools = [
        (_EMPLOYEES, _UNMATCHED_IDS),
        (_PROJECTS, _UNMATCHED_IDS),
        (
            [date_strings[0]] * 5 + date_strings + [date_strings[3].upper()],
            _EDGE_CASE_DATES,
        ),
        (_HOURS, _BAD_HOURS),
    ]
    return tuple(
        rng.choice(typical if rng.random() < 0.88 else edge_cases)
        for typical, edge_cases in value_pools
    )


def _make_employee_rows(rng: random.Random, present: float) -> list[tuple]:
    ids = [
        employee_id
        for employee_id in [*_EMPLOYEES, "E050", "E051", None, None]
        if rng.random() < present
    ]
    return [
        (employee_id, rng.choice(_NAMES), rng.choice(_ROLES))
        for employee_id in ids + ids[::3]
    ]


def _make_project_rows(rng: random.Random, present: float) -> list[tuple]:
    ids = [
        project_id
        for project_id in [*_PROJECTS, "P050", "P051", None, None]
        if rng.random() < present
    ]
    budgets = _BUDGETS * 2 + _BAD_BUDGETS
    return [
        (project_id, rng.choice(_TITLES), rng.choice(budgets))
        for project_id in ids + ids[::3]
    ]


def _extracts(rng: random.Random, make_rows, extract_dates: list[date]) -> list[tuple]:
    """Generate a snapshot per extract date, carrying over most rows from the previous one."""
    rows, snapshot = [], make_rows(rng, 0.8)
    for extract_date in extract_dates:
        snapshot = [row for row in snapshot if rng.random() < 0.8] + make_rows(
            rng, 0.15
        )
        rows += [(*row, extract_date) for row in snapshot]
    return rows


def _make_updates(rng: random.Random, days: list[date]) -> list[tuple]:
    start = datetime(2024, 12, 30, 2, tzinfo=UTC)
    updates = [
        (
            update_id,
            *_make_entry(rng, days),
            start + timedelta(hours=21 * rng.randrange(12)),
            date(2025, 1, 6) + timedelta(weeks=rng.randrange(4)),
        )
        for update_id in range(700)
    ]
    return updates + updates[::9] + updates[:1] * 40


def make_csv_contents(rng: random.Random, header: str, count: int) -> list[str]:
    """Generate mostly valid CSV contents with every quoting style, and corrupt some of them."""
    fields = [
        "a",
        "",
        '""',
        " b ",
        'c"d',
        '"e,f"',
        '"g""h"',
        '"i\r\nj"',
        '"\n"',
        "k\rl",
    ]
    fields += ["\\", "é😀"]
    noise_chars = ['"', ",", "\n", "\r", "x", _BOM]
    contents = []
    for _ in range(count):
        line_ending = rng.choice(["\n", "\r\n"])
        header_line = rng.choice(
            [header, header, header.upper(), '"' + header.replace(",", '","') + '"']
        )
        records = [
            (
                ",".join(rng.choices(fields, k=header.count(",") + 1))
                if rng.random() < 0.85
                else ""
            )
            for _ in range(rng.randrange(5))
        ]
        text = rng.choice(["", "", _BOM, line_ending]) + line_ending.join(
            [header_line, *records]
        )
        text += rng.choice(["", line_ending])
        offset = rng.randrange(len(text) + 1)
        corrupted = text[:offset] + rng.choice(noise_chars) + text[offset:]
        contents.append(rng.choice([text, text, text[:offset], corrupted]))
    return contents


def _make_uploads(rng: random.Random, timesheets: list[tuple]) -> list[tuple]:
    header = "employee_id,project_id,date,hours"
    lines = [",".join(f'"{value or ""}"' for value in row) for row in timesheets]
    files = [
        *(
            ("employees", text)
            for text in make_csv_contents(rng, "employee_id,name,role", 150)
        ),
        *(
            ("projects", text)
            for text in make_csv_contents(rng, "project_id,project_name,budget", 150)
        ),
        *(("timesheets", text) for text in make_csv_contents(rng, header, 150)),
        *(
            ("timesheets", "\n".join([header, *rng.choices(lines, k=60)]))
            for _ in range(5)
        ),
        *(
            ("employees", text)
            for text in ("", _BOM, "\r\n\n", _BOM * 2, "a;b;c", ",,")
        ),
        ("invoices", "a,b,c\n"),
    ]
    files += files[::7]
    return [
        (file_id, source, "up.csv", text)
        for file_id, (source, text) in enumerate(files)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all seven input tables, using few IDs and dates to force all kinds of duplicate keys."""
    rng = random.Random(seed)
    days = [date(2024, 4, 20) + timedelta(rng.randrange(260)) for _ in range(45)]
    timesheets = [_make_entry(rng, days) for _ in range(1500)]
    timesheets += (
        timesheets[::20] + timesheets[:1] * 400 + [(None, None, None, None)] * 3
    )
    extract_dates = [date(2024, month, 1) for month in (5, 6, 7, 9, 10, 11)] + [
        date(2025, 1, 15)
    ]
    return {
        "employees": _make_employee_rows(rng, 1),
        "projects": _make_project_rows(rng, 1),
        "timesheets": timesheets,
        "employee_extracts": _extracts(rng, _make_employee_rows, extract_dates),
        "project_extracts": _extracts(rng, _make_project_rows, extract_dates[1:]),
        "timesheet_updates": _make_updates(
            rng, [*days[:3], date(2025, 1, 2), date(2025, 1, 3)]
        ),
        "source_files": _make_uploads(
            rng, timesheets[:100] + [_make_entry(rng, days) for _ in range(100)]
        ),
    }
