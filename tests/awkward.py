"""Small test tables consisting mostly of edge cases.

All data is synthetic, including the names, chat messages and corrupted lines.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tallyframe.operators.wide import YEARS

INT_MAX = 2**31 - 1
NAN, INF = float("nan"), float("inf")
HEADER = ",".join(["JMÉNO", *map(str, YEARS)])

# Two hours before daylight saving time starts in the test session's time zone.
START = datetime(2025, 3, 9)


def timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_sheet_line(name: str, first: str = "1", last: str = "2") -> str:
    """Build a CSV line with the given counts for 1900 and 2016 and zeros for all other years."""
    return ",".join([name, first, *["0"] * 115, last])


def make_export_line(name: str, first: str = "1", last: str = "2") -> str:
    return make_sheet_line(f"{name},code,none", first, last) + ",fixes,page"


def make_name_row(
    sheet_id: int, name: str | None, fill: int | None = 0, **cells
) -> tuple:
    return (sheet_id, name, *(cells.get(f"y{year}", fill) for year in YEARS))


_EDGE_CASE_CELLS = [
    *["+5", "-0", "-7", "0" * 30 + "9", str(INT_MAX), str(-INT_MAX - 1), '"8"'],
    *[
        "",
        " 3",
        "3 ",
        "3\t",
        "3\x7f",
        "+",
        "-",
        "1-2",
        "1.0",
        "1.",
        ".5",
        "1e3",
        "0x1",
        "٣",
    ],
    *[
        str(INT_MAX + 1),
        str(-INT_MAX - 2),
        str(2**63),
        '""',
        '"1,204"',
        '4"',
        "NaN",
        "1/2",
    ],
]
_EDGE_CASE_NAMES = [
    *[
        "MARIE",
        "MÁŠA",
        "marek",
        " MARTA",
        "MA",
        "M",
        "",
        "😀",
        "MA\rX",
        "MA" + "X" * 3000,
    ],
    *['"MAX, ML."', '"MAX ""M"""', '"MAX', 'MA"X', '"MA"X', '""', '"M""A"', "JMÉNO2"],
]


def _number_lines(files: dict[int, list[str]]) -> list[tuple]:
    """Assign non-contiguous line numbers starting below zero and return the rows reversed."""
    rows = [
        (file_id, 3 * i - 2, line)
        for file_id, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return rows[::-1]


def _make_dirty_lines(make_line) -> list[str]:
    return [
        *(make_line(name) for name in _EDGE_CASE_NAMES),
        *(make_line("MAJA", last=cell) for cell in _EDGE_CASE_CELLS),
        *(make_line("MAJA", first=cell) for cell in _EDGE_CASE_CELLS),
        *(make_line("MAJA") + suffix for suffix in ["", "", ",9", ",", "\r\r"]),
        *[
            "",
            "\r",
            "\ufeff",
            "MAJA",
            "MAJA,1",
            "a,b,c,d",
            "a,b,c,d,e",
            ",,,,",
            '"a,b",c,d,e',
        ],
        *["\ufeff\ufeff" + make_line("MAJA"), ",".join(['"1"'] * 3000)],
    ]


def _make_csv_lines() -> list[tuple]:
    return _number_lines(
        {
            1: [
                HEADER,
                *_make_dirty_lines(make_sheet_line),
                HEADER,
                make_sheet_line("MARK"),
            ],
            2: [f"\ufeff{HEADER}\r", make_sheet_line("MARIE", "4", "5") + "\r"],
            3: [make_sheet_line("MARIE"), HEADER, make_sheet_line("MARIE")],
            4: [
                ",".join(["JMÉNO", *map(str, reversed(YEARS))]),
                make_sheet_line("MARIE", "10", "20"),
            ],
            5: ["JMÉNO,2016,2017,0001", "MARIE,1,2,x,4", "EVA,3", 'EVA,"5",6.5'],
            6: ["JMÉNO,2016,2016", "MARIE,1,2"],
            7: [HEADER],
            8: ["JMÉNO,", "MARIE,1"],
            9: ["", HEADER, make_sheet_line("MARIE")],
            10: ["JMÉNO," + ",".join(f"c{i}" for i in range(len(_EDGE_CASE_CELLS)))]
            + ["7" + "," * i + f",{cell}" for i, cell in enumerate(_EDGE_CASE_CELLS)],
        }
    )


def _make_export_lines() -> list[tuple]:
    header = HEADER.replace("JMÉNO", "JMÉNO,A,B") + ",C,D"
    return _number_lines(
        {
            1: [header, *_make_dirty_lines(make_export_line), header],
            2: [
                f"\ufeff{header}\r",
                make_export_line("EVA", "3", "4").replace("code", '"c,d"') + "\r",
            ],
        }
    )


def _make_name_counts(rng: random.Random) -> list[tuple]:
    # The last two names sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
    tied_names = [
        "",
        " ",
        "M",
        "MA",
        "MA%",
        "M_",
        "M.",
        'MA,"X" ',
        "MA\nX",
        "Žofie",
        "Ａ",
        "😀",
    ]
    accent_variants = [
        "ŠÁRKA",
        "S\u030cA\u0301RKA",
        " šárka ",
        "SARKA",
        "Łucja",
        "ßa",
        "\u0301",
        "SARKA\t",
    ]
    similar_names = [
        "MARTIN",
        "MARTINA",
        "MARTINKA",
        "MARTINKO",
        "MARTYN",
        "MARTI",
        "😀ARTIN",
        "AMRTIN",
    ]
    long_names = ["X" * 200, "X" * 199, "X" * 100 + "Y" + "X" * 99, "X" * 197]
    rows = [
        make_name_row(1, name, y1950=5, y1951=5)
        for name in tied_names + accent_variants + similar_names + long_names
    ]
    for _ in range(60):
        cells = {
            f"y{rng.choice(YEARS)}": rng.choice([None, -3, 1, 2, 40]) for _ in range(12)
        }
        rows.append(
            make_name_row(
                rng.randrange(5),
                rng.choice(["MARIE"] * 8 + tied_names + similar_names),
                **cells,
            )
        )
    return [
        *rows,
        *rows[-5:],
        *[make_name_row(2, "MAXIM", y1900=INT_MAX, y2016=INT_MAX)] * 3,
        make_name_row(3, None, y1900=9),
        make_name_row(3, "NULLA", fill=None),
        make_name_row(-4, "QUIDO", fill=None, y2000=-2),
        make_name_row(4, "ZERO"),
        make_name_row(4, "NOVA", y2016=3),
    ]


def _build_prefix_requests() -> list[tuple]:
    prefixes = [
        None,
        "",
        "M",
        "MA",
        "MA",
        "ma",
        "MA%",
        "M_",
        ".",
        "😀",
        "NULL",
        "Q",
        "X" * 198,
    ]
    year_ranges = [
        (None, None),
        (1950, 1950),
        (2016, 1900),
        (-INT_MAX - 1, 1900),
        (2017, INT_MAX),
    ]
    requests = [
        (prefix, *year_range) for prefix in prefixes for year_range in year_ranges
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _build_text_lines(rng: random.Random) -> list[tuple]:
    lines = [
        *[None, "", " \t ", "hello world hello you", "Anna anna, ŠÁRKA", "\ufeffmark"],
        *[" a\tb\x0bc d\xa0e\f😀x \rŽofie ", "w" * 20000],
        "( ) , (a,1) a,1) \N{LINE SEPARATOR}x \x85 \x00 \N{COMBINING ACUTE ACCENT}a",
        *(
            " ".join(rng.choices(["MARIE", "MA", "M", "Ａ", "😀"], k=9))
            for _ in range(40)
        ),
        " ".join(f"m{i % 14}" for i in range(2000)),
    ]
    timestamps = [timestamp_at(minutes) for minutes in (0, 0, 150, 150, 1500)]
    return [(i % 4, i, rng.choice(timestamps), line) for i, line in enumerate(lines)]


def _build_count_log_lines(rng: random.Random) -> list[tuple]:
    malformed_lines = [
        "",
        "(a,1",
        "a,1)",
        "(,1)",
        "(a,)",
        "(a,-1)",
        "(a, 1)",
        "(a,1) ",
        "(a,1)\r",
        "(a,٣)",
    ]
    edge_case_lines = [
        "(,,1)",
        "((,2)",
        "(a,1),3)",
        "(\r,007)",
        "(\u2028,1)",
        f"(z,{'9' * 18})",
        "(z,0)",
    ]
    rows = [
        (1, "2025-02-01--00", line)
        for line in [*malformed_lines, *edge_case_lines, f"(z,{'1' * 19})"]
    ]
    for _ in range(240):
        line = f"({rng.choice('aab')},{rng.randrange(60)})"
        rows.append((rng.randrange(2), f"2025-02-01--{rng.randrange(12):02d}", line))
    return rows


def _build_count_runs(rng: random.Random) -> list[tuple]:
    output_dirs = ["out", "Out", ""]
    input_ids = [1, 2, 3, None]
    end_times = [timestamp_at(5), timestamp_at(5), timestamp_at(9), None]
    runs = [
        (
            run_id,
            rng.choice(output_dirs),
            rng.choice(input_ids),
            START,
            rng.choice(end_times),
        )
        for run_id in range(40)
    ]
    return runs + [(100 + i, "huge", i, START, START) for i in range(10)]


def _build_count_run_lines(rng: random.Random) -> list[tuple]:
    # Some lines are intentionally malformed.
    lines = ["(a,1)", "(a,1)", "(a,01)", "(a,2)", "(b,0)", "(,,3)", "(b,", "(,4)"]
    rows = [
        (run_id, "h", rng.choice(lines))
        for run_id in range(44)
        for _ in range(rng.randrange(4))
    ]
    return rows + [(100 + i, "h", f"(a,{'9' * 18})") for i in range(10)]


def _build_render_calls() -> list[tuple]:
    valid_query = "width=4&height=3&maxIterations=9&zoom=1.5&offsetX=-0.0&offsetY=2E-3"
    int_cases = [
        "0",
        "-1",
        "+1",
        "007",
        str(INT_MAX),
        str(INT_MAX + 1),
        "1.0",
        "",
        "4\n",
        "4=4",
        "%34",
    ]
    float_cases = [
        "0",
        "-1",
        "1e999",
        "1e-999",
        "5e-324",
        ".5",
        "1.",
        "+1",
        "NaN",
        "1d",
        "1e+2",
        " 1",
    ]
    query_strings = [
        *[
            None,
            "",
            valid_query,
            valid_query.upper(),
            "&".join(valid_query.split("&")[::-1]),
            f"?{valid_query}",
            f"&&{valid_query}&",
        ],
        *(
            f"{valid_query}&{extra}"
            for extra in ["width=4", "WIDTH=x", "width", "xwidth=1", "a=width=1"]
        ),
        valid_query.replace("width", "wİdth"),
        *(valid_query.replace("width=4", f"width={value}") for value in int_cases),
        *(valid_query.replace("1.5", value) for value in float_cases),
        *(valid_query.replace("2E-3", value) for value in float_cases),
    ]
    rows = [
        (100 - i, timestamp_at(i % 3), query) for i, query in enumerate(query_strings)
    ]
    return rows + rows[:6]


_VIEWS = [
    *[(1, 1, 5, 1.0, 0.0, 0.0), (4, 4, 10, 1.0, 0.0, 0.0), (4, 4, 10, 1.0, -0.0, 0.0)],
    *[(4, 4, 10, 1.0, 0.0, -0.0), (65, 66, 40, 1.5, -0.5, 0.0)],
    (9, 7, 5000, 900.0, -0.7453, 0.1127),
    *[
        (1, 300, 20, 1.0, 2.0, 0.0),
        (33000, 2, 3, 1.0, 0.0, 0.0),
        (3, 3, 1, 1.0, 0.0, 0.0),
    ],
    *[
        (300, 3, INT_MAX, 9.0, 1.0, 1.0),
        (2, 2, 300, 1e9, 0.0, 0.0),
        (4, 2, 7, 1e-310, 0.0, 0.0),
    ],
    *[
        (2, 2, 17, 1e308, -2.0, 0.0),
        (3, 2, 16, 1.0, 1e308, -1e308),
        (5, 1100, 4, 1.0, 0.0, 0.0),
    ],
    *[(0, 4, 9, 1.0, 0.0, 0.0), (4, -1, 0, NAN, 0.0, 0.0), (3, 2, 0, 1.0, 0.0, 0.0)],
    *[(3, 2, 9, zoom, 0.0, 0.0) for zoom in (0.0, -0.0, -1.0, NAN, INF)],
    *[
        (3, 2, 9, 1.0, NAN, 0.0),
        (3, 2, 9, 1.0, 0.0, -INF),
        (1, -INT_MAX - 1, 9, 1.0, 0.0, 0.0),
    ],
]


def _build_render_requests() -> list[tuple]:
    return [
        (i, timestamp_at(119.5 if i % 3 else 2000), *view)
        for i, view in enumerate(_VIEWS)
    ]


def _build_row_results(rng: random.Random) -> list[tuple]:
    rows = [(999, 0, 1, 1, [1], START)]
    for (
        work_id,
        requested_at,
        width,
        height,
        max_iterations,
        *_,
    ) in _build_render_requests():
        should_corrupt = work_id % 4 == 2
        out_of_bounds_ys = [-INT_MAX - 1, -1, max(height, 0), INT_MAX]
        for y in [] if work_id == 3 else [*range(height), *out_of_bounds_ys]:
            pixels = rng.choices(
                [1, -INT_MAX - 1, max_iterations], [8, 0.01, 10], k=max(width, 0)
            )
            if should_corrupt and rng.random() < 0.3:
                corrupt_variants = [
                    None,
                    [],
                    pixels[1:],
                    [*pixels, 1],
                    [*pixels[1:], None],
                ]
                pixels = rng.choice([*corrupt_variants, "lost"])
            micros = rng.choice([-7, 10, 60_000_000, 60_000_001])
            delay = timedelta(microseconds=micros * (work_id % 3))
            if pixels != "lost":
                rows += [(work_id, y, 7, 7, pixels, requested_at + delay)] * rng.choice(
                    [1, 1, 2]
                )
    rng.shuffle(rows)
    return rows


def _build_chat_sessions(rng: random.Random) -> list[tuple]:
    """Build sessions with coarse timestamps so that start, end and message times often tie."""
    rows = []
    for session_id in range(90):
        start_minute = 120 * rng.randrange(40)
        duration = rng.choice([None, -120, 0, *[120, 240] * 6, 2400])
        client = rng.choice([None, "", "a", "a", "a", "A", "b"])
        end_time = None if duration is None else timestamp_at(start_minute + duration)
        rows.append(
            (
                session_id,
                rng.choice([1, 1, 1, 2, 3]),
                client,
                timestamp_at(start_minute),
                end_time,
            )
        )
    return rows


def _build_chat_messages(rng: random.Random) -> list[tuple]:
    blank_texts = [None, "", " \t\n", "\xa0\x85\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"]
    texts = [
        *blank_texts,
        "\N{ZERO WIDTH SPACE}",
        "\x1c",
        " hi ",
        "a\nb",
        "čau 😀",
        "ok",
    ]
    rows = []
    for msg_id in rng.sample(range(1000), 260):
        hub = rng.choice([1, 1, 1, 2, 4])
        sent_at = timestamp_at(60 * rng.randrange(-2, 90))
        rows.append(
            (
                msg_id,
                hub,
                sent_at,
                START,
                rng.choice([None, "", "eva"]),
                rng.choice(texts),
            )
        )
    return rows + rows[:20] + [rows[30]] * 100


def _build_input_files() -> list[tuple]:
    paths = [
        "a/b/x.txt",
        "a/y.txt",
        "loose.txt",
        "a/b/x.txt",
        "/top.txt",
        "a//z",
        "č d/e/",
        "ab/c",
    ]
    return [*enumerate(paths), (99, "empty/none.txt")]


def build_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "input_files": _build_input_files(),
        "csv_lines": _make_csv_lines(),
        "export_lines": _make_export_lines(),
        "name_counts": _make_name_counts(rng),
        "prefix_requests": _build_prefix_requests(),
        "text_lines": _build_text_lines(rng),
        "count_log_lines": _build_count_log_lines(rng),
        "render_calls": _build_render_calls(),
        "render_requests": _build_render_requests(),
        "row_results": _build_row_results(rng),
        "chat_sessions": _build_chat_sessions(rng),
        "chat_messages": _build_chat_messages(rng),
        "count_runs": _build_count_runs(rng),
        "count_run_lines": _build_count_run_lines(rng),
    }


TABLES = build_tables(seed=1)
