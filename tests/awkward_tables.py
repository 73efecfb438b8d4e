"""Generators for small input tables covering the edge cases their schemas allow.

All data is synthetic, including the malformed text. Values are sampled from small pools to produce
duplicate keys and ties, which exercises the deduplication and tie-breaking rules.
"""

import datetime as dt
import json
import math
import random

from fundspark.functions.horizons import MEASURES
from fundspark.schemas import RETURN_COLUMNS
from tests.support import day, append_input_file

RUN_DATE = day("2026-06-01")
FEED_DATES = [day("2026-05-22"), day("2026-05-26"), day("2026-05-27"), RUN_DATE]
EDGE_TIMESTAMP = dt.datetime(2026, 5, 1, 23, 59, 59, 999999)

CODES = [str(code) for code in range(100, 124)] + ["007", "9"]
ISINS = [f"ZZ00000000{number:02d}" for number in range(24)]
REGISTERED_ISINS = [*ISINS[:20], "SHORT", "nan", "ZZ_FAR_TOO_LONG", "ZZ𝒳00000000é"]
DIRTY_ISINS = [
    None,
    "",
    " ",
    "NaN",
    "-",
    f"\t{ISINS[0]} ",
    ISINS[1].lower(),
    *REGISTERED_ISINS[20:],
]
DIRTY_CODES = [
    None,
    "",
    "nan",
    "None",
    " 101 ",
    "102.0",
    "103.00",
    "104\n",
    "１０５",
    "abc",
    "999",
]
EDGE_FLOATS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -5.0]
MALFORMED_NUMBERS = [
    "",
    "N.A.",
    "nan",
    "inf",
    "1,5",
    "4.2%",
    "1.5d",
    "0x10",
    "1e999",
    ".",
    "1e",
    "\t3",
]
EDGE_NUMBERS = [" 1e1 ", "+.5", "7.", "0", "-0", "-1", "-100", "-100.01"]
MALFORMED_DATES = [
    "",
    "2026-02-30",
    "2026-5-1",
    " 2026-05-01",
    "2026-05-01T00:00",
    "29-May-2026",
]
NAMES = [
    "Orvaneth Growth",
    'ÉLMARU Fund, "A" \\ B',
    " tessily ",
    "K+R (Isle) Bond",
    "KKR Isle",
    "Orvaneth Directrine",
    "Tessily Netfolio",
    "\U0001d4b3 Fund",
    "Ａ Fund",
    "",
]


class RandomDataGenerator(random.Random):
    def mostly(self, common_values, edge_values, edge_probability=0.2):
        return self.choice(
            edge_values if self.random() < edge_probability else common_values
        )

    def recent(self, days=14):
        return RUN_DATE + dt.timedelta(self.randint(-days, 2))

    def price(self):
        return self.choice(
            [8.0, 10.0, 10.0, 12.5, round(self.uniform(9, 11), 2), 100.0]
        )

    def number_text(self, edge_probability=0.3):
        return self.mostly(
            [str(self.price())], MALFORMED_NUMBERS + EDGE_NUMBERS, edge_probability
        )

    def date_text(self, edge_probability=0.15):
        return self.mostly(
            [self.recent().isoformat()], MALFORMED_DATES, edge_probability
        )


def price_history(draw):
    rows = [
        ("120", "2024-02-29", 10.0),
        ("121", None, 1.0),
        ("121", "2026-05-01", math.nan),
    ]
    rows += [
        ("122", "2023-02-28", 10.0),
        ("122", "2023-03-01", 9.0),
        ("122", "2024-02-29", 11.0),
    ]
    for code in [*CODES[:18], "007", "abc", ""]:
        last_date = draw.mostly([draw.recent()], [day("2025-03-31"), day("2024-02-29")])
        span_days = draw.choice([10, 365, 366, 800, 4500])
        for _ in range(draw.randint(2, 160)):
            date = last_date - dt.timedelta(
                draw.choice(
                    [0, span_days, draw.randint(0, 9), draw.randint(0, span_days)]
                )
            )
            rows.append(
                (
                    code,
                    draw.mostly([date], [None], 0.03),
                    draw.mostly([draw.price()], EDGE_FLOATS),
                )
            )
    rows += [
        ("118", dt.date(2020 + month // 12, month % 12 + 1, 28), 10.0)
        for month in range(30)
    ]
    draw.shuffle(rows)
    return [((i - 500) * 10**15, *row) for i, row in enumerate(rows)]


def feed_lines(draw):
    def make_data_line(feed_date):
        index = draw.randrange(len(CODES))
        nav_date = feed_date + dt.timedelta(draw.choice([0, 0, 0, -1, -3, 1]))
        dates = [f"{nav_date:%d-%b-%Y}", f"{nav_date.day}-{nav_date:%b-%Y}".upper()]
        fields = [
            draw.mostly([CODES[index]], ["Scheme Code", "", "10 1", "101.0"], 0.05),
            draw.mostly([ISINS[index % 22]], ["", "-", " -", ISINS[0].lower()]),
            draw.mostly(["", "-"], ISINS, 0.06),
            draw.mostly(
                [NAMES[index % len(NAMES)]], [*NAMES, "Semi;colon", "Two\nlines"], 0.1
            ),
            draw.number_text(),
            draw.mostly(
                dates,
                ["31-Feb-2026", "1-June-2026", "1-Jun-26", " 1-Jun-2026", ""],
                0.1,
            ),
            "extra",
        ]
        padding = draw.mostly([""], " \t")
        num_fields = draw.mostly([6], [5, 7])
        return padding + ";".join(fields[:num_fields]) + draw.mostly([""], "\r\v")

    rows = [(day("2026-05-25"), "")]
    for feed_date in reversed(FEED_DATES):
        rows.append((feed_date, "\ufeffScheme Code;ISIN;ISIN;Name;NAV;Date"))
        for _ in range(45):
            rows.append(
                (
                    feed_date,
                    draw.mostly(
                        [make_data_line(feed_date)], ["", "\r", "Title", ";"], 0.1
                    ),
                )
            )
        rows.append((feed_date, ""))
    return [(i * 3, *row) for i, row in enumerate(rows)]


def api_responses(draw):
    def make_body():
        def make_record():
            nav = draw.choice([draw.number_text(), draw.price(), 12, 1e-7, None, True])
            return draw.mostly(
                [{"date": draw.date_text(), "nav": nav}], [None, 1, "x", [], {}], 0.1
            )

        groups = [
            {"historical_records": [make_record() for _ in range(14)]} for _ in range(2)
        ]
        edge_groups = [
            [],
            [{}],
            [None],
            {"0": groups[0]},
            [{"historical_records": "[1]"}],
            None,
        ]
        valid_json = json.dumps(
            {"data": {"nav_groups": draw.mostly([groups], edge_groups)}}
        )
        malformed_bodies = [
            None,
            "",
            "<html>",
            valid_json[:-9],
            valid_json + "}",
            valid_json + valid_json,
            f"[{valid_json}]",
            "{'a': 1}",
        ]
        return draw.mostly(
            [valid_json, f" {valid_json}\n"],
            [*malformed_bodies, "{}", '{"data": 3}', "null"],
            0.3,
        )

    rows = []
    for _ in range(70):
        start_date = draw.mostly(
            [draw.recent(25)], [day("2016-05-20"), day("2016-06-03")], 0.1
        )
        request = (
            draw.choice(CODES),
            start_date,
            start_date + dt.timedelta(draw.choice([0, 10, 40])),
        )
        for _ in range(draw.randint(1, 5)):
            timestamp = dt.datetime(2026, 6, 1, 23) + dt.timedelta(
                seconds=150 * draw.randint(0, 40)
            )
            status = draw.mostly([200], [None, 399, 400, 429, 500], 0.4)
            rows.append((*request, timestamp, status, make_body()))
    draw.shuffle(rows)
    return [(i, *row) for i, row in enumerate(rows)]


def history_files(draw):
    def make_content():
        valid_headers = ["Date,NAV", "NAV,Date", "Note,Date,NAV"]
        header = draw.mostly(
            valid_headers, ["date,NAV", "Date,NAV,NAV", "Date, NAV", "Date"], 0.1
        )
        lines = [header]
        for _ in range(draw.choice([0, 5, 25])):
            cells = {
                "Date": draw.date_text(0.02),
                "NAV": draw.number_text().replace(",", "_"),
            }
            line = ",".join(cells.get(name, "x") for name in header.split(","))
            lines.append(
                draw.mostly([line], ["", line + ",", line.split(",")[0]], 0.04)
            )
        newline = draw.choice(["\n", "\r\n"])
        text = (
            draw.mostly([""], ["\ufeff", newline])
            + newline.join(lines)
            + draw.choice(["", newline])
        )
        return draw.mostly([text], [None, "", "\n\n", "\ufeff"], 0.1)

    file_names = [f"{code}{suffix}" for code in CODES for suffix in (".csv", ".0.csv")]
    file_names += ["100.csv.bak", ".csv", "abc.csv", "101.CSV", "102.csv\n"]
    return [(name, make_content()) for name in file_names]


def master_list(draw):
    return [
        (
            i - 5,
            draw.mostly(ISINS[2:], DIRTY_ISINS),
            draw.mostly(CODES, DIRTY_CODES, 0.35),
            draw.choice([*NAMES, None, "Two\nlines"]),
        )
        for i in range(70)
    ]


def saved_reports(draw):
    return [
        {
            "row_id": i,
            "run_date": day("2026-05-11") + dt.timedelta(draw.randrange(3)),
            "nav_date": draw.mostly([draw.date_text()], [None], 0.05),
            **{
                name: draw.mostly([draw.number_text()], [None], 0.05)
                for name in ("nav", *MEASURES)
            },
            "isin": draw.mostly(ISINS[3:], DIRTY_ISINS, 0.35),
            "scheme_name": draw.choice(
                [*NAMES, None, "Two\nlines", "Return\rcarriage", '"', "#"]
            ),
            "scheme_code": draw.mostly(CODES, DIRTY_CODES),
        }
        for i in range(130)
    ]


def funds(draw):
    return [
        (
            isin,
            draw.mostly(NAMES, ["n" * 256], 0.1),
            draw.choice(["Equity", "Equity", "Debt", "debt"]),
            draw.choice([None, "Index"]),
            draw.choice(["House", "HOUSE", "Other house"]),
            EDGE_TIMESTAMP,
            None,
        )
        for isin in REGISTERED_ISINS
    ]


def fund_navs(draw):
    calendar = [
        RUN_DATE - dt.timedelta(days) for days in (*range(16), 365, 366, 370, 400, 823)
    ]
    rows = []
    for index, isin in enumerate([*ISINS[1:], *REGISTERED_ISINS[20:]]):
        for date in draw.sample(calendar, draw.choice([1, 12, 18, 20])):
            nav = (
                10.0
                if index % 4 == 0
                else draw.mostly([draw.price()], EDGE_FLOATS[1:], 0.1)
            )
            rows.append(
                (
                    isin,
                    date,
                    nav,
                    draw.choice([EDGE_TIMESTAMP, None]),
                    draw.choice([EDGE_TIMESTAMP, None]),
                )
            )
    return [(i, *row) for i, row in enumerate(rows)]


def fund_returns(draw):
    return [
        {
            "isin": isin,
            **{
                name: draw.mostly([0.1, 0.25], [None, -100.0, -101.0])
                for name in RETURN_COLUMNS
            },
            "last_updated": EDGE_TIMESTAMP,
            "created_at": draw.choice([EDGE_TIMESTAMP, None]),
        }
        for isin in [*ISINS[::2], "nan", " "]
    ]


def factsheet_uploads(draw):
    return [
        {
            "row_id": i,
            "isin": draw.mostly(ISINS, DIRTY_ISINS),
            "scheme_code": draw.mostly(CODES, DIRTY_CODES),
            "scheme_name": draw.choice([*NAMES, None]),
            "plan_name": draw.mostly(["Regular", "\U0001d4b3" * 50], ["p" * 50 + " "]),
            "benchmark_isin": draw.mostly(ISINS[1:5], DIRTY_ISINS),
            "exit_load": draw.choice([None, "1%\nwithin a year", "x" * 3000]),
            "aum": draw.mostly([50.0, 800.0], EDGE_FLOATS, 0.3),
            "expense_ratio": draw.mostly([0.5, 1.75], EDGE_FLOATS, 0.3),
            "last_updated": draw.mostly(
                [EDGE_TIMESTAMP - dt.timedelta(draw.randint(-40, 900))], [None]
            ),
        }
        for i in range(80)
    ]


def holding_uploads(draw):
    instruments = [f"ZZI{i:09d}" for i in range(7)]
    holdings = [
        (draw.mostly(ISINS[:16], DIRTY_ISINS, 0.1), draw.choice(instruments))
        for _ in range(130)
    ]
    holdings += [(ISINS[0], None), (ISINS[1], "ZZ_INSTRUMENT_TOO_LONG")]
    holdings += [tuple(sorted(draw.sample(ISINS[:12], 2))) for _ in range(22)]
    weights = [
        draw.mostly([0.1, 0.2, 10.0, 24.7, 25.0, 50.0], [*EDGE_FLOATS, 100.0, 101.0])
        for _ in holdings
    ]
    fixed_holdings = [
        (isin, instrument) for isin in ISINS[16:19] for instrument in instruments[:3]
    ]
    fixed_holdings += [
        (ISINS[a], ISINS[b])
        for a, b in [(12, 13), (13, 14), (14, 13), (15, 15), (14, 2)]
    ]
    return [
        {
            "row_id": i,
            "isin": isin,
            "instrument_isin": instrument,
            "instrument_name": draw.mostly(["Bond", ""], [None, "n" * 256], 0.1),
            "instrument_type": draw.mostly(["Equity"], [None], 0.05),
            "scheme_name": "Fund",
            "sector": draw.choice(["Lending", "lending", "Unclassified", None]),
            "market_value": draw.mostly([100.0, 250.0], EDGE_FLOATS, 0.4),
            "percentage_to_nav": weight,
        }
        for i, ((isin, instrument), weight) in enumerate(
            zip(
                holdings + fixed_holdings,
                weights + [20.0] * len(fixed_holdings),
                strict=True,
            )
        )
    ]


def request_log(draw):
    rows = []
    for i in range(160):
        start_date = draw.mostly(
            [draw.recent(40)], [day("2016-05-20"), day("1969-12-25")], 0.05
        )
        end_date = start_date + dt.timedelta(
            draw.mostly([0, 1, 3, 7, 30], [-1, -9, 1818, 1819, 3700], 0.1)
        )
        outcome = draw.mostly(["ok"], ["timeout", "error", "OK", "ok ", "", None], 0.5)
        code = draw.mostly(CODES[:12], [" 101 ", "abc", ""], 0.1)
        rows.append(
            ((i - 80) * 10**17, draw.recent(), code, start_date, end_date, outcome)
        )
    return rows


def retry_responses(draw):
    return api_responses(draw)


def write_all_tables(folder, seed):
    """Write each table as two files, with its rows in random order."""
    draw = RandomDataGenerator(seed)
    for build_rows in (
        price_history,
        feed_lines,
        api_responses,
        history_files,
        master_list,
        saved_reports,
        funds,
        fund_navs,
        fund_returns,
        factsheet_uploads,
        holding_uploads,
        request_log,
        retry_responses,
    ):
        rows = build_rows(draw)
        draw.shuffle(rows)
        append_input_file(folder, build_rows.__name__, rows[::2])
        append_input_file(folder, build_rows.__name__, rows[1::2])
