"""Small synthetic test tables with nulls, ties, duplicates, extreme values and malformed text."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from tallyforge.sources.tables import CASE_FEATURES

NOT_FINITE = [None, math.nan, math.inf, -math.inf]
TEXTS = [
    None,
    "",
    " ",
    "null",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "\U0001f600",
    "￮",
    "a.b",
    "x`y",
]
FREE_TEXTS = [
    *TEXTS,
    "$#,",
    'say "hi", \\ #1 $2',
    "two\nlines\r\n",
    '"',
    '""',
    "\\",
    "\\N",
    " padded ",
    "007",
]

# In New York, the second timestamp falls in the DST gap and the third in the DST overlap.
TIMESTAMPS = [
    datetime(2024, 1, 31, 23, 59, 59, 999_999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 2, 1),
]

# The lines and payloads below are synthetic, and most are deliberately malformed.
POINT_LINES = [
    *(
        None,
        "",
        "   ",
        "\t",
        "x\ty",
        "12",
        "1,2",
        "1.5\t2",
        "1\t2x",
        "1234567890\t1",
        "١\t2",
        "1\t2\n",
        "+\t1",
    ),
    *(
        "1\t2\tmore",
        " +7 \t -8 ",
        "1\t2\t\nmore",
        "275000\t160000",
        "275000\t275000",
        "999999999\t-999999999",
    ),
]

BUDGET_LINES = [
    *(
        None,
        "",
        "TV,Radio,Newspaper,Sales",
        "1,2,3",
        "1,2,3,4,5",
        "1;2;3;4",
        "$1,2,3,4",
        "n/a,1,1,1",
        "1e3,1,1,1",
    ),
    *(
        " 1,2,3,4",
        "1.,2,3,4",
        "200,1,1,1\n",
        "1,1,1,1\n2,2,2,2",
        "1234567890123456,1,1,1",
        "NaN,1,1,1",
    ),
    *(
        ",,,",
        "0,0,0,0",
        "-5.5,1,1,11",
        "100,39,19,10",
        "100.5,39.9,19.9,",
        "101,,1,11",
        "101,40,20,10",
        ",1,1,12",
    ),
]

PAYLOADS = [
    *(
        None,
        "",
        "  ",
        "null",
        "17",
        '"text"',
        "not json",
        "[]",
        '[{"id": 1, "Zipcode": 1, "City": "A"}]',
        "{}",
    ),
    '{"id": 2, "Zipcode": 704, "ZipCodeType": "BOX", "City": "cut off"',
    '{"id": 3, "timestamp": "2024-03-10T02:30:00", "Zipcode": 704, "ZipCodeType": "BOX", "State": "QR"}',
    '{"id": 4, "timestamp": null, "Zipcode": "00704", "ZipCodeType": null, "City": " a\\"\\u00e9\\n "}',
    '{"id": "5", "zipcode": 9, "nested": {"Zipcode": 9, "City": "inner"}}',
    '{"id": 6, "timestamp": "2024-02-30T00:00:00", "Zipcode": 1234567890}',
    '{"id": 7, "timestamp": "2024-05-17 08:30:00", "Zipcode": " 12", "City": ""}',
    '{"id": 8, "timestamp": "2024-05-17T08:30:00Z", "Zipcode": -12, "City": "null"}',
    '{"id": 9, "timestamp": 1715934600, "Zipcode": 12, "State": "QZ"}',
    '{"id": 9223372036854775807,\n "Zipcode": null}',
    '{"id": 9223372036854775808}',
    '{"id": 10.0}',
    '{"ID": 11}',
    '{"id": null}',
    '{"id": 12, "timestamp": ""}',
    '{"id": -13, "timestamp": "2024-05-17T24:00:00"}',
    '{"id": 14, "_unparsed": "a key like any other"}',
]


def edge_case_tables() -> dict[str, list[dict]]:
    """Return rows for every table that satisfy its key and duplicate guarantees but few other constraints."""
    rng = random.Random(7)

    def generate_rows(
        n_rows: int, id_col: str | None, n_duplicates: int = 0, **choices: list
    ) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(n_rows)
        ]
        if id_col:
            for i, row in enumerate(rows):
                row[id_col] = i - 3
        rows += rng.choices(rows[:5], k=n_duplicates)
        rng.shuffle(rows)
        return rows

    def rows_from_values(
        id_col: str, value_col: str, values: list, **constants: str
    ) -> list[dict]:
        return [
            {id_col: i, value_col: value, **constants} for i, value in enumerate(values)
        ]

    dates = [
        date(2024, 1, 30) + timedelta(offset) for offset in (0, 1, 2, 5, 9, 10, 40)
    ]
    doubles = [
        *NOT_FINITE,
        0.0,
        -0.0,
        -3.5,
        1e6,
        *(round(rng.uniform(1, 9), 1) for _ in range(20)),
    ]
    flags = [None, 0, 0, 1, 2]

    prices = generate_rows(
        300,
        "quote_id",
        ticker=["HOT", "HOT", "HOT", "hot", "HOT ", "", "\U0001f600", "￮"],
        exchange_code=[None, "X", "x"],
        trade_year=[2020, 2021, 2024],
        trade_date=dates,
        trade_period=[None, 0, 1, 5],
        price=doubles,
        trade_vol=[None, 0, -5, 1, 2, 3, 4, 7, 100, 2**31 - 1],
        event_flag=[0] * 20 + flags,
        received_at=[
            *TIMESTAMPS,
            datetime(2023, 12, 31, 23, 59, 59, 999_999),
            datetime(2024, 1, 1),
        ],
    )
    prices.append(
        {
            "quote_id": 2**62,
            "ticker": "BARE",
            "trade_year": 1999,
            "trade_date": dates[1],
            "received_at": TIMESTAMPS[0],
        }
    )
    logins = generate_rows(
        120,
        None,
        n_duplicates=15,
        user_id=[1, 1, 1, *range(2, 30)],
        activity_date=dates,
        first_login=[
            None,
            None,
            date(2020, 1, 1),
            dates[2],
            dates[4] - timedelta(1),
            dates[-1],
            date(2030, 1, 1),
        ],
        event_flag=flags,
        session_count=[None, 0, 3, 2**31 - 1],
        minutes_active=doubles,
        spend=doubles[:7],
    )
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(30)]
    cutoff = datetime(2015, 1, 1)
    period_end = datetime(2015, 1, 11)
    words = ["win", "Win", "cash", "", "a\tb", "é", "line\nbreak", "report"]

    return {
        "prices": prices,
        "logins": logins,
        "installs": generate_rows(
            150,
            None,
            n_duplicates=20,
            user_id=[1] * 8 + [*range(20, 40)],
            app_id=TEXTS + [f"app{i}" for i in range(6)],
            installed_at=[None, *TIMESTAMPS],
            marketplace=[None, "xa", "xe", "XA", "xa ", ""],
            star_rating=[None, *range(-1, 8)],
        ),
        "ship_tracks": generate_rows(
            100,
            "report_id",
            n_duplicates=40,
            ship_name=[None, None, *TEXTS],
            timestamplast=TIMESTAMPS,
            longitude=[*NOT_FINITE, None, None, 1.5, -179.0, 0.0],
            recent_longitudes=[
                None,
                [],
                [None],
                NOT_FINITE,
                [1.0, None, 4.0],
                [2.0, 2.0, math.nan, -9.0],
                [0.1] * 500,
            ],
        ),
        "emails": generate_rows(
            60,
            "email_id",
            folder=[None, "spam", "spam", "non_spam", "non_spam", "Spam"],
            body=[
                None,
                "",
                " ",
                *(
                    " ".join(rng.choices(words, k=length))
                    for length in (1, 2, 3, 5, 8, 3000)
                ),
            ],
        ),
        "labelled_cases": generate_rows(
            200,
            "case_id",
            **{
                name: [*NOT_FINITE, *(rng.random() for _ in range(80))]
                for name in CASE_FEATURES[1:]
            },
            feature_1=[0.1],
            screen_score=[
                *NOT_FINITE,
                -1.0,
                1.5,
                *(k / 20 for k in range(21)),
                0.15000000000000002,
            ],
            target_class=[None, 0, 0, 0, 1, 1, 2],
        ),
        "credit_accounts": generate_rows(
            150,
            "account_id",
            sex=[None, "male", "female", "Male", "female ", "", "1"],
            age_years=[
                None,
                -1,
                0,
                4,
                5,
                30,
                31,
                32,
                33,
                34,
                35,
                36,
                37,
                89,
                90,
                95,
                96,
                120,
            ],
            age_class=TEXTS[:6],
            occupation=[*TEXTS, "age_class", "(null)"],
            no_of_dependents=[None],
            duration_months=[None, 12, 12, 12, 24],
            account_balance=doubles,
            credit_amount=doubles,
        ),
        "recalls": generate_rows(
            150,
            "entry_id",
            n_duplicates=50,
            recall_number=[*TEXTS, *map(str, range(30))],
            report_date=[
                None,
                datetime(2013, 1, 1),
                period_end,
                period_end + timedelta(microseconds=1),
                TIMESTAMPS[1],
            ],
            product_type=TEXTS,
            product_description=FREE_TEXTS,
            address_1=FREE_TEXTS,
            city=[
                None,
                "",
                "San",
                "San Orvado",
                "South San Orvado",
                "san orvado",
                "Los Merrinos",
                "Nice",
                "Nice\n",
            ],
            postal_code=[
                None,
                "",
                "704",
                "00704-1234",
                " 704",
                "12",
                "-12",
                "12\n",
                "1234567890",
                "9",
                "Q7Z",
            ],
            country=TEXTS,
            received_at=[
                cutoff,
                cutoff - timedelta(microseconds=1),
                datetime(2014, 3, 9, 2, 30),
            ],
        ),
        "games": generate_rows(
            60,
            "game_id",
            n_duplicates=10,
            home_team_name=[
                None,
                "Nat",
                "Natives",
                "nat",
                "Kelpwrights",
                "Kelpwrights ",
            ],
            away_team_name=[None, "Emberlarks", "Nat\n", "Others"],
            home_final_runs=[None, 0, 3, 10],
            away_final_runs=[None, 0, 3, -1],
        ),
        "embeddings": generate_rows(
            60,
            "vec_id",
            embedding=[
                None,
                [],
                [1.0],
                *([invalid, *vectors[0][1:]] for invalid in NOT_FINITE),
                *vectors,
            ],
        ),
        "customer": generate_rows(
            20, "c_custkey", c_name=TEXTS, c_mktsegment=TEXTS, c_acctbal=doubles
        ),
        "supplier": generate_rows(10, "s_suppkey", s_acctbal=doubles),
        "orders": generate_rows(
            40,
            "o_orderkey",
            o_custkey=[None, 1, 1, 1, 2, 3, 99],
            o_orderpriority=[None, "1-URGENT", "1-URGENT", "1-urgent"],
            o_orderdate=[None, *TIMESTAMPS],
            o_totalprice=doubles,
        ),
        "lineitem": generate_rows(
            60,
            None,
            n_duplicates=20,
            l_orderkey=[1, 1, 2, 3, 99],
            l_linenumber=[None, 1],
            l_extendedprice=doubles,
        ),
        "point_lines": rows_from_values("line_id", "line_text", POINT_LINES * 2),
        "advertising_lines": rows_from_values(
            "line_id", "line_text", BUDGET_LINES * 2, file_name="budget.csv"
        ),
        "zip_records": rows_from_values("record_id", "payload", PAYLOADS * 2),
    }
