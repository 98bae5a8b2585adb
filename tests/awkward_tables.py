"""Small tables sampled from a few edge-case values, so that they collide in every combination.

All names, emails, questions and corrupt files here are synthetic test data.
"""

import random
import zipfile
from datetime import date
from decimal import Decimal

from tallyhouse import schemas
from tallyhouse.sources.order_csv import HEADER
from tests.support import csv_bytes, utc, zip_bytes

_DAYS = [
    date(2019, 7, 31),
    date(2019, 8, 1),
    date(2019, 8, 2),
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2020, 2, 29),
    date(2020, 8, 15),
    date(2021, 4, 1),
]
_TIMESTAMPS = [
    utc(2019, 8, 8, 1),
    utc(2019, 12, 31, 23, 59, 59, 999_999),
    utc(2020, 1, 1),
    utc(2020, 1, 1, 2),
    utc(2021, 1, 1),
]
_NAMES = [
    "Ana Lima",
    "ana  lima",
    "Ana Lima\t",
    "Sol",
    "Unknown",
    "Rui da Costa",
    "岚梧",
    "😀",
    "ﬁ",
]
_EMAILS = [
    "pedidos@zuvarel.example",
    "é@correio.example",
    "sol@firma.test",
    "unknown@unknown.com",
    "",
]
_ITEMS = [
    "Trail Bike, M",
    "trail bike, M",
    " Trail Bike ,  G",
    "Cap, M, Blue",
    "Cap,",
    "",
    " ",
]
_MALFORMED_FIELDS = [
    "x",
    "+1",
    "1.5",
    "1e3",
    "1,50",
    "2019-7-1",
    "2021-02-30",
    "9" * 15,
]
_LARGE_INT = 2**33

_CHOICES = {
    "sales_order_number": [f"SO{n}" for n in (*range(12), 10**8, 10**30)]
    + ["so1", "", " ", None],
    "sales_order_line_number": [1, 1, 1, 2, 2, 3, 5, 0, -1, 2**31 - 1, None],
    "order_date": [*_DAYS, None],
    "customer_name": [*_NAMES, "  Ana Lima ", "", "   ", None],
    "email": [*_EMAILS, " É@Correio.example ", "  ", None],
    "item": [*_ITEMS, "New Tent, P", None],
    "quantity": [1, 1, 2, 3, 0, -1, -2, 2**31 - 1, None],
    "unit_price": [
        *map(Decimal, ("4.99", "4.99", "0", "50.005", "99999999999999.9999")),
        None,
    ],
    "tax": [*map(Decimal, ("0", "0.005", "-0.005", "1.2345")), None],
    "sales_amount": [*map(Decimal, ("4.99", "5", "0", "-4.99", "123456789.01")), None],
    "file_name": ["2019.csv", "2020.csv", "2020 b.csv", "ﬁ.csv", "😀.csv"],
    "exported_ts": _TIMESTAMPS,
    "created_ts": _TIMESTAMPS,
    "modified_ts": _TIMESTAMPS,
    "is_flagged": [True, False],
    "customer_id": [*range(-1, 9), _LARGE_INT, _LARGE_INT + 7, None],
    "product_id": [*range(1, 9), _LARGE_INT + 3, None],
    "date_key": [*[int(f"{day:%Y%m%d}") for day in _DAYS], 1, None],
    "measure_term": [
        " QTD ",
        "Total",
        "tax",
        "PREÇO UNITÁRIO",
        "preco unitario",
        "",
        None,
    ],
    "date_from": [*_DAYS, None, None, None, None],
    "date_to": [*_DAYS, None, None, None, None],
}


def _generate_rows(rng: random.Random, table: str, count: int, **choices) -> list[dict]:
    choices = _CHOICES | choices
    columns = [name for name in schemas.TABLE_SCHEMAS[table].names if name in choices]
    return [{name: rng.choice(choices[name]) for name in columns} for _ in range(count)]


def _generate_csv_line(rng: random.Random, row: dict) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        if rng.random() < 0.05:
            text = rng.choice(_MALFORMED_FIELDS)
        return f'"{text}"' if "," in text or text != text.strip() else text

    fields = [format_field(row[name]) for name in schemas.ORDER_FIELDS.names] + [
        "",
        '"a, b"',
    ]
    return ",".join(fields[: rng.choice([9] * 12 + [0, 1, 4, 8, 10, 11])])


def _files(rng: random.Random) -> list[tuple[str, bytes]]:
    def make_lines() -> list[str]:
        return [
            _generate_csv_line(rng, row)
            for row in _generate_rows(rng, "order_lines", 25)
        ]

    return [
        ("2019.csv", csv_bytes(*make_lines(), HEADER)),
        ("2019.CSV", csv_bytes(*make_lines()).replace(b"\n", b"\r\n")),
        ("2020 a+b 50%25 [é].csv", b"\xef\xbb\xbf" + csv_bytes(*make_lines()).rstrip()),
        ("2020_no_header.csv", "\n".join(make_lines()).encode()),
        ("2020_blank_first.csv", "\n".join(["", "", *make_lines()]).encode()),
        ("2020_late_header.csv", b"\r\n" + csv_bytes(*make_lines())),
        ("_2021.csv", csv_bytes(*make_lines())),
        (".2021 10:30.csv", csv_bytes(*make_lines())),
        ("%41.csv", csv_bytes(*make_lines())),
        ("2021 {a,b}*?#=.csv", csv_bytes(*make_lines(), "#SO9,1", ",,,,,,,,", '""')),
        ("2021_mark_then_blank.csv", "\n".join(["\ufeff", *make_lines()]).encode()),
        (
            "2021_spaces.csv",
            csv_bytes("   ", *make_lines(), "\t", "SO8,1,,,,,1,1.23456,1.230000"),
        ),
        (f"_{'ç' * 45}.csv", csv_bytes(*make_lines())),
        (f"2021 {'n' * 300}.CSV", csv_bytes(*make_lines())),
        ("2021_empty.csv", b""),
        ("2021_header_only.csv", HEADER.encode()),
        ("2021.csv.bak", csv_bytes(*make_lines())),
    ]


def _generate_archives(rng: random.Random) -> list[tuple]:
    files = _files(rng)
    members = ("good.csv", files[0][1]), ("notes.txt", b"intact")
    valid_zip = zip_bytes(*members, method=zipfile.ZIP_STORED)
    encrypted_zip = bytearray(valid_zip)
    encrypted_zip[valid_zip.rfind(b"PK\x01\x02") + 8] |= 1
    contents = [
        zip_bytes(
            ("d/", b""),
            ("old.csv/", b""),
            *[(f"d/{name}", data) for name, data in files],
        ),
        zip_bytes(
            ("../2019.csv", files[1][1]), ("e/f/2019.csv", files[2][1]), ("a.txt", b"")
        ),
        zip_bytes(("2019.csv", files[3][1]))[:-30],
        b"not an archive",
        b"",
        zip_bytes(),
        valid_zip.replace(b"intact", b"broken"),
        zip_bytes(("/2019.CSV", files[6][1])),
        bytes(encrypted_zip),
        zip_bytes(
            ("a\\b.csv", files[0][1]), ("x/.csv", files[1][1]), method=zipfile.ZIP_BZIP2
        ),
    ]
    return [
        (
            archive_id,
            f"https://shop{archive_id % 3}.example/orders.zip",
            utc(2022, 1, 1),
            content,
        )
        for archive_id, content in enumerate(contents, start=5)
    ]


def build_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    order_lines = _generate_rows(rng, "order_lines", 300)
    silver = _generate_rows(
        rng, "silver_orders", 120, customer_name=_NAMES, email=_EMAILS
    )
    facts = _generate_rows(rng, "gold_facts", 300)

    customer_keys = rng.sample(
        [(name, email) for name in _NAMES for email in _EMAILS], 30
    )
    customers = [
        (row_id, name, email, name.split(" ")[0], None)
        for row_id, (name, email) in zip(
            [_LARGE_INT, *range(-23, 6)], customer_keys, strict=True
        )
    ]
    sizes = ["M", "M", "G", "M", "", None, None, "M", None, None]
    products = [
        (row_id, item, item and item.split(",")[0].strip(), size)
        for row_id, item, size in zip(
            (1, 2, 3, 4, 5, 6, 20, 7, 21, 22),
            [*_ITEMS, _ITEMS[0], None, None],
            sizes,
            strict=True,
        )
    ]
    dates = [
        (
            day,
            int(f"{day:%Y%m%d}"),
            day.day,
            day.month,
            day.year,
            f"{day:%b-%Y}",
            f"{day:%Y%m}",
        )
        for day in _DAYS[1:]
    ]
    dates += [dates[0], (None,) * 7, (None,) * 7]
    dates += [(date(2020, 6, 1), 20190801, 1, 6, 2020, None, "202006")]
    dates += [(date(2020, 6, 2), None, 2, 6, 2020, "Jun-2020", "202006")]

    # Add order lines that reconcile across layers, some of them duplicated in Gold.
    for i, row in enumerate(silver[:12]):
        (customer_id, name, email, *_), (product_id, item, *_) = (
            customers[0],
            products[0],
        )
        row = row | {"sales_order_number": f"SO5{i}0", "sales_order_line_number": 1}
        row |= {"customer_name": name, "email": email, "item": item}
        silver.append(row)
        order_lines.append(row | {"exported_ts": _TIMESTAMPS[0]})
        facts += [row | {"customer_id": customer_id, "product_id": product_id}] * (
            1 + i % 2
        )

    mostly_null_filters = {
        name: _CHOICES[name] + [None] * len(_CHOICES[name])
        for name in ("customer_id", "product_id")
    }
    requests = _generate_rows(rng, "metric_requests", 400, **mostly_null_filters)
    questions = [
        ("how much did we sell?", "sales_volume"),
        ("QUANTO vendemos? 🙂", "sales_volume"),
        ("what did we pay in wages", "out_of_scope"),
        (None, "time_analysis"),
        ("   ", None),
        ("which size of Trail Bike sells best", None),
    ]
    return {
        "order_archives": _generate_archives(rng),
        "bronze_files": _files(rng),
        "order_lines": order_lines + order_lines[:40],
        "silver_orders": silver + silver[:10],
        "gold_facts": facts + facts[:40],
        "gold_customers": customers,
        "gold_products": products,
        "gold_dates": dates,
        "metric_requests": [row | {"request_id": i} for i, row in enumerate(requests)],
        "asked_questions": [(i, *row) for i, row in enumerate(questions * 2, start=-3)],
    }
