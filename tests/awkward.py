"""A small edge-case dataset: nulls, duplicates, ties, malformed text and invalid dates.

All names and texts are synthetic, and the malformed values are intentional.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime

PATENT_IDS = [
    *(str(number) for number in range(100, 170)),
    "0100",
    "D100",
    "100 ",
    None,
    "NA",
]
INVENTOR_IDS = [*(f"i{number}" for number in range(45)), "É", "𝑘", "Ｚ", None, "null"]
COMPANY_IDS = [*(f"c{number}" for number in range(24)), *["c0"] * 12, "C0", None, ""]
LOCATION_IDS = [*(f"L{number}" for number in range(12)), None, "N/A"]

TYPES = ["utility", "utility", "utility", "design", "Utility", None, "n/a"]
COUNTRIES = ["US", "US", "JP", "DE", "us", " US", "NA", None]
FIRST_NAMES = [
    "Ana",
    "ANA",
    "Élise",
    "élise",
    "\u3000Bo",
    "\u200bCy",
    "N/A",
    " NA",
    None,
]
LAST_NAMES = ["Ruiz", "Ruiz\x1f", "Lund\xa0", 'O"Neil, Jr.', "", None]
ORGANISATIONS = [
    *(
        "Acme, Inc.",
        "ACME Corp",
        "Acne Co",
        "Acmes",
        "Ac𝑘e",
        "Ac𝑙e Ltd",
        "cme",
        "Ácme",
        "ácme",
    ),
    *("Inc.", " ", "Beta\tKK", "None", None),
]
TITLE_WORDS = [
    "Thermal",
    "sensor",
    "ARRAY",
    "gear",
    "Öl",
    "öl",
    "𝑘",
    "x2",
    "sensor-array",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "nan",
    " ",
    '"Quoted" start',
    "a,b\tc\nd",
    "end\\",
    "one\r\ntwo",
    "!?",
]
EDGE_CASE_DATES = [
    *(
        None,
        "unknown",
        "NaN",
        " 2018-06-05",
        "07/12/2022",
        "２０１８-01-01",
        "+201-01-01",
        "201",
    ),
    *(
        "2016",
        "2018-02-29",
        "2016-13-45",
        "20181106",
        "2017-01-03\n",
        "2019-05-05 00:00:00",
    ),
]
PATENT_COLUMNS = ["patent_id", "patent_type", "patent_date", "patent_title"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all raw tables, deterministically for a given seed."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_date(first_year: int, last_year: int, *outliers: str) -> str | None:
        if rng.random() < 0.2:
            return pick([*EDGE_CASE_DATES, *outliers])
        return (
            f"{rng.randint(first_year, last_year)}-{pick(['01-01', '06-30', '12-31'])}"
        )

    def random_text() -> str | None:
        if rng.random() < 0.2:
            return pick(EDGE_CASE_TEXTS)
        return " ".join(rng.choices(TITLE_WORDS, k=rng.randint(1, 9)))

    def make_patent() -> tuple:
        return (
            pick(PATENT_IDS),
            pick(TYPES),
            random_date(2014, 2020, "2024-02-29", "2031-01-07"),
            random_text(),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def make_inventor() -> tuple:
        names = pick(FIRST_NAMES), pick(LAST_NAMES)
        return (
            pick(PATENT_IDS),
            pick("01"),
            pick(INVENTOR_IDS),
            *names,
            pick([*LOCATION_IDS, "?"]),
        )

    def make_assignee() -> tuple:
        assignee_type = pick(["2", "3", "2.0", None])
        return (
            pick(PATENT_IDS),
            "0",
            pick(COMPANY_IDS),
            None,
            pick(ORGANISATIONS),
            assignee_type,
        )

    def make_location() -> tuple:
        return pick(LOCATION_IDS), "x", pick(COUNTRIES)

    def make_application(line_number: int) -> tuple:
        outliers = "1074-01-01", "0199-01-01", "1900-01-01"
        return line_number, None, pick(PATENT_IDS), random_date(2011, 2016, *outliers)

    def make_classification() -> tuple:
        codes = (
            pick(["A", "B", "NA", None]),
            pick(["A1", "A2", "B1", None]),
            pick(["A1/1", "B1/2"]),
        )
        return pick(PATENT_IDS), pick(["0", "1", "00", None]), *codes

    def make_revision(revision_id: int) -> tuple:
        timestamp = pick([None, *(datetime(2026, month, 1) for month in range(1, 9))])
        change_type = pick(["upsert"] * 6 + ["withdraw", "withdraw", "UPSERT", None])
        return (
            revision_id,
            timestamp,
            change_type,
            pick([*PATENT_IDS[-25:], "900"]),
            *make_patent()[1:],
        )

    def make_tsv_shard() -> str:
        columns = rng.sample([*PATENT_COLUMNS, "kind_code"], pick([5, 5, 5, 4]))
        buffer = io.StringIO()
        quoting = pick([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, delimiter="\t", quoting=quoting, lineterminator="\r\n"
        )
        writer.writerow(columns)
        for _ in range(rng.randrange(6)):
            fields = dict(zip(PATENT_COLUMNS, make_patent()))
            writer.writerow(
                [fields.get(name) for name in columns][: pick([9, 9, 9, 3, 0])]
            )
        return (
            pick(["", "\ufeff"])
            + buffer.getvalue()[: pick([None, None, None, -2, -4, 0])]
        )

    line_numbers = rng.sample(range(1000), 110)
    return {
        "raw_patents": add_duplicates([make_patent() for _ in range(130)]),
        "raw_abstracts": add_duplicates(
            [(pick(PATENT_IDS), random_text()) for _ in range(80)]
        ),
        "raw_inventors": add_duplicates([make_inventor() for _ in range(230)]),
        "raw_assignees": add_duplicates([make_assignee() for _ in range(110)]),
        "raw_cpc": add_duplicates([make_classification() for _ in range(140)]),
        "raw_locations": add_duplicates([make_location() for _ in range(22)]),
        "raw_applications": [
            make_application(line_number) for line_number in line_numbers
        ],
        "patent_revisions": add_duplicates(
            [make_revision(number) for number in range(90)]
        ),
        "patent_files": [
            (number, f"shard-{number}.tsv", make_tsv_shard()) for number in range(40)
        ],
    }
