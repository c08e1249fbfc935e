"""A small synthetic test dataset consisting mostly of edge cases.

Names, IDs and documents are fictional, and much of the text is deliberately malformed. Values are
sampled from short lists to make key collisions and timestamp ties frequent.
"""

import csv
import io
import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import at

NAMES = [
    *["Alder Clinic"] * 6,
    *(
        "  alder \t CLINIC ",
        "Alder\u00a0Clinic",
        "Alder-Clinic",
        "Alder Clinik",
        "Aldr Clinik",
    ),
    *(
        'Birch "West", Inc.',
        "Birch West Inc",
        "Back\\slash\\",
        "Two\nLines Trust",
        "Alder Clinics",
    ),
    *("École Unie 12", "école unie 13", "Elm 1234", "Elm 12345", "Elm 123456", "nan"),
    *("\U0001d400lder Clinic", "\u2003", " ", "...", "", None),
]
INDUSTRIES = [
    *["healthcare"] * 4,
    "Healthcare",
    "retail ",
    "éducation",
    "ALL",
    "unknown",
    "",
    None,
]
TYPES = [
    "Ransomware",
    "non-RANSOM fraud",
    "Theft",
    "theft",
    "Theft, Loss",
    "it's \\",
    "",
    None,
]
BREACH_SIZES = [
    None,
    0,
    -1,
    -2,
    1,
    2,
    500,
    500,
    500,
    999_999,
    1_000_000,
    1_000_001,
    2**31,
    2**53 + 1,
]
DATES = [
    *(
        date(2024, 1, 1) + timedelta(days=days)
        for days in (0, 0, 7, 14, 22, 29, 30, 59, 60, 90)
    ),
    *(
        date(2021, 2, 28),
        date(2021, 3, 1),
        date(2022, 5, 31),
        date(2023, 12, 31),
        date(2024, 6, 1),
    ),
    *(
        date(1970, 1, 1),
        date(2020, 4, 15),
        date(2023, 1, 31),
        date(2023, 10, 3),
        date(2024, 3, 15),
    ),
]
DATE_STRINGS = [
    *["2024-01-01"] * 5,
    *(
        "1/1/2024",
        "01/31/2024",
        " 2024-02-29 ",
        "2024-03-01T23:30:00-05:00",
        "12/31/2023 8:00",
    ),
    *("2024-01-16", "2024-06-30", "2021-03-01", "1582-10-10", "2024-01-08 and\nmore"),
    *(
        "2024-02-30",
        "2024-1-5",
        "05.01.2024",
        "1/1/24",
        "13/1/2024",
        "0000-01-01",
        "2024-01-01\n",
    ),
    *("\t2024-01-01", "2024-01-011", "pending", " ", "", None),
]
BREACH_SIZE_STRINGS = [
    *(
        "500",
        "500",
        " 500 ",
        "+500",
        "500.9",
        "5e2",
        "-0.9",
        ".5",
        "7.",
        "1000000",
        "1.20e+06",
    ),
    *(
        "999999.99",
        "-1",
        "0000000000000000000000012",
        "9007199254740993",
        "1e-400",
        "1e400",
    ),
    *(
        "9223372036854775808",
        "1,200",
        "12d",
        "NaN",
        "Infinity",
        "0x10",
        "1e",
        ".",
        " ",
        "",
        None,
    ),
]
TIMESTAMPS = [
    at("2024-04-01") + timedelta(hours=hours, microseconds=micros)
    for hours in (0, 1, 5, 168, 169, 400)
    for micros in (-1, 0, 0)
]
CVE_IDS = [
    *(f"CVE-2024-{n}" for n in (*range(1, 40), 100, 1000)),
    " CVE-2024-1",
    "cve-2024-1",
]
RANSOMWARE_USE_VALUES = ["Known", "Unknown", "Yes", " yes", "TRUE", "1", "No", "", None]
CVSS_SCORES = [None, "0.0", "0.1", "4.3", "7.1", "9.8", "10.0"]
SEVERITIES = ["CRITICAL", "HIGH", "MEDIUM", "LOW", "NONE", "high", "unknown", "", None]
TIMESTAMP_STRINGS = [
    *(
        "2024-01-31T23:59:59.999",
        "2024-02-01T00:30:00.000+01:00",
        "2024-02-29T23:30:00-05:30",
    ),
    *("2023-12-10T08:00:00Z", "2024-02-30T08:00:00.000", "not yet", "2024", "", None),
]
HEADERS = [
    [
        "Name of Covered Entity",
        "State",
        "Affected",
        "Breach Submission Date",
        "Type of Breach",
    ],
    ["COVERED ENTITY", "Location", "No. Affected, est.", "DATE", "BREACH TYPE"],
    [
        "Covered Entity, full",
        "Other\nRemarks",
        " Affected ",
        'The "Date"',
        "Breach Type",
    ],
    [
        "Covered Entity",
        "Statement By",
        "Affected",
        "Last Updated",
        "Breach Type",
        "Location",
    ],
    ["Covered Entity", "State", "Headcount", "Day", "Breach Type"],
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for all eight tables, respecting their key and not-null constraints."""
    rng = random.Random(seed)
    return {
        "breach_events": _generate_breach_events(rng),
        "breach_loads": _add_duplicates(rng, _generate_breach_loads(rng)),
        "portal_files": _generate_portal_files(rng),
        "portal_archive": [
            (n * 70_001 - 9, *_generate_disclosure(rng), None, None) for n in range(300)
        ],
        "kev_entries": _generate_kev_entries(rng),
        "kev_feeds": _generate_kev_feeds(rng),
        "cve_enriched": _generate_cve_enriched(rng),
        "nvd_responses": _add_duplicates(rng, _generate_nvd_responses(rng)),
    }


def _choose_values(rng: random.Random, *value_pools: list) -> list:
    return [rng.choice(values) for values in value_pools]


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 4) + rows[:1] * 40
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_breach_events(rng: random.Random) -> list:
    portal_ids = ["alder-clinic-20240101", "alder-clinic-20240131-dup7"]
    portal_ids += ["E-1-dup1", "E-1-dup1-dup2"]
    urls = [f"https://notices.example/{number}" for number in range(300)] + [
        "",
        None,
    ] * 150
    ingestion_times = [
        *map(
            at, ("2024-01-31T23:59:59.999999", "2024-02-01", "2024-03-31", "1969-12-31")
        )
    ]
    value_pools = (
        [*DATES, None],
        NAMES,
        INDUSTRIES,
        TYPES,
        BREACH_SIZES,
        ["CA", "", None],
        ["x", None],
        urls,
    )
    event_ids = portal_ids + [f"E-{number}" for number in range(500)]
    return [
        (event_id, *_choose_values(rng, *value_pools, ingestion_times))
        for event_id in event_ids
    ]


def _generate_breach_loads(rng: random.Random) -> list:
    event_ids = [
        *["E-1"] * 20,
        *(f"E-{n}" for n in range(480, 520)),
        " E-1",
        "e-1",
        " ",
        "",
        None,
    ]
    event_ids.append("alder-clinic-20240101")
    value_pools = (
        DATE_STRINGS,
        NAMES,
        INDUSTRIES,
        TYPES,
        BREACH_SIZE_STRINGS,
        ["NA", ""],
        ["x", ""],
        [""],
    )
    payloads = [_choose_values(rng, *value_pools) for _ in range(150)]
    payloads += payloads[:2] * 60
    return [
        (load_id, line_no, loaded_at, rng.choice(event_ids), *rng.choice(payloads))
        for load_id, loaded_at in zip(
            (-5, 0, 1, 2, 3, 7, 8, 2**40), rng.sample(TIMESTAMPS, 8)
        )
        for line_no in rng.sample(range(-3, 200), rng.choice([1, 40, 90]))
    ]


def _generate_disclosure(rng: random.Random) -> list:
    return _choose_values(
        rng, NAMES, ["CA", " ", "", None], BREACH_SIZE_STRINGS, DATE_STRINGS, TYPES
    )


def _generate_portal_files(rng: random.Random) -> list:
    csv_texts = [None, "", "\ufeff", "\r\n\n"]
    for _ in range(40):
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        buffer.write(rng.choice(["", "\ufeff", line_ending, "\ufeff" + line_ending]))
        writer.writerow(rng.choice(HEADERS))
        for _ in range(rng.choice([0, 1, 12, 30])):
            cells = [*_generate_disclosure(rng), "Laptop", "?"]
            writer.writerow(cells[: rng.choice([0, 1, 4, 5, 5, 6, 7])])
        csv_texts.append(buffer.getvalue().removesuffix(rng.choice(["", line_ending])))
    return [
        (file_id, "export.csv", rng.choice(TIMESTAMPS), text)
        for file_id, text in enumerate(csv_texts)
    ]


def _generate_notes(rng: random.Random) -> str | None:
    first_id, second_id = rng.sample(CVE_IDS, 2)
    return rng.choice(
        [
            None,
            "",
            f"see {first_id}.",
            f"x{first_id}, {second_id}",
            f"{first_id}77",
            "CVE-24-1",
        ]
    )


def _generate_kev_entries(rng: random.Random) -> list:
    keys = dict.fromkeys(
        (rng.choice(CVE_IDS[15:]), rng.choice(DATES)) for _ in range(60)
    )
    vendors = ["Larch", " larch ", "LARCH\t", " ", "", "unknown", None]
    return [
        (
            cve_id,
            *_choose_values(rng, vendors, ["Hub", "hub", "", None], ["Flaw", None]),
            date_added,
        )
        + (
            None,
            "Patch",
            *_choose_values(rng, [*DATES, None], RANSOMWARE_USE_VALUES),
            _generate_notes(rng),
            None,
            at("2024-03-01"),
        )
        for cve_id, date_added in keys
    ]


def _generate_json_body(rng: random.Random, entries: list) -> str | None:
    payload = {"title": "a } b", "vulnerabilities": entries}
    body = json.dumps(payload, indent=rng.choice([None, 1]))
    malformed = [
        body[:-1],
        body[: len(body) // 2],
        f"{body} x",
        f"{body}}}",
        f"{body}]}}",
    ]
    malformed += [
        f"[{body}]",
        body * 2,
        f"{body},{body}",
        body.replace('"', "'"),
        f"{body},",
    ]
    edge_cases = [
        "{}",
        '{"vulnerabilities": null}',
        body.replace("vuln", "Vuln"),
        '{"a": NaX}',
        "null",
    ]
    edge_cases += [f" \n{body}\r\n", "<html></html>", '"text"', "7", " ", "", None]
    return rng.choice([body] * 45 + malformed + edge_cases)


def _drop_random_fields(rng: random.Random, **fields: object) -> dict:
    return {name: value for name, value in fields.items() if rng.random() < 0.9}


def _generate_kev_feeds(rng: random.Random) -> list:
    def generate_entry() -> dict | None:
        fields = _drop_random_fields(
            rng,
            cveID=rng.choice([*CVE_IDS, *CVE_IDS[:1] * 15, "", None]),
            cveid="CVE-1999-1",
            vendorProject=rng.choice(["Larch", "", None]),
            dateAdded=rng.choice(DATE_STRINGS),
            dueDate=rng.choice(["2024-02-01", "2/1/2024", "2024-03-01", "soon", None]),
            knownRansomwareCampaignUse=rng.choice(["Known", "Known", "", None]),
            notes=_generate_notes(rng),
            cwes=["CWE-1"],
        )
        return rng.choice([fields] * 30 + [None])

    bodies = (
        _generate_json_body(
            rng, [generate_entry() for _ in range(rng.choice([0, 1, 15]))]
        )
        for _ in range(90)
    )
    return [
        (n, rng.choice(TIMESTAMPS), f"feed-{n}", body) for n, body in enumerate(bodies)
    ]


def _generate_cve_enriched(rng: random.Random) -> list:
    published_times = [
        at(f"{day}T{time}") for day in DATES for time in ("00:00", "23:59:59.999999")
    ]
    scores = [text and Decimal(text) for text in CVSS_SCORES]
    value_pools = (
        [*published_times, None],
        [None],
        scores,
        SEVERITIES,
        ["NETWORK", "LOCAL", None],
    )
    cwe_ids = [f"CWE-{number}" for number in range(5, 25)] + ["", None]
    return [
        (cve_id, *_choose_values(rng, *value_pools, cwe_ids, TIMESTAMPS))
        for cve_id in rng.sample(CVE_IDS, 32)
    ]


def _generate_nvd_responses(rng: random.Random) -> list:
    def generate_metrics(vector_field: str) -> list | None:
        score, inner_severity, outer_severity = _choose_values(
            rng, CVSS_SCORES, SEVERITIES, SEVERITIES
        )
        cvss_data = {
            "baseScore": score and float(score),
            "baseSeverity": inner_severity,
            vector_field: "NETWORK",
        }
        metric = _drop_random_fields(
            rng,
            baseSeverity=outer_severity,
            cvssData=_drop_random_fields(rng, **cvss_data),
        )
        return rng.choice(
            [None, [], [metric], [metric, {"cvssData": {"baseScore": 1}}]]
        )

    def generate_entry() -> dict:
        weakness = rng.choice(
            [[], [{}], [{"value": "CWE-79"}, {"value": "CWE-80"}], None]
        )
        cve = _drop_random_fields(
            rng,
            id="CVE-1999-1",
            published=rng.choice(TIMESTAMP_STRINGS),
            lastModified=rng.choice(TIMESTAMP_STRINGS),
            weaknesses=[
                {"description": weakness},
                {"description": [{"value": "CWE-20"}]},
            ],
            metrics=_drop_random_fields(
                rng,
                cvssMetricV31=generate_metrics("attackVector"),
                cvssMetricV30=generate_metrics("attackVector"),
                cvssMetricV2=generate_metrics("accessVector"),
            ),
        )
        return _drop_random_fields(rng, cve=cve)

    cve_ids = [*CVE_IDS[:30], *CVE_IDS[:1] * 15]
    statuses = [*[200] * 12, 304, 399, 400, 404, 429, 500, 501, 502, 503, 504, None]
    return [
        (response_id, *_choose_values(rng, cve_ids, TIMESTAMPS, [1, 1, 2], statuses))
        + (
            _generate_json_body(
                rng, [generate_entry() for _ in range(rng.choice([0, 1, 1, 1, 2]))]
            ),
        )
        for response_id in range(240)
    ]
