"""Small tables of edge cases. All data is synthetic, and the malformed text is intentional."""

import csv
import io
from datetime import datetime, timedelta
from random import Random

from blotter.sources.catalog import INCIDENT_HEADERS
from tests.support import listing, format_raw_time

# The first timestamp falls in a DST gap in the test time zone. The offsets hit values at and next to every boundary.
BASE_TIMES = [
    datetime(2021, 3, 14, 2, 30),
    datetime(2019, 12, 31, 23, 45),
    datetime(2020, 2, 29, 12),
]
TIME_OFFSETS = [
    timedelta(days=days, seconds=seconds)
    for days in (0, 0, 1, 14, 30, 45)
    for seconds in (0, 0, 1, 1800)
]
EDGE_CASE_TIMES = [
    None,
    "",
    "unknown",
    "2020-02-02T18:00:00",
    "01/13/2020",
    "02/29/2021 01:00:00 AM",
    "1/2/2020 3:4:5 pm",
]
EDGE_CASE_TIMES += [
    "13/01/2020 01:00:00 AM",
    "01/01/2020 00:30:00 AM",
    "01/01/2020 13:00:00 PM",
    "01/01/2020 01:00:60 AM",
]
EDGE_CASE_TIMES += [
    " 01/01/2020 01:00:00 AM",
    "01/01/2020 01:00:00 AM\n",
    "12/31/1969 11:59:59 Pm",
    "10/10/0999 12:00:00 AM",
]

# Cluster centres: a typical location, plus ones on the antimeridian, at a pole and straddling the equator.
CENTRES = [
    (34.05, -118.25),
    (34.05, -118.25),
    (34.058, -118.251),
    (-16.5, 180.0),
    (89.997, 10.0),
    (0.0004, 32.5),
]
INVALID_POINTS = [
    ("0", "0"),
    (None, None),
    ("34.05", "0.0"),
    ("NaN", "NaN"),
    ("withheld", "-118.2"),
    ("34.05", None),
]
INVALID_POINTS += [
    ("-118.25", "34.05"),
    (" 3.405e1 ", "-118.250"),
    ("34.05d", "-118.25"),
]
INVALID_POINTS += [("1e999", "5"), ("Infinity", "5")]

AREAS = ["Harbour"] * 6 + [
    "harbour",
    "Harbour ",
    "Côte",
    "Drovers' End",
    "Hill",
    "Marsh",
    "Fen",
    "Ｚ",
    "𝒜",
    "",
    None,
]
OFFENCES = ["BURGLARY"] * 5 + [
    "Shed burglary",
    "AGGRAVATED ASSAULT, KNIFE",
    "attempted Aggravated Assault",
] * 2
OFFENCES += [
    "AGGRAVATED  ASSAULT",
    'THEFT OF "E-SCOOTER"',
    "FRAUD OVER $1,200",
    "CAFÉ ROBBERY",
    "CAFE THEFT",
    "",
    None,
]
AGES = ["-1", "0", "17", "18", "19", "24", "25", "64", "65", " 30", "+40\t"]
AGES += ["34.0", "n/a", "1_0", "2147483648", "", None]
STATUSES = [
    "Adult Arrest",
    "Adult Other",
    "Juv Arrest",
    "Juv Other",
    "Invest Cont",
    "Invest Cont",
    "UNK",
]
STATUSES += ["adult arrest", "Adult Arrest ", "", None]
ADDRESSES = ["1 MAIN ST"] * 4 + [
    " 1  main   st ",
    "2 MILL LN",
    "3 MILL\tLN",
    "two\nlines",
    "two\r\nlines",
    "cr\ronly",
]
ADDRESSES += [
    'back\\slash\\"',
    '"',
    '""',
    "#1, rear",
    "null",
    "   ",
    "long note, " * 600,
    "",
    None,
]
CODES = [
    "0100",
    "100",
    "0200",
    "0300",
    "0400",
    "0500",
    "0600",
    "0700",
    "0800",
    "0900",
    "9999",
]

DICTIONARY = [
    "0100 Forced a door",
    "0100 Forced a door",
    "0200 Aimed a SHOTGUN",
    "0200 Fled",
    "0300 Had begun to run",
]
DICTIONARY += [
    "0400",
    "0500  Rode a scooter ",
    "0600\tShowed a weapon",
    "0700 Met at a Café",
    "0800 ",
    "1000 Unused",
]
DICTIONARY += ["", " continued: any other weapon"]

STATIONS = [
    (7, "HARBOUR", "-118.2611", "34.0419"),
    (3, "harbour", "-118.2611", "34.0419"),
    (5, "HARBOUR", "-118.2407", "34.0733"),
    (1, "HARBOUR", None, "34.05"),
    (2, "CÔTE", "179.93", "-16.41"),
    (4, "HILL", "not surveyed", "not surveyed"),
    (6, "MARSH ", "-118.2503", "34.0587"),
    (8, None, "32.47", "0.31"),
    (9, "DROVERS' END", "0", "0"),
    (10, "ISLAND", "20.5", "-60.5"),
]

ZONES = [f"{number:05d}" for number in range(1, 26)] + ["1", "00001 ", "", None]
INCOMES = [
    "$1",
    "$2.675",
    "$1,000,001",
    " $40,000.50 ",
    "$0",
    "-$5",
    "$250,000+",
    "---",
    "",
    None,
]
SIZES = ["1", "2", "8", "2.5", " 3.14 ", "1.75", "4.2", "0", "-2", "2,5", "", None]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every source table. Report numbers are heavily skewed towards the hot key `0001`."""
    rng = Random(seed)
    points = [_random_point_near(rng, centre) for centre in CENTRES for _ in range(4)]
    incidents = [_random_incident_row(rng, points) for _ in range(900)]
    incidents += rng.choices(incidents, k=60)
    incidents += [
        {**row, "dr_no": _random_report_number(rng)}
        for row in rng.choices(incidents, k=40)
    ]
    incidents += _emerging_hotspot_rows()
    rng.shuffle(incidents)
    updates = [
        _random_status_update(rng, update_id)
        for update_id in rng.sample(range(10_000), 500)
    ]
    return {
        "incidents_2010s": incidents[:550],
        "incidents_2020s": incidents[550:],
        "incident_csv_lines": _generate_delivered_lines(rng, incidents),
        "status_updates": updates + rng.choices(updates, k=50),
        "stations": STATIONS,
        "mo_code_lines": [(line,) for line in DICTIONARY],
        "zip_income": [_random_income_row(rng) for _ in range(50)],
        "zip_census": [_random_census_row(rng) for _ in range(50)],
        "block_zips": [
            (*rng.choice(points + INVALID_POINTS), rng.choice(ZONES)) for _ in range(60)
        ],
    }


def _emerging_hotspot_rows() -> list[dict[str, str | None]]:
    """Build a sparse baseline year, then spikes at an existing and a new location, each with a row in another area."""
    rows = [
        listing(
            f"q{n}",
            date_occ=f"{n % 12 + 1}/5/2021 1:00:00 PM",
            lat=f"{40 + n / 50:.2f}",
        )
        for n in range(60)
    ]
    for lat in ("40.001", "45.001"):
        for n, area in enumerate(["Fen", *["Hill"] * 25]):
            rows.append(
                listing(
                    f"{lat} {n}",
                    date_occ="12/5/2021 1:00:00 PM",
                    lat=lat,
                    area_name=area,
                )
            )
    return rows


def _random_report_number(rng: Random) -> str:
    return "0001" if rng.random() < 0.15 else f"{rng.randrange(900):04d}"


def _random_time(rng: Random) -> datetime:
    return rng.choice(BASE_TIMES) + rng.choice(TIME_OFFSETS)


def _random_point_near(rng: Random, centre: tuple[float, float]) -> tuple[str, str]:
    lat, lon = (degrees + rng.uniform(-0.0015, 0.0015) for degrees in centre)
    return f"{lat:.6f}", f"{(lon + 180) % 360 - 180:.6f}"


def _random_incident_row(
    rng: Random, points: list[tuple[str, str]]
) -> dict[str, str | None]:
    def random_raw_time() -> str | None:
        return (
            rng.choice(EDGE_CASE_TIMES)
            if rng.random() < 0.12
            else format_raw_time(_random_time(rng))
        )

    lat, lon = rng.choice(INVALID_POINTS if rng.random() < 0.12 else points)
    codes = rng.choice([" ", "  "]).join(
        rng.choices(CODES, k=rng.choice([0, 1, 1, 2, 3, 14]))
    )
    return {
        "dr_no": _random_report_number(rng),
        "date_rptd": random_raw_time(),
        "date_occ": random_raw_time(),
        "area_name": rng.choice(AREAS),
        "crm_cd_desc": rng.choice(OFFENCES),
        "mocodes": rng.choice([codes] * 6 + [f" {codes} ", None]),
        "vict_age": rng.choice(AGES),
        "premis_desc": rng.choice(["STREET", 'MARKET ("POP-UP"), OPEN', "", None]),
        "status_desc": rng.choice(STATUSES),
        "address": rng.choice(ADDRESSES),
        "lat": lat,
        "lon": lon,
    }


def _random_status_update(rng: Random, update_id: int) -> tuple:
    changed_at = _random_time(rng)
    dr_no = rng.choice(
        [_random_report_number(rng), f"{rng.randrange(40):04d}", f"x{rng.randrange(5)}"]
    )
    return (
        update_id,
        dr_no,
        rng.choice(STATUSES),
        changed_at,
        changed_at + rng.choice(TIME_OFFSETS),
    )


def _random_income_row(rng: Random) -> tuple:
    amount = rng.choice([f"${rng.randrange(20_000, 90_000):,}", rng.choice(INCOMES)])
    return (
        rng.choice(ZONES),
        rng.choice(["Oldtown", "OLDTOWN", "Newtown, Uptown", "", None]),
        amount,
    )


def _random_census_row(rng: Random) -> tuple:
    population = rng.choice(
        [str(rng.randrange(1, 5_000))] * 6 + ["2147483647", "0", "12.5", None]
    )
    age = rng.choice([f"{rng.uniform(20, 60):.1f}"] * 6 + ["0", "(x)", None])
    return rng.choice(ZONES), population, age, "100", rng.choice(SIZES)


def _generate_delivered_lines(rng: Random, incidents: list[dict]) -> list[tuple]:
    columns = list(INCIDENT_HEADERS)
    layouts = [
        columns,
        columns,
        columns[::-1],
        columns[1:],
        [*columns[:3], "desk", "dr_no"],
        ["dr_no"],
    ]
    one_line_rows = [
        row
        for row in incidents
        if {"\r", "\n"}.isdisjoint("".join(filter(None, row.values())))
    ]
    files = {
        "only_header.csv": [",".join(INCIDENT_HEADERS.values())],
        "empty_header.csv": ["", "1"],
    }
    files |= {
        "open_header.csv": ['DR_NO,"LAT', "1,2"],
        "odd_titles.csv": ['" dr_no ",,Lat ', "1,2,3", '"",2,3', ",,"],
    }
    for i, layout in enumerate(layouts):
        quoting = csv.QUOTE_ALL if i % 2 else csv.QUOTE_MINIMAL
        bom = "\N{BYTE ORDER MARK}" if i % 3 == 1 else ""
        header = bom + _csv_line([INCIDENT_HEADERS.get(c, c) for c in layout], quoting)
        lines = [
            _csv_line([row.get(c) for c in layout], quoting)
            for row in rng.choices(one_line_rows, k=25)
        ]
        malformed = [
            "",
            " ",
            header,
            lines[0] + ",extra",
            lines[1] + ',"cut off',
            'a"b' + lines[2],
            '"a"b',
            "short",
        ]
        files[f"drop_{i}.csv"] = [header, *lines, *malformed]
    numbered = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return [*numbered, ("no_header.csv", 2, "1,2")]


def _csv_line(values: list[str | None], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()
