"""Small synthetic edge-case tables with ties, nulls, boundary values and malformed text.

Values are drawn from short lists, so that rows collide in every way an operator has to handle.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

from natledger.plans.lookups import WATCHED_ADDRESS, WATCHED_DEVICE, WATCHED_HOTSPOT
from natledger.store import Table, tables
from tests.samples import NOW, make_log_line, mac, write_table

HOTSPOT_NAMES = [
    WATCHED_HOTSPOT,
    "Cafe",
    "cafe",
    "CAFE",
    "büfe ş",
    "gw1",
    "park",
    "pier",
    "idle",
    "x32",
]
# Some rows reference a deleted hotspot whose id is also the next one to be assigned.
UNKNOWN_HOTSPOT_ID = len(HOTSPOT_NAMES) + 1
HOSTS = [
    *HOTSPOT_NAMES[:4],
    "gw1",
    "GW2",
    "gw3",
    "Park",
    "new-site",
    "NEW-SITE",
    "a,b",
    "büfe",
    "stranger",
]
MACS = [
    WATCHED_DEVICE,
    WATCHED_DEVICE.upper(),
    "00:00:00:00:00:00",
    "00-00-00-00-00-00",
]
MACS += ["unknown", "", "02-00:00-00:00-01", mac(1) + "\n", *map(mac, range(1, 40))]
SOURCE_IPS = [
    WATCHED_ADDRESS,
    "10.1.0.0",
    "10.1.255.255",
    "10.2.0.0",
    "010.001.0.1",
    "10.1.0.256",
]
SOURCE_IPS += ["::1"]
DESTINATION_IPS = [
    "203.0.113.53",
    "203.0.113.5",
    "203.0.113.130",
    "203.0.114.1",
    "198.18.0.1",
    "0.0.0.0",
]
DESTINATION_IPS += [
    "255.255.255.255",
    "1.2.3",
    "1.2.3.4\n",
    "0203.0.113.5",
    "9.9.9.9",
    "203.0.113.054",
]
CIDR_BLOCKS = [
    "203.0.113.0/24",
    "203.0.113.77/24",
    "203.0.113.128/25",
    "203.0.113.53/32",
    "128.0.0.0/1",
]
CIDR_BLOCKS += [
    "203.0.112.0/22",
    "203.0.113.52/30",
    "198.18.0.0/015",
    "198.18.0.0/15",
    "0.0.0.0/08",
]
CIDR_BLOCKS += [
    " 9.9.9.0/24",
    "9.9.9.0/33",
    "9.9.9.0",
    "9.9.256.0/8",
    "2001:db8::/32",
    "10.1.2.3/16",
]
PROTOCOLS = [
    "TCP (SYN)",
    "tcp (ack)",
    "UDP",
    "udp",
    "",
    " TCP",
    "X ()",
    "a)b(c",
    "I (a) (b)",
    None,
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\r",
    " pad\t",
    "çş€",
    "\\N",
]
EDGE_CASE_STRINGS += ["#x", "new", "null", None]
BOUNDARY_TIMES = [
    NOW,
    datetime(2024, 3, 14, 18),
    datetime(2024, 3, 1),
    datetime(2024, 2, 29, 12),
]
BOUNDARY_TIMES += [datetime(2024, 2, day) for day in (1, 14, 15)] + [
    datetime(2024, 1, 1)
]
BOUNDARY_TIMES += [datetime(year, 3, 15) for year in (2019, 2022, 2023)] + [
    datetime(2024, 12, 31, 23, 45)
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    1,
    -1,
    0.5,
    -1e-6,
    60,
    61,
    1799,
    1800,
    1800.5,
    1801,
    -1800,
    3600,
    -3600,
    86400,
]
FILE_PATHS = [
    "r1/cafe/a.log",
    "r1/cafe/b c+d%20.log",
    "r2/cafe/a.log",
    "r1/new-site/[x]*.log",
]
FILE_PATHS += [
    "r1/t.log",
    "r1/cafe/a.log.1",
    "r1/cafe/A.LOG",
    "r1/cafe/archived/x/o.log",
]
FILE_PATHS += [
    "r2/gw3/d.log/in.log",
    "r2/büfe/ş.log",
    "r2/a=b/a.log",
    "r1/archived/e.log",
]
FILE_PATHS += ["r1/Park/archived.log"]


def generate_fuzzed_line(rng: Random) -> str:
    """Generate a log line in which each field is occasionally unusual or malformed."""

    def fuzz(default: str, *edge_cases: str) -> str:
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    day = rng.choice(
        ["Mar  5", "mar 05", "FEB 29", "Feb 14", "Feb 13", "Dec 31", "Mar 16"]
    )
    text = make_log_line(
        time=fuzz(day, "Feb 30", "Foo 5", "Mar 0", "March 5")
        + fuzz(
            " 21:00:00", " 00:00:00", " 21:00:01", " 24:00:00", " 09:15:60", " 9:15:02"
        ),
        host=fuzz(rng.choice(HOSTS), "h" * 255, "ş" * 256),
        out=fuzz("wan1,", "wan1", "wan 1,", "wan 1  ", ",", "w" * 101),
        device=fuzz(
            rng.choice(MACS[8:14]), "unknown", "ş" * 17, "x" * 18, WATCHED_DEVICE
        ),
        protocol=fuzz(
            "TCP (SYN),", "UDP", "TCP (SYN)", "TCP (ACK,FIN),", "TCP (SYN ACK),", "  ,"
        ),
        endpoints=fuzz(
            "10.1.0.7:50000->203.0.113.9:443,",
            "10.1.0.7:50000->203.0.113.9:443",
            "10.1.0.7->203.0.113.9,",
            "NAT 9.10.1.0.0255:070000->1.0.00.4:0 5.5.5.5:5->6.6.6.6:6,",
            "10.1.0.256:1->1.2.3.4:5,",
            "10.1.0.7:1->1.2.3.1000:5,",
            "10.1.0.7:2147483648->1.2.3.4:5,",
            "[2001:db8::1]:1->[2001:db8::2]:2,",
        ),
        size=fuzz(
            "60", "0", "2147483647", "2147483648", "60 extra, len 7", "60x", "", "٣"
        ),
    )
    return fuzz(
        text, "", " \t", f"\t{text} \r", text.replace(" ", " \x0b"), text[:70], "�"
    )


def write_edge_case_tables(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    for table, rows in _tables(Random(seed)).items():
        records = (
            []
            if empty
            else [dict(zip(table.columns, row, strict=True)) for row in rows]
        )
        write_table(output_dir / f"{table.name}.parquet", table, records)
    return str(output_dir)


def _tables(rng: Random) -> dict[Table, list[tuple]]:
    choice = rng.choice

    def random_time() -> datetime:
        return choice(BOUNDARY_TIMES) + timedelta(seconds=choice(OFFSET_SECONDS))

    def maybe_null(value):
        return None if rng.random() < 0.12 else value

    def often_null(value):
        return value if rng.random() < 0.45 else None

    def make_connection(number: int) -> tuple:
        hotspot_id = choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, UNKNOWN_HOTSPOT_ID, None])
        src_mac = choice(
            MACS[:8] if rng.random() < 0.02 else MACS[(hotspot_id or 0) % 9 * 5 :][:6]
        )
        ports = [0, 53, 80, 443, 1023, 1024, 65535, 65536, -1, None]
        return (
            *(
                3 * number,
                hotspot_id,
                random_time(),
                src_mac,
                choice(SOURCE_IPS),
                choice(ports),
                choice(DESTINATION_IPS),
            ),
            *(
                choice(ports),
                choice(PROTOCOLS),
                choice([0, 60, 1152, 2147483647, None]),
            ),
            *(
                choice(EDGE_CASE_STRINGS),
                choice(EDGE_CASE_STRINGS),
                choice(EDGE_CASE_STRINGS),
                choice([generate_fuzzed_line(rng), choice(EDGE_CASE_STRINGS)]),
            ),
            maybe_null(random_time()),
        )

    connections = [make_connection(number) for number in rng.sample(range(1, 900), 700)]
    connections += [
        (row[0] + 1, *row[1:-1], maybe_null(random_time())) for row in connections[:40]
    ]
    scanner_fields = (1, NOW, WATCHED_DEVICE, WATCHED_ADDRESS, 1)
    connections += [
        (
            3 * port + 2,
            *scanner_fields,
            choice(DESTINATION_IPS),
            port,
            *[None] * 6,
            random_time(),
        )
        for port in range(25)
    ]
    user_keys = rng.sample(
        list(product(MACS, (1, 2, 3, 6, UNKNOWN_HOTSPOT_ID, None))), 200
    )
    directories = {
        path[:end]
        for path in FILE_PATHS
        for end, char in enumerate(path)
        if char == "/"
    }
    directories |= {"r1/NEW-SITE", "r2/empty", "r3", "r1/cafe/archived/dir.log"}
    files = [
        (path, False, choice([0, 10, 20]), random_time())
        for path in [*FILE_PATHS[1:], "r1/cafe/none.log"]
    ]
    requests = [
        (
            number,
            maybe_null(random_time()),
            maybe_null(choice([random_time(), datetime(1900, 1, 1)])),
            maybe_null(random_time()),
        )
        + (
            often_null(choice(MACS).upper()),
            often_null(choice(SOURCE_IPS)),
            often_null(choice(DESTINATION_IPS)),
            often_null(1),
        )
        for number in range(120)
    ]
    statuses = ["active"] * 4 + [
        "inactive",
        "Active",
        None,
        "inactive",
        "active",
        "active",
    ]
    return {
        tables.CONNECTION_ROWS: connections,
        tables.HOTSPOTS: [
            (
                number,
                name,
                choice(["a", "A", "a ", None]),
                choice(["10.1.2.3/16", choice(CIDR_BLOCKS), None]),
            )
            + (
                maybe_null(random_time()),
                maybe_null(random_time()),
                status,
                choice(EDGE_CASE_STRINGS),
                choice(EDGE_CASE_STRINGS),
            )
            for number, (name, status) in enumerate(zip(HOTSPOT_NAMES, statuses), 1)
        ],
        tables.USERS: [
            (
                2 * number,
                *user_key,
                random_time(),
                random_time(),
                maybe_null(choice([1, 9])),
                maybe_null(7),
                choice(EDGE_CASE_STRINGS),
            )
            + (maybe_null(random_time()), maybe_null(random_time()))
            for number, user_key in enumerate(user_keys)
        ],
        tables.ALIASES: [
            ("gw1", "PARK"),
            ("gw2", "gw1"),
            ("gw3", "nowhere"),
            ("pier", "Cafe"),
        ],
        tables.ROSTER: [
            (
                number,
                choice([*HOSTS, "cafe "]),
                choice(EDGE_CASE_STRINGS),
                maybe_null(choice(CIDR_BLOCKS)),
                choice(EDGE_CASE_STRINGS),
            )
            for number in rng.sample(range(99), 30)
        ],
        tables.LOG_LINES: [
            (path, number, generate_fuzzed_line(rng), number < 60 or rng.random() < 0.5)
            for path in FILE_PATHS
            for number in range(1, 61)
        ],
        tables.LOG_FILES: files
        + [(path, True, 0, random_time()) for path in sorted(directories)],
        tables.MANIFEST: [
            (
                path,
                choice([mtime, random_time(), random_time()]),
                10,
                choice([0, 30, 60]),
                *[None] * 4,
            )
            for path, _, _, mtime in [*files[1:], ("r1/cafe/gone.log", False, 0, NOW)]
        ],
        tables.IP_RANGES: [
            (number, block, maybe_null(f"C{number}"), maybe_null(f"isp {number}"))
            for number, block in enumerate([*CIDR_BLOCKS, *CIDR_BLOCKS[:4], None])
        ],
        tables.LEGAL_REQUESTS: requests + requests[:10],
        tables.DEVICE_LABELS: [
            (mac_address, choice([0, 0, 1, 2, None]), maybe_null(random_time()))
            for mac_address in MACS
        ],
    }
