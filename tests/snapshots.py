"""Small test snapshots, as {table: [row, ...]} dicts and as Parquet directories.

All names, passport numbers and malformed payloads are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayline.sources.schemas import SCHEMAS

Rows = dict[str, list[dict]]

SENT_AT = datetime(2024, 7, 1)


def write_table(name: str, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))),
        path,
    )


def write_snapshot(tables: Rows, snapshot_dir: Path) -> str:
    for name in SCHEMAS:
        write_table(name, tables.get(name, []), snapshot_dir / f"{name}.parquet")
    return str(snapshot_dir)


def read_snapshot(snapshot_dir: str) -> Rows:
    return {
        name: pq.read_table(f"{snapshot_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def make_records(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def lines(*pairs: tuple) -> list[dict]:
    return make_records("cargoid weight", *pairs)


def feed(table: str, columns: str, *changes: tuple) -> list[dict]:
    rows = make_records(columns, *changes, tablename=table, sent_at=SENT_AT)
    return [
        row | {"change_seq": seq, "payload": json.dumps(row.get("payload"))}
        for seq, row in enumerate(rows)
    ]


def small_snapshot() -> Rows:
    """Return a snapshot small enough to verify by hand: cargo ship 1, passenger ship 2 and six decommissioned ships."""
    person_defaults = {"passeries": 1234, "lname": "Last", "fname": "First", "patr": ""}
    ship_defaults = {
        "made": date(2000, 1, 1),
        "servcost": 100,
        "shiprank": "A",
        "status": "use",
        "cabins": [],
    }
    ship_defaults |= dict.fromkeys(
        "typeid tonnage transpcost costcoef actid decommissiondate reasonid reasonname".split()
    )
    cabins = make_records(
        "cabinid typeid typename seats fare",
        (1, 1, "single", 1, 100),
        (2, 2, "double", 2, 50),
    )
    payment_date = date(2024, 2, 1)
    return {
        "seaport": make_records(
            "portid portname latitude longitude unloadcost countrycode countryname",
            (1, "Alder", 0, 0, 10, 1, "North"),
            (2, "Birch", 0, 1, 20, 1, "North"),
            (3, "Cedar", 0, 2, 30, 2, "East"),
            (4, "Damson", 0, 3, 40, 3, "South"),
            staycost=5,
        ),
        "cruise": make_records(
            "cruiseid depdate ardate warships",
            (1, date(2024, 3, 10), date(2024, 3, 20), 2),
            (2, date(2024, 3, 20), date(2024, 3, 30), 0),
            (3, date(2023, 6, 30), date(2023, 7, 10), 0),
            (4, date(2024, 8, 1), date(2024, 8, 10), 1),
            distance=100,
        ),
        "portincruise": make_records(
            "numberincruise cruiseid portid",
            *[
                (1, 1, 1),
                (2, 1, 2),
                (3, 1, 3),
                (4, 1, 4),
                (5, 2, 4),
                (6, 2, 1),
                (7, 3, 1),
                (8, 3, 2),
            ],
        ),
        "captain": make_records(
            "captainid pasnumber",
            (1, 100001),
            (2, 100002),
            (3, 100003),
            seniority=1,
            permiss=True,
            **person_defaults,
        ),
        "shipclient": make_records(
            "clientid pasnumber",
            (1, 100001),
            (2, 100002),
            (3, 100003),
            photo="no-photo",
            **person_defaults,
        ),
        "cargo": make_records(
            "cargoid typeid typename costcoef",
            (1, 1, "bulk", 10),
            (2, 1, "bulk", 10),
            (3, 2, "oil", 0),
        ),
        "ship": [
            *make_records(
                "shipid shipname shiptype typeid tonnage transpcost costcoef",
                (1, "One", "carg", 1, 100, 2, 10),
                **ship_defaults,
            ),
            *make_records(
                "shipid shipname shiptype cabins",
                (2, "Two", "pass", cabins),
                **ship_defaults,
            ),
            *make_records(
                "shipid shipname actid decommissiondate reasonid reasonname",
                (3, "Three", 1, date(2023, 5, 1), 1, "age"),
                (4, "Four", 1, date(2023, 5, 1), 1, "age"),
                (5, "Five", 2, date(2023, 9, 1), 2, "fire"),
                (6, "Six", 3, date(2022, 1, 15), 2, "fire"),
                (7, "Seven", 4, date(2022, 11, 1), 1, "age"),
                (8, "Eight", 5, date(2019, 6, 30), 1, "age"),
                **(ship_defaults | {"shiptype": "pass", "status": "dec"}),
            ),
        ],
        "shipincruise": make_records(
            "cruiseid shipid captainid",
            (1, 1, 1),
            (3, 1, 1),
            (1, 2, 2),
            (2, 2, 2),
            (4, 2, 3),
        ),
        "ticket": make_records(
            "ticketid clientid fromport toport cabinid ticketcost paymentdate",
            (1, 1, 1, 2, 1, 100, payment_date),
            (2, 1, 5, 6, 1, 100, payment_date),
            (3, 3, 2, 4, 1, Decimal("0.02"), None),
            (4, 2, 1, 4, 2, 150, payment_date),
            shipid=2,
        ),
        "shipmanifest": make_records(
            "manifestid clientid fromport toport totalcost paymentdate cargolines",
            (1, 1, 1, 3, 284, payment_date, lines((1, 35), (2, 25))),
            (2, 3, 2, 4, Decimal("0.82"), None, lines((1, 40))),
            shipid=1,
        ),
        "booking_request": [],
        "row_change": [],
        "post_release": [],
    }


def large_snapshot() -> Rows:
    """Return `small_snapshot` extended with many clients and port calls that have no bookings."""
    tables, ids = small_snapshot(), range(100, 20_000)
    tables["shipclient"] += [
        tables["shipclient"][0] | {"clientid": n, "pasnumber": 200_000 + n} for n in ids
    ]
    tables["portincruise"] += make_records(
        "numberincruise portid", *((n, n % 4 + 1) for n in ids), cruiseid=4
    )
    return tables


class DirtySnapshotGenerator:
    """Generate a random snapshot with a high rate of every data quality issue the source allows.

    It includes negative and very large IDs, dangling foreign keys, reversed date ranges, and zero or negative
    seats, fares and weights. Many requests and changes conflict on a few cabins, names and passports.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ports = [-3, *range(1, 10), 2**40]
        self.cruises = [-1, *range(1, 20), 2**35]
        self.captains = list(range(0, 14))
        self.ships = [-2, *range(1, 12)]
        self.clients = [-5, *range(1, 40), 2**33]
        self.cargo = list(range(1, 9))
        self.calls, call_id = [], -70
        for _ in range(220):
            call_id += self.often(1, 2, 3, 64, 5000, 2**41, rate=0.15)
            self.calls.append(call_id)
        self.busy_starts = [
            *self.random.sample(range(len(self.calls)), 12),
            126,
            127,
            128,
        ]
        self.posts = self.random.sample(
            [(c, s) for c in [*self.cruises[3:], 99] for s in [*self.ships[2:], 99]], 36
        )

    def tables(self) -> Rows:
        assignments = list(self.posts)
        fixed_assignments = [(cruiseid, 1, 0) for cruiseid in self.cruises[4:12]]
        tables = {
            "seaport": [self.seaport(portid) for portid in self.ports],
            "cruise": [self.cruise(cruiseid) for cruiseid in self.cruises],
            "portincruise": [self.call(index) for index in range(len(self.calls))],
            "captain": [
                self.person()
                | {
                    "captainid": captainid,
                    "seniority": self.often(3, -1),
                    "permiss": True,
                }
                for captainid in self.captains
            ],
            "ship": [self.ship(shipid) for shipid in self.ships],
            "shipincruise": make_records(
                "cruiseid shipid captainid",
                *[(*key, self.id(self.captains)) for key in assignments],
                *fixed_assignments,
            ),
            "shipclient": [
                self.person() | {"clientid": clientid, "photo": "no-photo"}
                for clientid in self.clients
            ],
            "cargo": make_records(
                "cargoid typeid typename costcoef",
                *[(i, 1 + i // 7, "bulk", self.often(5, -1)) for i in self.cargo],
            ),
            "ticket": [
                self.ticket(ticketid)
                for ticketid in self.random.sample(range(-50, 2**34), 400)
            ],
            "shipmanifest": [self.manifest(manifestid) for manifestid in range(-3, 90)],
            "booking_request": self.feed("request_seq", self.request, 900),
            "row_change": self.feed("change_seq", self.change, 2000),
        }
        for table, key in (("ticket", "ticketid"), ("shipmanifest", "manifestid")):
            tables[table] += [
                tables[table][index % 4] | {key: 500 + index} for index in range(6)
            ]
        tables["post_release"] = self.releases(tables["row_change"])
        change_seqs = sorted({change["change_seq"] for change in tables["row_change"]})[
            :900
        ]
        details = [
            self.detail() | {"change_seq": seq, "sent_at": SENT_AT}
            for seq in change_seqs
        ]
        tables["detail_change"] = details + details[::20]
        return tables

    def releases(self, changes: list[dict]) -> list[dict]:
        """Generate release events with sequence numbers and timestamps at or near those of sampled changes."""
        rows = {}
        for change in self.random.sample(changes, 80):
            cruiseid, shipid = self.often(self.any(*self.posts), (None, 1), (99, None))
            seq = change["change_seq"] + self.any(0, 0, 1)
            delay = timedelta(minutes=self.any(-30, 0, 0, 45))
            rows[seq] = (seq, change["sent_at"] + delay, cruiseid, shipid)
        return make_records(
            "change_seq sent_at cruiseid shipid",
            *rows.values(),
            *list(rows.values())[:8],
        )

    def often(self, default, *alternatives, rate: float = 0.1):
        return (
            self.random.choice(alternatives) if self.random.random() < rate else default
        )

    def any(self, *values):
        return self.random.choice(values)

    def id(self, valid_ids: list[int]) -> int:
        return self.often(self.random.choice(valid_ids), 99, rate=0.05)

    def amount(self, max_value: int, scale: int) -> Decimal:
        return Decimal(
            self.often(self.random.randint(1, max_value * 10**scale), 0, -150)
        ).scaleb(-scale)

    def day(self) -> date:
        return self.often(
            date(2024, 6, 20), date(2023, 5, 1), date(2022, 6, 1), rate=0.35
        ) + timedelta(self.random.randint(0, 90))

    def seaport(self, portid: int) -> dict:
        country_code = self.random.randint(1, 4)
        return {
            "portid": portid,
            "latitude": self.often(self.any(-40, 0, 10, 55), 95),
            "longitude": self.often(self.any(-170, 0, 30, 175), -181),
            "portname": self.often(f"Порт {portid}", "Twin", "twin", rate=0.4),
            "staycost": self.amount(90, 2),
            "unloadcost": self.amount(40, 2),
            "countrycode": country_code,
            "countryname": f"Land {country_code}",
        }

    def cruise(self, cruiseid: int) -> dict:
        depdate = self.day()
        return {
            "cruiseid": cruiseid,
            "depdate": depdate,
            "ardate": depdate
            + timedelta(
                self.often(self.random.randint(1, 14), 0, -3, -20, 70, rate=0.25)
            ),
            "distance": self.amount(5000, 1),
            "warships": self.often(self.random.randint(0, 3), 21, -1),
        }

    def call(self, index: int) -> dict:
        cruiseid = self.often(
            self.cruises[3 + index // 13], *self.cruises[5:], 99, rate=0.05
        )
        return {
            "numberincruise": self.calls[index],
            "cruiseid": cruiseid,
            "portid": self.id(self.ports[1:]),
        }

    def person(self) -> dict:
        return {
            "passeries": self.often(self.any(1000, 1001, 9999), 999),
            "pasnumber": self.often(self.random.randint(100000, 100020), 1000000),
            "lname": self.any("Иванов", "Smith"),
            "fname": "Sam",
            "patr": self.any("", "Петрович"),
        }

    def ship(self, shipid: int) -> dict:
        is_cargo_ship = shipid % 2 == 0
        cargo_fields = {
            "typeid": self.often(1, 2, 7, 7, rate=0.3),
            "tonnage": self.often(self.amount(400, 3), 999999),
            "transpcost": self.often(self.amount(9, 3), Decimal("0.002"), 400000),
            "costcoef": self.often(self.amount(20, 2), -300),
        }
        decommission_fields = {
            "actid": shipid // 2,
            "decommissiondate": self.day(),
            "reasonid": self.any(1, 2),
            "reasonname": self.any("fire", "Fire", "износ"),
        }
        cabins = make_records(
            "cabinid typeid seats fare",
            *[
                (
                    cabinid,
                    cabinid % 2,
                    self.often(self.any(1, 2, 4), 0, 5),
                    self.often(self.amount(3, 0), 400000),
                )
                for cabinid in range(self.often(0 if is_cargo_ship else 3, 1))
            ],
            typename="berth",
        )
        return {
            "shipid": shipid,
            "shipname": f"Ship {self.random.randint(0, 25)}",
            "shiptype": self.often("carg" if is_cargo_ship else "pass", "CARG", "pass"),
            "status": self.often("use", "dec", "USE", rate=0.3),
            "made": self.day(),
            "servcost": self.amount(200, 2),
            "shiprank": self.often("A", "D"),
            **{
                name: self.often(value, None, rate=0.05) if is_cargo_ship else None
                for name, value in cargo_fields.items()
            },
            **{
                name: self.often(value, None) if shipid % 3 else None
                for name, value in decommission_fields.items()
            },
            "cabins": cabins,
        }

    def booking(self, ship_ids: list[int]) -> dict:
        start = self.often(
            self.random.choice(self.busy_starts), *range(len(self.calls)), rate=0.3
        )
        end = min(
            max(start + self.often(self.random.randint(1, 4), 0, -2, 150), 0),
            len(self.calls) - 1,
        )
        return {
            "clientid": self.often(self.id(self.clients), 1, rate=0.3),
            "shipid": self.often(self.id(ship_ids), *self.ships),
            "fromport": self.calls[start] + self.often(0, -1, 1, rate=0.05),
            "toport": self.calls[end] + self.often(0, 1, 2**39, rate=0.05),
            "paymentdate": self.often(self.day(), None, rate=0.3),
        }

    def lines(self) -> list[dict]:
        return lines(
            *[
                (self.id(self.cargo), self.amount(40, 3))
                for _ in range(self.random.randint(0, 4))
            ]
        )

    def ticket(self, ticketid: int) -> dict:
        ticket_fields = {
            "ticketid": ticketid,
            "cabinid": self.id([0, 1, 2]),
            "ticketcost": self.amount(6, 0),
        }
        return self.booking([1, 3, 5]) | ticket_fields

    def manifest(self, manifestid: int) -> dict:
        manifest_fields = {
            "manifestid": manifestid,
            "totalcost": self.amount(9, 0),
            "cargolines": self.lines(),
        }
        return self.booking([2, 4, 6]) | manifest_fields

    def feed(self, seq_col: str, make_event, num_events: int) -> list[dict]:
        rows, seq = [], -20
        for i in range(num_events):
            seq += self.often(1, 100, 2**14, 2**40)
            delay = timedelta(
                minutes=self.often(0, 30, 60, 61, 3000),
                microseconds=self.often(0, 1, 999999),
            )
            rows.append(
                {seq_col: seq, "sent_at": SENT_AT + timedelta(minutes=5 * i) - delay}
                | make_event()
            )
        return rows + self.random.choices(rows, k=num_events // 10)

    def request(self) -> dict:
        if self.random.random() < 0.6:
            row = self.ticket(self.random.randint(1, 400)) | {
                "kind": "ticket",
                "cargolines": None,
            }
        else:
            invalid_lines = [
                None,
                {"cargoid": None, "weight": 1},
                *lines((1, None), (8, Decimal("999999.999")), (1, 500000)),
            ]
            cargo_lines = [
                self.often(line, *invalid_lines, rate=0.06) for line in self.lines()
            ]
            row = self.booking([2, 4, 6]) | {
                "kind": "manifest",
                "ticketid": None,
                "cabinid": None,
                "cargolines": cargo_lines,
            }
        row.pop("ticketcost", None)
        row_with_nulls = {
            name: self.often(value, None, rate=0.02) for name, value in row.items()
        }
        return row_with_nulls | {"kind": self.often(row["kind"], "TICKET", rate=0.02)}

    def change(self) -> dict:
        table = self.any(
            "seaport",
            "cruise",
            "captain",
            "ship",
            "shipclient",
            "shipmanifest",
            *["shipincruise"] * 2,
        )
        ids = {
            "portid": self.any(*self.ports, 20, 21),
            "cruiseid": self.any(*self.cruises, *self.cruises[:3] * 3, 30, 30, 31, 99),
            "captainid": self.any(*self.captains, *range(20, 26), 99),
            "shipid": self.any(*self.ships, 20, 20, 21, 99),
            "clientid": self.any(*self.clients[:12], 50, 51, 52),
            "manifestid": self.any(*range(-3, 12), 99),
        }
        op = self.any("insert", "insert", "update", "update", "update", "delete")
        if table == "shipincruise" and op == "insert":
            self.posts.append((ids["cruiseid"], ids["shipid"]))
        elif table == "shipincruise":
            ids["cruiseid"], ids["shipid"] = self.any(*self.posts)
        return {
            "tablename": self.often(table, "ticket", rate=0.01),
            "op": op,
            **{
                name: self.often(value, None, rate=0.2 if op == "insert" else 0.02)
                for name, value in ids.items()
            },
            "payload": self.payload(table, share=0.98 if op == "insert" else 0.4),
        }

    def detail(self) -> dict:
        call_ids = [*self.calls[::9], 7, 8, 9]
        values = {
            "numberincruise": self.any(*call_ids),
            "new_number": self.any(None, self.any(*call_ids)),
            "cruiseid": self.any(1, 2, 30, 31, 99),
            "portid": self.id(self.ports),
            "shipid": self.any(1, 3, 7, 20, 21, 99),
            "cabinid": self.any(-1, 0, 1, 2, 3),
            "new_cabinid": self.any(None, None, None, 0, 1, 2, 3),
            "typeid": self.id([0, 1]),
            "actid": self.any(1, 50),
            "decommissiondate": self.any(None, self.day()),
            "reasonid": self.id([1, 2]),
        }
        return {name: self.often(value, None) for name, value in values.items()} | {
            "tablename": self.often(
                self.any("portincruise", "cabin", "actofdecommission"),
                "ticket",
                rate=0.02,
            ),
            "op": self.often(
                self.any("insert", "update", "update", "delete"), "merge", rate=0.02
            ),
        }

    def payload(self, table: str, share: float) -> str | None:
        if table == "shipincruise":
            return None
        row = {
            "seaport": lambda: self.seaport(self.random.randint(1, 25))
            | {"countrycode": self.often(1, 2, 9)},
            "cruise": lambda: self.cruise(0),
            "captain": lambda: self.person()
            | {"seniority": self.often(2, -1), "permiss": self.often("true", "TRUE")},
            "ship": lambda: self.ship(self.any(1, 2)),
            "shipclient": lambda: self.person() | {"photo": 'a "quoted"\nlink'},
            "shipmanifest": lambda: {
                "totalcost": self.amount(9, 3),
                "paymentdate": self.any(self.day(), None),
            },
        }[table]()
        edge_cases = [
            None,
            "",
            " 1",
            "1\n",
            "1e2",
            "+1",
            "1.",
            "007",
            "-0",
            "0.004",
            "999999.995",
            "2147483648",
        ]
        edge_cases += [
            "9" * 45,
            "2023-02-29",
            "2024-1-1",
            "0000-01-01",
            "я" * 30,
            "🚢" * 31,
        ]
        fields = {
            name: self.often(
                None if value is None else str(value), *edge_cases, rate=0.04
            )
            for name, value in row.items()
            if self.random.random() < share
        }
        text = json.dumps(fields, ensure_ascii=self.any(True, False))
        return self.often(
            text,
            f" {text}\n",
            None,
            "",
            text[:-1],
            f"[{text}]",
            f"{text} x",
            "null",
            rate=0.06,
        )
