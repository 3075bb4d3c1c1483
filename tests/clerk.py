"""Brute-force reference implementation of the carrier's business rules, one request or change at a time.

It shares no code with the library, so it can serve as an independent test oracle.
"""

import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import accumulate

from tests.snapshots import Rows

CENT = Decimal("0.01")
MILLION = 1_000_000

_PERSON_COLUMN_TYPES = {
    "passeries": "int",
    "pasnumber": "int",
    "lname": 30,
    "fname": 30,
    "patr": 30,
}

# Payload column types: a maximum length for strings, (precision, scale) for decimals, or a type name.
COLUMN_TYPES = {
    "seaport": {
        "latitude": (6, 4),
        "longitude": (7, 4),
        "portname": 200,
        "staycost": (9, 2),
        "unloadcost": (9, 2),
    }
    | {"countrycode": "bigint"},
    "cruise": {
        "depdate": "date",
        "ardate": "date",
        "distance": (10, 1),
        "warships": "int",
    },
    "captain": _PERSON_COLUMN_TYPES | {"seniority": "int", "permiss": "boolean"},
    "ship": {
        "shipname": 30,
        "shiptype": 4,
        "status": 3,
        "made": "date",
        "servcost": (9, 2),
        "shiprank": 1,
    }
    | {"typeid": "bigint", "tonnage": (9, 3), "transpcost": (9, 3)},
    "shipclient": _PERSON_COLUMN_TYPES | {"photo": 500},
    "shipmanifest": {"totalcost": (8, 2), "paymentdate": "date"},
}
KEY_COLUMNS = dict(
    zip(
        COLUMN_TYPES,
        ["portid", "cruiseid", "captainid", "shipid", "clientid", "manifestid"],
    )
)

_DEFAULTS = {
    "warships": 0,
    "seniority": 0,
    "made": date(2024, 6, 30),
    "servcost": 100,
    "photo": "no-photo",
}
_CARGO_SHIP_COLUMNS = ("typeid", "tonnage", "transpcost")
_UNIQUE_KEYS = {
    "seaport": [["portname"], ["latitude", "longitude"]],
    "captain": [["passeries", "pasnumber"]],
    "ship": [["shipname"]],
    "shipclient": [["passeries", "pasnumber"]],
}


def deduplicate_and_sort(feed: list[dict], seq_column: str) -> list[dict]:
    return [row for _, row in sorted({row[seq_column]: row for row in feed}.items())]


class ReferenceModel:
    def __init__(self, tables: Rows):
        self.stored = tables
        self.rows = {
            table: {row[key]: row for row in tables[table]}
            for table, key in KEY_COLUMNS.items()
        }
        self.calls = {row["numberincruise"]: row for row in tables["portincruise"]}
        self.cargo_types = {row["cargoid"]: row["typeid"] for row in tables["cargo"]}
        self.posts = {
            (row["cruiseid"], row["shipid"]): row["captainid"]
            for row in tables["shipincruise"]
        }
        self.ticket_ids = {row["ticketid"] for row in tables["ticket"]}
        self.aboard, self.sold = {}, []
        for row in tables["ticket"]:
            self._take((row["shipid"], row["cabinid"]), row, 1)
        for row in tables["shipmanifest"]:
            self._take(
                row["shipid"], row, sum(line["weight"] for line in row["cargolines"])
            )

    def sell_tickets(self) -> list[tuple]:
        """Process ticket requests and return (request_seq, ticketid, outcome, ticketcost) for each."""
        return [
            (row["request_seq"], row["ticketid"], *self._sell(row))
            for row in self._requests("ticket")
        ]

    def ship_cargo(self) -> dict[int, tuple]:
        """Process manifest requests and return the results keyed by request_seq.

        Each result is (outcome, loaded_weight, totalcost, [(cargoid, weight, line outcome), ...]).
        """
        return {
            row["request_seq"]: self._ship(row) for row in self._requests("manifest")
        }

    def apply(self, table: str | None = None) -> list[tuple[dict, str, dict | None]]:
        """Apply one table's inserts and updates, or the whole feed; return (change, outcome, new row) for each."""
        results = []
        for change in deduplicate_and_sort(self.stored["row_change"], "change_seq"):
            if table is None or (
                change["tablename"] == table and change["op"] != "delete"
            ):
                result = (
                    self._assign(change)
                    if change["tablename"] == "shipincruise"
                    else self._edit(change)
                )
                results.append(
                    (change, result, None)
                    if isinstance(result, str)
                    else (change, "ACCEPTED", result)
                )
        return results

    def replay(self) -> list[tuple]:
        """Replay all three feeds as one merged timeline and return (feed, seq, outcome, price) for each event."""
        releases = [
            row | {"tablename": "shipincruise", "op": "delete"}
            for row in self.stored["post_release"]
        ]
        changes = [
            ("row_change", row)
            for row in deduplicate_and_sort(self.stored["row_change"], "change_seq")
        ]
        changes += [
            ("post_release", row | {"captainid": None})
            for row in deduplicate_and_sort(releases, "change_seq")
        ]
        changes.sort(key=lambda entry: entry[1]["change_seq"])
        requests = [
            ("booking_request", row)
            for row in deduplicate_and_sort(
                self.stored["booking_request"], "request_seq"
            )
        ]
        events = [
            (time, feed, row)
            for queue in (changes, requests)
            for time, (feed, row) in zip(
                accumulate((row["sent_at"] for _, row in queue), max), queue
            )
        ]
        return [
            (
                (feed, row["request_seq"], *self._book(row))
                if "kind" in row
                else (feed, *self._change(row), None)
            )
            for _, feed, row in sorted(events, key=lambda entry: entry[0])
        ]

    def _book(self, request: dict) -> tuple:
        if request["kind"] not in ("ticket", "manifest"):
            return "UNSUPPORTED", None
        outcome, price = (
            self._sell(request)
            if request["kind"] == "ticket"
            else self._ship(request)[::2]
        )
        if outcome == "ACCEPTED":
            self.sold.append(
                request
                if request["kind"] == "manifest"
                else {"clientid": request["clientid"]}
            )
        return outcome, price

    def _change(self, change: dict) -> tuple:
        result = (
            self._assign(change)
            if change["tablename"] == "shipincruise"
            else self._edit(change)
        )
        if isinstance(result, str):
            return change["change_seq"], result
        if change["tablename"] == "shipmanifest":
            bookings = self.aboard[result["shipid"]]
            bookings[:] = [
                (result if row.get("manifestid") == change["manifestid"] else row, n)
                for row, n in bookings
            ]
        if (
            change["tablename"] == "ship"
            and change["op"] != "delete"
            and "typeid" in _parse_json_object(change["payload"])
        ):
            surcharges = [
                item["costcoef"]
                for item in self.stored["cargo"]
                if item["typeid"] == result["typeid"]
            ]
            result["costcoef"] = max(surcharges, default=None)
        return change["change_seq"], "ACCEPTED"

    def _requests(self, kind: str) -> list[dict]:
        return [
            row
            for row in deduplicate_and_sort(
                self.stored["booking_request"], "request_seq"
            )
            if row["kind"] == kind
        ]

    def _take(self, resource_key, booking: dict, amount) -> None:
        self.aboard.setdefault(resource_key, []).append((booking, amount))

    def _use_per_leg(self, resource_key, request: dict) -> list:
        start = request["fromport"]
        end = request["toport"]
        payment_date = request["paymentdate"]
        if start is None or end is None:
            return []
        cruise = self.rows["cruise"].get(self.calls.get(start, {}).get("cruiseid"))
        paid_early = (
            cruise and payment_date and (cruise["depdate"] - payment_date).days >= 7
        )
        bookings = [
            (row, amount)
            for row, amount in self.aboard.get(resource_key, [])
            if paid_early or row["paymentdate"]
        ]
        candidate_legs = (
            range(start, end) if end - start < len(self.calls) else self.calls
        )
        return [
            sum(
                amount
                for row, amount in bookings
                if row["fromport"] <= leg < row["toport"]
            )
            for leg in candidate_legs
            if leg in self.calls and start <= leg < end
        ]

    def _sell(self, request: dict) -> tuple:
        cabin_key = (request["shipid"], request["cabinid"])
        cabins = self.rows["ship"].get(request["shipid"], {}).get("cabins", [])
        cabin = next(
            (cabin for cabin in cabins if cabin["cabinid"] == request["cabinid"]), None
        )
        leg_usage = self._use_per_leg(cabin_key, request)
        fare = CENT if request["paymentdate"] is None else cabin and cabin["fare"]
        price = None if fare is None else fare * len(leg_usage)
        required = [
            request[name]
            for name in (
                "ticketid",
                "clientid",
                "fromport",
                "toport",
                "shipid",
                "cabinid",
            )
        ]
        if cabin and any(used >= cabin["seats"] for used in leg_usage):
            return "CABIN_FULL", None
        if price is not None and price >= MILLION:
            return "NUMERIC_OVERFLOW", None
        if price is None or None in required:
            return "NOT_NULL", None
        if price <= 0:
            return "CHECK", None
        if request["ticketid"] in self.ticket_ids:
            return "DUPLICATE_KEY", None
        port_calls_exist = (
            request["fromport"] in self.calls and request["toport"] in self.calls
        )
        if not (
            cabin
            and port_calls_exist
            and request["clientid"] in self.rows["shipclient"]
        ):
            return "FOREIGN_KEY", None
        self.ticket_ids.add(request["ticketid"])
        self._take(cabin_key, request, 1)
        return "ACCEPTED", price

    def _ship(self, request: dict) -> tuple:
        invalid = ("INVALID", None, None, [])
        ship = self.rows["ship"].get(request["shipid"], {})
        tonnage, rate, surcharge = (
            ship.get(name) for name in ("tonnage", "transpcost", "costcoef")
        )
        ports = [
            self.calls.get(request[column], {}).get("portid")
            for column in ("fromport", "toport")
        ]
        fees = [self.rows["seaport"].get(port, {}).get("unloadcost") for port in ports]
        leg_usage = self._use_per_leg(request["shipid"], request)
        peak_load = max([0, *leg_usage])
        cargo_lines = request["cargolines"]
        if tonnage is not None and peak_load >= tonnage:
            return "SHIP_FULL", None, None, []
        if request["clientid"] not in self.rows["shipclient"] or None in (
            tonnage,
            rate,
            surcharge,
            cargo_lines,
            *fees,
        ):
            return invalid
        if not Decimal("0.005") <= rate * len(leg_usage) < Decimal("999999.995"):
            return invalid

        loaded_weight, line_results = 0, []
        for line in cargo_lines:
            if (
                line is None
                or line["weight"] is None
                or loaded_weight + line["weight"] >= MILLION
            ):
                return invalid
            if (
                ship["typeid"] is None
                or self.cargo_types.get(line["cargoid"]) != ship["typeid"]
            ):
                outcome = "WRONG_TYPE"
            elif peak_load + loaded_weight + line["weight"] > tonnage:
                outcome = "NO_ROOM"
            elif line["weight"] <= 0:
                return invalid
            else:
                outcome = "LOADED"
                loaded_weight = loaded_weight + line["weight"]
            line_results.append((line["cargoid"], line["weight"], outcome))

        if request["paymentdate"] is None:
            rate, fees = CENT, [CENT, CENT]
        price = (
            rate * len(leg_usage) * loaded_weight + sum(fees) * (1 + surcharge * CENT)
        ).quantize(CENT, ROUND_HALF_UP)
        if not 0 < price < MILLION:
            return invalid
        self._take(request["shipid"], request, loaded_weight)
        return "ACCEPTED", loaded_weight, price, line_results

    def _assign(self, change: dict) -> str | dict:
        key = (change["cruiseid"], change["shipid"])
        captain_id = change["captainid"]
        op = change["op"]
        if None in key or (captain_id is None and op != "delete"):
            return "NOT_NULL"
        if op != "insert" and key not in self.posts:
            return "NOT_FOUND"
        if op == "delete":
            del self.posts[key]
            return {}
        other_cruise_ids = [
            other[0]
            for other, assignee in self.posts.items()
            if assignee == captain_id and other != key
        ]
        if (op == "insert" and key in self.posts) or key[0] in other_cruise_ids:
            return "DUPLICATE_KEY"
        cruises = self.rows["cruise"]
        if (
            key[0] not in cruises
            or key[1] not in self.rows["ship"]
            or captain_id not in self.rows["captain"]
        ):
            return "FOREIGN_KEY"
        requested = cruises[key[0]]
        assigned = [cruises[other] for other in other_cruise_ids if other in cruises]
        if any(
            other["depdate"] <= requested["ardate"]
            and requested["depdate"] <= other["ardate"]
            for other in assigned
        ):
            return "CAPTAIN_BUSY"
        self.posts[key] = captain_id
        return {}

    def _edit(self, change: dict) -> str | dict:
        table, op = change["tablename"], change["op"]
        if table not in COLUMN_TYPES or (table == "shipmanifest" and op != "update"):
            return "UNSUPPORTED"
        rows = self.rows[table]
        columns = COLUMN_TYPES[table]
        key = change[KEY_COLUMNS[table]]
        payload = _parse_json_object(change["payload"])
        if payload is None and op != "delete":
            return "MALFORMED"
        if op != "insert" and key not in rows:
            return "NOT_FOUND"
        if op == "delete":
            return "FOREIGN_KEY" if self._has_children(table, key) else rows.pop(key)
        try:
            values = {
                name: _parse_value(text, columns[name])
                for name, text in payload.items()
                if name in columns
            }
        except ValueError:
            return "BAD_VALUE"
        row = (
            rows[key]
            if op == "update"
            else {name: _DEFAULTS.get(name) for name in columns}
        ) | values
        if any(
            row[name] is None
            for name in columns
            if name not in (*_CARGO_SHIP_COLUMNS, "paymentdate")
        ):
            return "NOT_NULL"
        # CHECK constraints apply only to the columns a manifest update sets, but to the whole row for other changes.
        checked_columns = values if table == "shipmanifest" else columns
        if not all(
            row[name] is None or _in_range(name, row) for name in checked_columns
        ):
            return "CHECK"
        if (op == "insert" and key in rows) or any(
            other[unique_key[0]] == row[unique_key[0]]
            and other[unique_key[-1]] == row[unique_key[-1]]
            and other_key != key
            for unique_key in _UNIQUE_KEYS.get(table, [])
            for other_key, other in rows.items()
        ):
            return "DUPLICATE_KEY"
        if table == "seaport" and row["countrycode"] not in {
            port["countrycode"] for port in self.stored["seaport"]
        }:
            return "FOREIGN_KEY"
        if table == "ship" and row["typeid"] not in {None, *self.cargo_types.values()}:
            return "FOREIGN_KEY"
        if (
            table == "ship"
            and [row[name] is None for name in _CARGO_SHIP_COLUMNS]
            != [row["shiptype"] == "pass"] * 3
        ):
            return "SHIP_SUBTYPE"
        rows[("new", change["change_seq"]) if key is None else key] = row
        return row

    def _has_children(self, table: str, key: int) -> bool:
        assignments = [
            {"cruiseid": c, "shipid": s, "captainid": captain}
            for (c, s), captain in self.posts.items()
        ]
        children = (
            assignments
            + self.stored["portincruise"]
            + self.stored["shipmanifest"]
            + self.sold
        )
        children += self.stored["ticket"] if table == "shipclient" else []
        row = self.rows[table][key]
        has_embedded_children = row.get("cabins") or row.get("actid") is not None
        return has_embedded_children or any(
            child.get(KEY_COLUMNS[table]) == key for child in children
        )


def _parse_json_object(payload: str | None) -> dict | None:
    try:
        parsed = json.loads(payload or "")
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _parse_value(text: str | None, column_type):
    if text is None:
        return None
    if isinstance(column_type, int) and len(text) <= column_type:
        return text
    if column_type == "boolean" and text in ("true", "false"):
        return text == "true"
    if column_type == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        return date.fromisoformat(text)
    if column_type in ("int", "bigint") and re.fullmatch(r"-?\d+", text, re.ASCII):
        bound = 2**31 if column_type == "int" else 2**63
        if -bound <= int(text) < bound:
            return int(text)
    if isinstance(column_type, tuple) and re.fullmatch(
        r"-?\d+(\.\d+)?", text, re.ASCII
    ):
        value = Decimal(text).quantize(
            Decimal(10) ** -column_type[1], ROUND_HALF_UP, Context(prec=200)
        )
        if abs(value) < 10 ** (column_type[0] - column_type[1]):
            return value
    raise ValueError(text)


def _in_range(column: str, row: dict) -> bool:
    value = row[column]
    bounds = {
        "latitude": (-90, 90),
        "longitude": (-180, 180),
        "warships": (0, 20),
        "seniority": (0, 2**31),
    }
    bounds |= {"passeries": (1000, 9999), "pasnumber": (100000, 999999)}
    allowed = {
        "shiptype": ["carg", "pass"],
        "status": ["use", "dec"],
        "shiprank": ["A", "B", "C"],
    }
    if column in bounds:
        return bounds[column][0] <= value <= bounds[column][1]
    if column in allowed:
        return value in allowed[column]
    if column == "ardate":
        return value > row["depdate"]
    return (
        value > 0
        if column.endswith("cost") or column in ("distance", "tonnage")
        else True
    )


def bulk_load(tables: Rows) -> tuple[dict[str, dict], list[tuple]]:
    """Return the loaded rows by relation and key, and (relation, row_key, reason) for each rejected row."""
    loaded, rejected = {}, []

    def load_relation(
        relation,
        rows,
        key,
        check_columns="",
        foreign_keys=(),
        table=None,
        pre_check=lambda row: None,
        post_check=lambda row: None,
    ):
        accepted = loaded[relation] = {}
        max_lengths = {
            name: limit
            for name, limit in COLUMN_TYPES.get(table, {}).items()
            if isinstance(limit, int)
        }
        unique_keys = (
            [["cruiseid", "captainid"]]
            if relation == "shipincruise"
            else _UNIQUE_KEYS.get(table, [])
        )
        for row in sorted(rows, key=lambda row: _values(row, key)):
            references = [
                (loaded[parent], _values(row, columns))
                for parent, columns in foreign_keys
            ]
            violations = {
                "TOO_LONG": any(
                    len(row[name]) > limit for name, limit in max_lengths.items()
                ),
                "CHECK": any(
                    row[name] is not None and not _is_valid_for_load(name, row)
                    for name in check_columns.split()
                ),
                "DUPLICATE_KEY": any(
                    all(row[n] == other[n] for n in names)
                    for names in unique_keys
                    for other in accepted.values()
                ),
                "FOREIGN_KEY": any(
                    None not in values and values not in parent_rows
                    for parent_rows, values in references
                ),
            }
            if (
                reason := pre_check(row)
                or next(filter(violations.get, violations), None)
                or post_check(row)
            ):
                rejected.append(
                    (relation, ":".join(map(str, _values(row, key))), reason)
                )
            else:
                accepted[_values(row, key)] = row

    def load_lookup(relation, rows, key, name, check_columns=""):
        versions = {
            _values(row, f"{key} {name} {check_columns}")
            for row in rows
            if None not in (row[key], row[name])
        }
        rows_by_key = {
            row[key]: row
            for row in sorted(rows, key=lambda row: row[name] is not None)
            if row[key] is not None
        }

        def check_lookup_consistency(row):
            return (
                sum(
                    version[0] == row[key] or version[1] == row[name]
                    for version in versions
                )
                != 1
                and "LOOKUP"
            )

        load_relation(
            relation,
            rows_by_key.values(),
            key,
            check_columns,
            pre_check=check_lookup_consistency,
        )

    def check_ship_subtype(ship):
        return [ship[name] is None for name in _CARGO_SHIP_COLUMNS] != [
            ship["shiptype"] == "pass"
        ] * 3 and "SHIP_SUBTYPE"

    def check_required_fields(act):
        return None in (act["decommissiondate"], act["reasonid"]) and "NOT_NULL"

    def check_captain_overlap(assignment):
        existing = [
            other
            for other in loaded["shipincruise"].values()
            if other["captainid"] == assignment["captainid"]
        ]
        requested, *assigned = (
            loaded["cruise"][row["cruiseid"],] for row in [assignment, *existing]
        )
        overlaps = (
            other["depdate"] <= requested["ardate"]
            and requested["depdate"] <= other["ardate"]
            for other in assigned
        )
        return any(overlaps) and "CAPTAIN_BUSY"

    ships = tables["ship"]
    manifests = tables["shipmanifest"]
    cabins = [
        cabin | {"shipid": ship["shipid"]} for ship in ships for cabin in ship["cabins"]
    ]
    acts = [ship for ship in ships if ship["actid"] is not None]
    lines = [
        row | line | {"place": position}
        for row in manifests
        for position, line in enumerate(row["cargolines"], 1)
    ]
    ship_fk = ("ship", "shipid")
    cruise_fk = ("cruise", "cruiseid")
    cargo_type_fk = ("cargotype", "typeid")
    booking_fks = [
        ("client", "clientid"),
        ("portincruise", "fromport"),
        ("portincruise", "toport"),
    ]

    load_lookup("country", tables["seaport"], "countrycode", "countryname")
    load_lookup("cargotype", tables["cargo"], "typeid", "typename", "costcoef")
    load_lookup("cabintype", cabins, "typeid", "typename", "seats fare")
    load_lookup("decommissionreason", ships, "reasonid", "reasonname")
    port_checks = "latitude longitude staycost unloadcost"
    load_relation(
        "port",
        tables["seaport"],
        "portid",
        port_checks,
        [("country", "countrycode")],
        "seaport",
    )
    load_relation("cruise", tables["cruise"], "cruiseid", "ardate distance warships")
    load_relation(
        "captain",
        tables["captain"],
        "captainid",
        "passeries pasnumber seniority",
        table="captain",
    )
    load_relation(
        "client",
        tables["shipclient"],
        "clientid",
        "passeries pasnumber",
        table="shipclient",
    )
    load_relation("cargo", tables["cargo"], "cargoid", foreign_keys=[cargo_type_fk])
    ship_checks = "shiptype status shiprank servcost tonnage transpcost"
    load_relation(
        "ship",
        ships,
        "shipid",
        ship_checks,
        [cargo_type_fk],
        "ship",
        post_check=check_ship_subtype,
    )
    load_relation(
        "cabin", cabins, "shipid cabinid", "cabinid", [ship_fk, ("cabintype", "typeid")]
    )
    load_relation(
        "actofdecommission",
        acts,
        "shipid",
        foreign_keys=[ship_fk, ("decommissionreason", "reasonid")],
        pre_check=check_required_fields,
    )
    load_relation(
        "portincruise",
        tables["portincruise"],
        "numberincruise",
        foreign_keys=[cruise_fk, ("port", "portid")],
    )
    assignment_fks = [cruise_fk, ship_fk, ("captain", "captainid")]
    load_relation(
        "shipincruise",
        tables["shipincruise"],
        "cruiseid shipid",
        foreign_keys=assignment_fks,
        post_check=check_captain_overlap,
    )
    load_relation(
        "ticket",
        tables["ticket"],
        "ticketid",
        "ticketcost",
        [*booking_fks, ("cabin", "shipid cabinid")],
    )
    load_relation(
        "shipmanifest", manifests, "manifestid", "totalcost", [*booking_fks, ship_fk]
    )
    line_fks = [("shipmanifest", "manifestid"), ("cargo", "cargoid")]
    load_relation("shipmanifestrow", lines, "manifestid place", "weight", line_fks)
    return loaded, rejected


def _values(row: dict, columns: str) -> tuple:
    return tuple(row[column] for column in columns.split())


def _is_valid_for_load(column: str, row: dict) -> bool:
    if column in ("cabinid", "fare", "weight", "seats"):
        return row[column] > 0 and (column != "seats" or row[column] <= 4)
    return row[column] >= 0 if column == "costcoef" else _in_range(column, row)


DETAIL_SPECS = {
    "portincruise": ("numberincruise", "new_number", "cruiseid portid"),
    "cabin": ("shipid cabinid", "new_cabinid", "typeid"),
    "actofdecommission": ("shipid", None, "actid decommissiondate reasonid"),
}


def apply_detail_changes(tables: Rows) -> tuple[list[tuple], dict[str, dict]]:
    """Return each detail change's outcome and resulting values, and the final rows by table and key."""
    cabins = [
        cabin | {"shipid": ship["shipid"]}
        for ship in tables["ship"]
        for cabin in ship["cabins"]
    ]
    initial_rows = [
        tables["portincruise"],
        cabins,
        [ship for ship in tables["ship"] if ship["actid"] is not None],
    ]
    state = {
        table: {_values(row, DETAIL_SPECS[table][0]): row for row in rows}
        for table, rows in zip(DETAIL_SPECS, initial_rows)
    }
    booked_calls = {
        (row[column],)
        for row in tables["ticket"] + tables["shipmanifest"]
        for column in ("fromport", "toport")
    }
    referenced_keys = {
        "portincruise": booked_calls,
        "cabin": {_values(row, "shipid cabinid") for row in tables["ticket"]},
    }
    parent_tables = {
        "cruiseid": tables["cruise"],
        "portid": tables["seaport"],
        "typeid": cabins,
    }
    parent_tables |= dict.fromkeys(["shipid", "reasonid"], tables["ship"])
    created_seq = {
        name: {row[name]: float("-inf") for row in parent_rows}
        for name, parent_rows in parent_tables.items()
    }
    for table in ("cruise", "ship"):
        for change, outcome, _ in ReferenceModel(tables).apply(table):
            if outcome == "ACCEPTED":
                created_seq[KEY_COLUMNS[table]].setdefault(
                    change[KEY_COLUMNS[table]], change["change_seq"]
                )

    def apply_change(change: dict) -> str | dict:
        table_name, op, seq = _values(change, "tablename op change_seq")
        if table_name not in DETAIL_SPECS or op not in ("insert", "update", "delete"):
            return "UNSUPPORTED"
        (key, new_key_column, value_columns), rows = (
            DETAIL_SPECS[table_name],
            state[table_name],
        )
        columns = f"{key} {value_columns}".split()
        old_key = None if op == "insert" else _values(change, key)
        if old_key and old_key not in rows:
            return "NOT_FOUND"
        base_row = rows.get(
            old_key,
            {
                "decommissiondate": change["sent_at"].date(),
                "numberincruise": ("new", seq),
            },
        )
        row = {
            name: base_row.get(name) if change[name] is None else change[name]
            for name in columns
        }
        if op == "update" and change.get(new_key_column) is not None:
            row[key.split()[-1]] = change[new_key_column]
        if op != "delete":
            checks = {
                "NOT_NULL": lambda: None in row.values(),
                "CHECK": lambda: row.get("cabinid", 1) <= 0,
                "DUPLICATE_KEY": lambda: _values(row, key) in rows.keys() - {old_key},
                "FOREIGN_KEY": lambda: any(
                    created_seq[n].get(row[n], float("inf")) > seq
                    for n in row
                    if n in created_seq
                ),
            }
            if violation := next(
                (name for name, is_violated in checks.items() if is_violated()), None
            ):
                return violation
        if old_key in referenced_keys.get(table_name, ()) and (
            op == "delete" or _values(row, key) != old_key
        ):
            return "FOREIGN_KEY"
        rows.pop(old_key, None)
        return {} if op == "delete" else rows.setdefault(_values(row, key), row)

    output_columns = " ".join(
        value_columns for *_, value_columns in DETAIL_SPECS.values()
    ).split()
    raw_results = [
        (change["change_seq"], apply_change(change))
        for change in deduplicate_and_sort(tables["detail_change"], "change_seq")
    ]
    results = [
        (seq, result, {}) if isinstance(result, str) else (seq, "ACCEPTED", result)
        for seq, result in raw_results
    ]
    return [
        (seq, outcome, *map(row.get, output_columns)) for seq, outcome, row in results
    ], state
