"""The carrier's declared constraints, shared by the audit and ingest jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from quayline.sources.schemas import REPORT_DATE


@dataclass(frozen=True)
class Field:
    """A column that a change event can set. `limit` is the maximum length in code points; `default` is uncast text."""

    name: str
    type: str
    limit: int | None = None
    required: bool = True
    default: str | None = None


@dataclass(frozen=True)
class Reference:
    """A foreign key: `table.column` must be null or match a value of `parent.parent_column`."""

    table: str
    column: str
    parent: str
    parent_column: str


PRIMARY_KEYS = {
    "seaport": ("portid",),
    "cruise": ("cruiseid",),
    "portincruise": ("numberincruise",),
    "captain": ("captainid",),
    "ship": ("shipid",),
    "shipincruise": ("cruiseid", "shipid"),
    "shipclient": ("clientid",),
    "cargo": ("cargoid",),
    "ticket": ("ticketid",),
    "shipmanifest": ("manifestid",),
}

# Master data tables, whose rows the change feed inserts, updates and deletes by a single-column primary key.
MASTER_KEYS = {
    table: PRIMARY_KEYS[table][0]
    for table in ("seaport", "cruise", "captain", "ship", "shipclient")
}

# All other stored columns are NOT NULL.
NULLABLE_COLUMNS = {
    "ship": (
        "typeid",
        "tonnage",
        "transpcost",
        "costcoef",
        "actid",
        "decommissiondate",
        "reasonid",
        "reasonname",
    ),
    "ticket": ("paymentdate",),
    "shipmanifest": ("paymentdate",),
}

UNIQUE_KEYS = {
    "seaport": {"portname": ("portname",), "position": ("latitude", "longitude")},
    "captain": {"passport": ("passeries", "pasnumber")},
    "ship": {"shipname": ("shipname",)},
    "shipincruise": {"cruise_captain": ("cruiseid", "captainid")},
    "shipclient": {"passport": ("passeries", "pasnumber")},
}

# Foreign keys between top-level columns. A ticket's cabin and a cargo line's item involve arrays and are excluded.
FOREIGN_KEYS = (
    Reference("portincruise", "cruiseid", "cruise", "cruiseid"),
    Reference("portincruise", "portid", "seaport", "portid"),
    Reference("ship", "typeid", "cargo", "typeid"),
    Reference("shipincruise", "cruiseid", "cruise", "cruiseid"),
    Reference("shipincruise", "shipid", "ship", "shipid"),
    Reference("shipincruise", "captainid", "captain", "captainid"),
    Reference("ticket", "clientid", "shipclient", "clientid"),
    Reference("ticket", "fromport", "portincruise", "numberincruise"),
    Reference("ticket", "toport", "portincruise", "numberincruise"),
    Reference("shipmanifest", "shipid", "ship", "shipid"),
    Reference("shipmanifest", "clientid", "shipclient", "clientid"),
    Reference("shipmanifest", "fromport", "portincruise", "numberincruise"),
    Reference("shipmanifest", "toport", "portincruise", "numberincruise"),
)

# Primary keys of the parent tables among the 17 normalized relations.
PARENT_KEYS = {
    "country": ("countrycode",),
    "port": ("portid",),
    "cruise": ("cruiseid",),
    "portincruise": ("numberincruise",),
    "captain": ("captainid",),
    "cargotype": ("typeid",),
    "cargo": ("cargoid",),
    "ship": ("shipid",),
    "client": ("clientid",),
    "shipmanifest": ("manifestid",),
    "decommissionreason": ("reasonid",),
    "cabintype": ("typeid",),
    "cabin": ("shipid", "cabinid"),
}

# All 22 foreign keys between the normalized relations, as child -> [(parent, *foreign key columns)].
_ROUTE_ENDPOINT_REFERENCES = (("portincruise", "fromport"), ("portincruise", "toport"))
DECLARED_FOREIGN_KEYS = {
    "port": [("country", "countrycode")],
    "portincruise": [("cruise", "cruiseid"), ("port", "portid")],
    "cargo": [("cargotype", "typeid")],
    "ship": [("cargotype", "typeid")],
    "shipincruise": [
        ("captain", "captainid"),
        ("cruise", "cruiseid"),
        ("ship", "shipid"),
    ],
    "shipmanifest": [
        ("client", "clientid"),
        ("ship", "shipid"),
        *_ROUTE_ENDPOINT_REFERENCES,
    ],
    "shipmanifestrow": [("cargo", "cargoid"), ("shipmanifest", "manifestid")],
    "actofdecommission": [("decommissionreason", "reasonid"), ("ship", "shipid")],
    "cabin": [("ship", "shipid"), ("cabintype", "typeid")],
    "ticket": [
        ("client", "clientid"),
        ("cabin", "shipid", "cabinid"),
        *_ROUTE_ENDPOINT_REFERENCES,
    ],
}

_PERSON_FIELDS = (
    Field("passeries", "int"),
    Field("pasnumber", "int"),
    Field("lname", "string", limit=30),
    Field("fname", "string", limit=30),
    Field("patr", "string", limit=30),
)

# The columns that a change event's payload can set, with their types, length limits and defaults.
FIELDS = {
    "seaport": (
        Field("latitude", "decimal(6,4)"),
        Field("longitude", "decimal(7,4)"),
        Field("portname", "string", limit=200),
        Field("staycost", "decimal(9,2)"),
        Field("unloadcost", "decimal(9,2)"),
        Field("countrycode", "bigint"),
    ),
    "cruise": (
        Field("depdate", "date"),
        Field("ardate", "date"),
        Field("distance", "decimal(10,1)"),
        Field("warships", "int", default="0"),
    ),
    "captain": (
        *_PERSON_FIELDS,
        Field("seniority", "int", default="0"),
        Field("permiss", "boolean"),
    ),
    "ship": (
        Field("shipname", "string", limit=30),
        Field("shiptype", "string", limit=4),
        Field("status", "string", limit=3),
        Field("made", "date", default=REPORT_DATE.isoformat()),
        Field("servcost", "decimal(9,2)", default="100.00"),
        Field("shiprank", "string", limit=1),
        Field("typeid", "bigint", required=False),
        Field("tonnage", "decimal(9,3)", required=False),
        Field("transpcost", "decimal(9,3)", required=False),
    ),
    "shipclient": (
        *_PERSON_FIELDS,
        Field("photo", "string", limit=500, default="no-photo"),
    ),
    "shipmanifest": (
        Field("totalcost", "decimal(8,2)"),
        Field("paymentdate", "date", required=False),
    ),
}

_PASSPORT_CHECKS = {
    "passeries": "passeries BETWEEN 1000 AND 9999",
    "pasnumber": "pasnumber BETWEEN 100000 AND 999999",
}

# Range and allowed-value checks, keyed by the column they validate. Null values pass.
CHECK_CONSTRAINTS = {
    "seaport": {
        "latitude": "latitude BETWEEN -90 AND 90",
        "longitude": "longitude BETWEEN -180 AND 180",
        "staycost": "staycost > 0",
        "unloadcost": "unloadcost > 0",
    },
    "cruise": {
        "ardate": "ardate > depdate",
        "distance": "distance > 0",
        "warships": "warships BETWEEN 0 AND 20",
    },
    "captain": {**_PASSPORT_CHECKS, "seniority": "seniority >= 0"},
    "ship": {
        "shiptype": "shiptype IN ('carg', 'pass')",
        "status": "status IN ('use', 'dec')",
        "servcost": "servcost > 0",
        "shiprank": "shiprank IN ('A', 'B', 'C')",
        "tonnage": "tonnage > 0",
        "transpcost": "transpcost > 0",
        "cabinid": "array_min(cabins.cabinid) > 0",
        "seats": "array_min(cabins.seats) >= 1 AND array_max(cabins.seats) <= 4",
        "fare": "array_min(cabins.fare) > 0",
    },
    "shipclient": _PASSPORT_CHECKS,
    "cargo": {"costcoef": "costcoef >= 0"},
    "ticket": {"ticketcost": "ticketcost > 0"},
    "shipmanifest": {
        "totalcost": "totalcost > 0",
        "weight": "array_min(cargolines.weight) > 0",
    },
}

# All three cargo attributes must be set for a cargo ship and null for a passenger ship.
SHIP_TYPE_CHECK = """CASE shiptype
    WHEN 'carg' THEN typeid IS NOT NULL AND tonnage IS NOT NULL AND transpcost IS NOT NULL
    WHEN 'pass' THEN typeid IS NULL AND tonnage IS NULL AND transpcost IS NULL
    ELSE false
END"""


def key_string_sql(columns: Sequence[str]) -> str:
    """Return a SQL expression that concatenates the key columns with ':'. It is null if any column is null."""
    return " || ':' || ".join(f"string({column})" for column in columns)
