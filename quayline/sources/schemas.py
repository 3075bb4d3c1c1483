"""Explicit schemas for the stored tables and the four feeds. Schema inference is not used."""

from datetime import date

# The snapshot's as-of date, and the default reference date for report lookback windows.
REPORT_DATE = date(2024, 6, 30)

_PERSON_DDL = "passeries int, pasnumber int, lname string, fname string, patr string"
_CARGO_LINES_DDL = "cargolines array<struct<cargoid: bigint, weight: decimal(9,3)>>"

STORED_SCHEMAS = {
    "seaport": """
        portid bigint, latitude decimal(6,4), longitude decimal(7,4), portname string,
        staycost decimal(9,2), unloadcost decimal(9,2), countrycode bigint, countryname string""",
    "cruise": "cruiseid bigint, depdate date, ardate date, distance decimal(10,1), warships int",
    "portincruise": "numberincruise bigint, cruiseid bigint, portid bigint",
    "captain": f"captainid bigint, {_PERSON_DDL}, seniority int, permiss boolean",
    "ship": """
        shipid bigint, shipname string, shiptype string, status string, made date,
        servcost decimal(9,2), shiprank string,
        typeid bigint, tonnage decimal(9,3), transpcost decimal(9,3), costcoef decimal(5,2),
        actid bigint, decommissiondate date, reasonid bigint, reasonname string,
        cabins array<struct<
            cabinid: int, typeid: int, typename: string, seats: int, fare: decimal(8,2)>>""",
    "shipincruise": "cruiseid bigint, shipid bigint, captainid bigint",
    "shipclient": f"clientid bigint, {_PERSON_DDL}, photo string",
    "cargo": "cargoid bigint, typeid bigint, typename string, costcoef decimal(5,2)",
    "ticket": """
        ticketid bigint, clientid bigint, fromport bigint, toport bigint, shipid bigint,
        cabinid int, ticketcost decimal(8,2), paymentdate date""",
    "shipmanifest": f"""
        manifestid bigint, shipid bigint, clientid bigint, fromport bigint, toport bigint,
        totalcost decimal(8,2), paymentdate date, {_CARGO_LINES_DDL}""",
}

FEED_SCHEMAS = {
    "booking_request": f"""
        request_seq bigint, sent_at timestamp_ntz, kind string, ticketid bigint, clientid bigint,
        fromport bigint, toport bigint, shipid bigint, cabinid int, paymentdate date,
        {_CARGO_LINES_DDL}""",
    "row_change": """
        change_seq bigint, sent_at timestamp_ntz, tablename string, op string, portid bigint,
        cruiseid bigint, captainid bigint, shipid bigint, clientid bigint, manifestid bigint,
        payload string""",
    "post_release": "change_seq bigint, sent_at timestamp_ntz, cruiseid bigint, shipid bigint",
    "detail_change": """
        change_seq bigint, sent_at timestamp_ntz, tablename string, op string,
        numberincruise bigint, cruiseid bigint, portid bigint, new_number bigint,
        shipid bigint, cabinid int, typeid int, new_cabinid int,
        actid bigint, decommissiondate date, reasonid bigint""",
}

SCHEMAS = STORED_SCHEMAS | FEED_SCHEMAS
