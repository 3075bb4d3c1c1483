-- Stored rows that break a range, list or date rule.
WITH verdicts AS (
    SELECT 'seaport' AS tablename, portid AS row_id, MAP {
        'latitude': abs(latitude) > 90, 'longitude': abs(longitude) > 180,
        'staycost': staycost <= 0, 'unloadcost': unloadcost <= 0} AS broken
    FROM seaport
    UNION ALL
    SELECT 'cruise', cruiseid, MAP {
        'ardate': ardate <= depdate, 'distance': distance <= 0, 'warships': warships < 0 OR warships > 20}
    FROM cruise
    UNION ALL
    SELECT 'captain', captainid, MAP {
        'passeries': passeries < 1000 OR passeries > 9999, 'pasnumber': pasnumber < 100000 OR pasnumber > 999999,
        'seniority': seniority < 0}
    FROM captain
    UNION ALL
    SELECT 'shipclient', clientid, MAP {
        'passeries': passeries < 1000 OR passeries > 9999, 'pasnumber': pasnumber < 100000 OR pasnumber > 999999}
    FROM shipclient
    UNION ALL
    SELECT 'ship', shipid, MAP {
        'shiptype': shiptype NOT IN ('carg', 'pass'), 'status': status NOT IN ('use', 'dec'),
        'shiprank': shiprank NOT IN ('A', 'B', 'C'),
        'servcost': servcost <= 0, 'tonnage': tonnage <= 0, 'transpcost': transpcost <= 0}
    FROM ship
    UNION ALL
    SELECT 'ship', shipid, MAP {'cabinid': cabinid <= 0, 'seats': seats < 1 OR seats > 4, 'fare': fare <= 0}
    FROM (SELECT shipid, unnest(cabins, recursive := true) FROM ship)
    UNION ALL
    SELECT 'cargo', cargoid, MAP {'costcoef': costcoef < 0} FROM cargo
    UNION ALL
    SELECT 'ticket', ticketid, MAP {'ticketcost': ticketcost <= 0} FROM ticket
    UNION ALL
    SELECT 'shipmanifest', manifestid, MAP {'totalcost': totalcost <= 0} FROM shipmanifest
    UNION ALL
    SELECT 'shipmanifest', manifestid, MAP {'weight': weight <= 0}
    FROM (SELECT manifestid, unnest(cargolines, recursive := true) FROM shipmanifest)
)
SELECT DISTINCT tablename, row_id, entry.key AS rule
FROM (SELECT tablename, row_id, unnest(map_entries(broken)) AS entry FROM verdicts)
WHERE entry.value
