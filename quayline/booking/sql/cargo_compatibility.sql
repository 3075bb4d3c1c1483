-- Every requested line, and whether the ship carries its cargo type.
WITH lines AS (
    SELECT request_seq, shipid, generate_subscripts(cargolines, 1)::INTEGER AS line_no, unnest(cargolines) AS line
    FROM (SELECT DISTINCT * FROM booking_request WHERE kind = 'manifest')
)
SELECT request_seq, line_no, line.cargoid, line.weight, coalesce(cargo.typeid = ship.typeid, false) AS type_matches
FROM lines LEFT JOIN cargo ON cargo.cargoid = line.cargoid LEFT JOIN ship USING (shipid)
