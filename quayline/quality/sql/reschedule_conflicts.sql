-- The captains whom a change of cruise dates would newly double-book.
WITH sent AS (
    SELECT DISTINCT change_seq, cruiseid,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS object
    FROM row_change
    WHERE op = 'update' AND tablename = 'cruise'
), texts AS (
    SELECT change_seq, cruise.*,
           if('depdate' IN json_keys(object), object ->> 'depdate', depdate::VARCHAR) AS leaves,
           if('ardate' IN json_keys(object), object ->> 'ardate', ardate::VARCHAR) AS arrives
    FROM sent JOIN cruise USING (cruiseid)
    WHERE object IS NOT NULL
), moves AS (
    SELECT *, try_cast(leaves AS DATE) AS new_depdate, try_cast(arrives AS DATE) AS new_ardate
    FROM texts
    WHERE leaves SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND arrives SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
)
SELECT DISTINCT change_seq, own.captainid, other.cruiseid AS other_cruiseid, moves.cruiseid
FROM moves
JOIN shipincruise own ON own.cruiseid = moves.cruiseid
JOIN (shipincruise JOIN cruise USING (cruiseid)) other ON other.captainid = own.captainid
WHERE new_ardate > new_depdate AND year(new_depdate) > 0 AND other.cruiseid != moves.cruiseid
  AND new_depdate <= other.ardate AND other.depdate <= new_ardate
  AND NOT (moves.depdate <= other.ardate AND other.depdate <= moves.ardate)
