-- Ships whose cargo attributes do not match their kind.
SELECT shipid, shiptype, typeid IS NOT NULL AS has_typeid, tonnage IS NOT NULL AS has_tonnage,
       transpcost IS NOT NULL AS has_transpcost
FROM ship
WHERE (shiptype, has_typeid::INTEGER + has_tonnage::INTEGER + has_transpcost::INTEGER) NOT IN (('carg', 3), ('pass', 0))
