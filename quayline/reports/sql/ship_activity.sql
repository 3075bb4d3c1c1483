-- Cruises, bookings and takings of every ship; each distinct price counts once.
SELECT s.shipid, s.shipname,
       (SELECT count(DISTINCT cruiseid) FROM shipincruise a WHERE a.shipid = s.shipid) AS cruises,
       s.shiptype, s.status,
       coalesce(m.n, t.n, 0) AS bookings,
       coalesce(m.takings, t.takings, 0)::DECIMAL(18,2) AS revenue
FROM ship s
LEFT JOIN (SELECT shipid, count(*) AS n, sum(DISTINCT totalcost) AS takings
           FROM shipmanifest GROUP BY 1) m USING (shipid)
LEFT JOIN (SELECT shipid, count(*) AS n, sum(DISTINCT ticketcost) AS takings
           FROM ticket GROUP BY 1) t USING (shipid)
