-- The credits of the nominated movies.
INSERT INTO MovieCredits
SELECT m.id, d.id, m.name, d.name
FROM Movies m
JOIN Directors d ON d.id = m.directorId
WHERE m.nominatedToOscar
