-- The credits of every movie that has a title, without its subtitle.
INSERT INTO MovieCredits
SELECT m.id, d.id, substring_index(m.name, ':', 1), d.name
FROM Movies m
JOIN Directors d ON d.id = m.directorId
WHERE m.name IS NOT NULL
