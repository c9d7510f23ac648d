"""A 17-event scenario: inserts, renames, a filtered-out row, a foreign key change and deletes."""

from datetime import datetime, timedelta

from tests.support.model import Director, Movie

D1, D2 = "directorId1", "directorId2"
M1, M2, M3 = "movieId1", "movieId2", "movieId3"
EMPIRE_TITLE = "Star Wars: The Empire Strikes Back"

_EVENTS_WITHOUT_TIMESTAMPS = [
    Movie(1, M1, "Inception", True, D1),
    Director(2, D1, "Christopher Nolan"),
    Movie(3, M2, "Tenet", True, D1),
    Director(4, D2, "James Cameron"),
    Movie(5, M3, "Avatar", True, D2),
    Director(6, D1, "Steven Spielberg"),
    Director(7, D2, "Martin Scorsese"),
    Director(8, D1, "Quentin Tarantino"),
    Movie(9, M1, EMPIRE_TITLE, True, D1),
    Movie(10, M3, "Avatar", False, D2),
    Director(11, D2, "Pedro Almodovar"),
    Movie(12, M2, "Tenet", True, D2),
    Director(13, D2, "Guillermo del Toro"),
    Director(14, D1, "Tim Burton"),
    Movie(15, M1, is_delete=True),
    Director(16, D2, is_delete=True),
    Movie(17, M2, "Kill Bill", True, D2),
]
EVENTS = [
    e._replace(event_ts=datetime(2024, 1, 1) + timedelta(seconds=e.seq))
    for e in _EVENTS_WITHOUT_TIMESTAMPS
]

# Expected output messages: event number, kind, id, director and movie.
RETRACT_MESSAGES = [
    (2, "+I", f"{D1}:{M1}", "Christopher Nolan", "Inception"),
    (3, "+I", f"{D1}:{M2}", "Christopher Nolan", "Tenet"),
    (5, "+I", f"{D2}:{M3}", "James Cameron", "Avatar"),
    (6, "-U", f"{D1}:{M1}", "Christopher Nolan", "Inception"),
    (6, "-U", f"{D1}:{M2}", "Christopher Nolan", "Tenet"),
    (6, "+U", f"{D1}:{M1}", "Steven Spielberg", "Inception"),
    (6, "+U", f"{D1}:{M2}", "Steven Spielberg", "Tenet"),
    (7, "-U", f"{D2}:{M3}", "James Cameron", "Avatar"),
    (7, "+U", f"{D2}:{M3}", "Martin Scorsese", "Avatar"),
    (8, "-U", f"{D1}:{M1}", "Steven Spielberg", "Inception"),
    (8, "-U", f"{D1}:{M2}", "Steven Spielberg", "Tenet"),
    (8, "+U", f"{D1}:{M1}", "Quentin Tarantino", "Inception"),
    (8, "+U", f"{D1}:{M2}", "Quentin Tarantino", "Tenet"),
    (9, "-U", f"{D1}:{M1}", "Quentin Tarantino", "Inception"),
    (9, "+U", f"{D1}:{M1}", "Quentin Tarantino", EMPIRE_TITLE),
    (10, "-D", f"{D2}:{M3}", "Martin Scorsese", "Avatar"),
    (12, "-D", f"{D1}:{M2}", "Quentin Tarantino", "Tenet"),
    (12, "+I", f"{D2}:{M2}", "Pedro Almodovar", "Tenet"),
    (13, "-U", f"{D2}:{M2}", "Pedro Almodovar", "Tenet"),
    (13, "+U", f"{D2}:{M2}", "Guillermo del Toro", "Tenet"),
    (14, "-U", f"{D1}:{M1}", "Quentin Tarantino", EMPIRE_TITLE),
    (14, "+U", f"{D1}:{M1}", "Tim Burton", EMPIRE_TITLE),
    (15, "-D", f"{D1}:{M1}", "Tim Burton", EMPIRE_TITLE),
    (16, "-D", f"{D2}:{M2}", "Guillermo del Toro", "Tenet"),
]
UPSERT_MESSAGES = [message for message in RETRACT_MESSAGES if message[1] != "-U"]

TENET_DIRECTORS = (
    "Christopher Nolan",
    "Steven Spielberg",
    "Quentin Tarantino",
    "Pedro Almodovar",
    "Guillermo del Toro",
)
TENET_HISTORY = [
    (seq, TENET_DIRECTORS[:n]) for n, seq in enumerate([3, 6, 8, 12, 13], start=1)
]
