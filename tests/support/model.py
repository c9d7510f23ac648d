"""A brute-force reference model of the join that recomputes the full view after every position."""

from collections import Counter
from datetime import datetime
from itertools import groupby
from typing import NamedTuple


class Movie(NamedTuple):
    seq: int
    movie_id: str
    movie_name: str | None = None
    nominated: bool | None = None
    director_id: str | None = None
    event_ts: datetime | None = None
    table_name: str | None = "Movies"
    is_delete: bool = False


class Director(NamedTuple):
    seq: int
    director_id: str
    director_name: str | None = None
    event_ts: datetime | None = None
    table_name: str | None = "Directors"
    is_delete: bool = False


class ViewRow(NamedTuple):
    movie_id: str
    id: str
    director: str | None
    movie: str | None
    event_ts: datetime | None
    updated_by: str | None


VIEW_COLUMNS = ViewRow._fields
MESSAGE_COLUMNS = ("position", "kind", *VIEW_COLUMNS)


def view(records):
    """Return the view after applying all records, keyed by (director id, movie id)."""
    latest = {(type(r), r[1]): r for r in sorted(records, key=lambda r: r.seq)}
    live = {key: record for key, record in latest.items() if not record.is_delete}
    rows = {}
    for movie in live.values():
        director = live.get((Director, movie.director_id))
        if isinstance(movie, Movie) and movie.nominated and director:
            has_timestamps = movie.event_ts and director.event_ts
            newer_record = (
                movie
                if has_timestamps and movie.event_ts > director.event_ts
                else director
            )
            rows[movie.director_id, movie.movie_id] = ViewRow(
                movie.movie_id,
                f"{movie.director_id}:{movie.movie_id}",
                director.director_name,
                movie.movie_name,
                newer_record.event_ts,
                newer_record.table_name,
            )
    return rows


def diff_views(position, before, after):
    """Yield the retract messages that transform ``before`` into ``after``."""
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old and old != new:
            yield position, "-U" if new else "-D", *old
        if new and old != new:
            yield position, "+U" if old else "+I", *new


def messages(records, step=lambda record: record.seq, remembers=lambda old, new: True):
    """Return each step's retract messages. Records stay in state while ``remembers(old, new)`` holds."""
    emitted, state = Counter(), []
    for position, group in groupby(sorted(records, key=step), key=step):
        group = list(group)
        state = [record for record in state if remembers(record, group[0])]
        emitted.update(diff_views(position, view(state), view(state + group)))
        state += group
    return emitted
