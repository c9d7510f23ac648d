"""Movie and director tables, and the view that joins each nominated movie to its director."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.changelog import ChangeLog
from wakeline.operators.epochs import Epochs
from wakeline.operators.feeds import Feed
from wakeline.operators.join import JoinView
from wakeline.plans.publication import Publication
from wakeline.sources.records import Field, TopicTable
from wakeline.sources.tables import read_table

# Topic definitions, mapping each column to its field in the JSON record value.
MOVIES = TopicTable(
    name="Movies",
    topic="movies",
    key="movie_id",
    fields=(
        Field("movie_id", "id"),
        Field("movie_name", "name"),
        Field("nominated", "nominatedToOscar", "boolean"),
        Field("director_id", "directorId"),
        Field("table_name", "metadata.tableName"),
    ),
    log_time="event_ts",
)
DIRECTORS = TopicTable(
    name="Directors",
    topic="directors",
    key="director_id",
    fields=(
        Field("director_id", "id"),
        Field("director_name", "name"),
        Field("table_name", "metadata.tableName"),
    ),
    log_time="event_ts",
)
DIRECTORS_MOVIES = TopicTable(
    name="DirectorsMovies",
    topic="directors-movies",
    key="id",
    fields=(
        Field("id", "id"),
        Field("director", "director"),
        Field("movie", "movie"),
        Field("nominated", "nominatedToOscar", "boolean"),
        Field("event_ts", "metadata.eventTimestamp", "timestamp_ntz"),
        Field("updated_by", "metadata.updatedBy"),
    ),
    strict=False,
)
INPUT_TOPICS = (MOVIES.topic, DIRECTORS.topic)

# Use the movie's provenance only if it is strictly later; on ties and nulls, use the director's.
_MOVIE_IS_LATER = "Movies.event_ts > Directors.event_ts"

NOMINATED_MOVIES = JoinView(
    child="Movies",
    parent="Directors",
    foreign_key=("director_id",),
    child_filter="nominated",
    columns=(
        "Movies.movie_id",
        "Directors.director_id",
        "concat(Directors.director_id, ':', Movies.movie_id) AS id",
        "Directors.director_name AS director",
        "Movies.movie_name AS movie",
        "Movies.nominated",
        f"IF({_MOVIE_IS_LATER}, Movies.event_ts, Directors.event_ts) AS event_ts",
        f"IF({_MOVIE_IS_LATER}, Movies.table_name, Directors.table_name) AS updated_by",
    ),
    key=("id",),
    key_names_pair=True,
)
MOVIE_PUBLICATION = Publication(
    MOVIES, DIRECTORS, NOMINATED_MOVIES, DIRECTORS_MOVIES, "built-in"
)

# IDs may contain the separator, so concatenated IDs can collide; only the composite key is unique.
PAIR_KEY_COLUMNS = ("movie_id", "director_id")
VIEW_COLUMNS = ("id", "director", "movie", "event_ts", "updated_by")
OUTPUT_COLUMNS = tuple(field.column for field in DIRECTORS_MOVIES.fields)
NAME_COMPARISON_COLUMNS = (
    "stored.director AS stored_director",
    "stored.movie AS stored_movie",
    "expected.director AS expected_director",
    "expected.movie AS expected_movie",
)

MOVIE_COLUMNS = (
    "movie_name",
    "nominated",
    "director_id",
    "event_ts",
    "metadata.table_name",
)
DIRECTOR_COLUMNS = ("director_name", "event_ts", "metadata.table_name")

WATCHED_TITLE = "Velmora Drift"


def movie_log(
    changes_df: DataFrame,
    payload_cols: Sequence[str] = MOVIE_COLUMNS,
    carry: Sequence[str] = (),
) -> ChangeLog:
    return ChangeLog.of(
        changes_df, ["movie_id"], ["seq"], payload_cols, "is_delete", carry
    )


def director_log(
    changes_df: DataFrame,
    payload_cols: Sequence[str] = DIRECTOR_COLUMNS,
    carry: Sequence[str] = (),
) -> ChangeLog:
    return ChangeLog.of(
        changes_df, ["director_id"], ["seq"], payload_cols, "is_delete", carry
    )


def read_movies(
    spark: SparkSession, data_dir: str, payload_cols: Sequence[str] = MOVIE_COLUMNS
) -> ChangeLog:
    return movie_log(read_table(spark, data_dir, "movie_changes"), payload_cols)


def read_directors(
    spark: SparkSession, data_dir: str, payload_cols: Sequence[str] = DIRECTOR_COLUMNS
) -> ChangeLog:
    return director_log(read_table(spark, data_dir, "director_changes"), payload_cols)


def read_logs(spark: SparkSession, data_dir: str) -> tuple[ChangeLog, ChangeLog]:
    return read_movies(spark, data_dir), read_directors(spark, data_dir)


def read_logs_without_provenance(
    spark: SparkSession, data_dir: str
) -> tuple[ChangeLog, ChangeLog]:
    """Read both logs without provenance columns, for jobs that ignore timestamp-only updates."""
    return (
        read_movies(spark, data_dir, ["movie_name", "nominated", "director_id"]),
        read_directors(spark, data_dir, ["director_name"]),
    )


def read_feed(
    spark: SparkSession, data_dir: str, key_cols: Sequence[str] = ("id",)
) -> Feed:
    """Read the change feed from another deployment and flatten its metadata struct."""
    raw_df = read_table(spark, data_dir, "retract_feed")
    messages_df = raw_df.selectExpr("* EXCEPT (metadata)", "metadata.*")
    return Feed(
        messages_df,
        "msg_no",
        tuple(key_cols),
        tuple(c for c in OUTPUT_COLUMNS if c not in key_cols),
    )


def read_savepoints(spark: SparkSession, data_dir: str) -> tuple[Epochs, DataFrame]:
    """Return the epochs delimited by the savepoints, and the epoch that each savepoint closes."""
    savepoints_df = read_table(spark, data_dir, "savepoints")
    epochs = Epochs.at(savepoints_df, "seq")
    return epochs, epochs.label(savepoints_df, "seq").select("savepoint_id", "epoch")


def get_latest_savepoint(spark: SparkSession, data_dir: str) -> int | None:
    """Return the position of the latest savepoint, or None if there are no savepoints."""
    return read_table(spark, data_dir, "savepoints").selectExpr("max(seq)").first()[0]


def select_view_messages(messages_df: DataFrame, position: str = "seq") -> DataFrame:
    """Select the consumer-facing columns from the view's encoded change messages."""
    return messages_df.selectExpr(
        f"position AS {position}", "kind", "movie_id", *VIEW_COLUMNS
    )
