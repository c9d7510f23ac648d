"""Jobs that join the stored changelogs into a view: snapshots, time travel and change history."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.changelog import compact_through
from wakeline.operators.consistency import (
    compare_encodings,
    compute_net_changes,
    view_at_cuts,
)
from wakeline.operators.epochs import Epochs
from wakeline.operators.skew import lookup_join
from wakeline.plans.catalog import (
    NOMINATED_MOVIES,
    PAIR_KEY_COLUMNS,
    VIEW_COLUMNS,
    director_log,
    movie_log,
    get_latest_savepoint,
    read_logs,
    read_logs_without_provenance,
    read_savepoints,
    select_view_messages,
)
from wakeline.plans.script import NOMINATED_MOVIES_SCRIPT
from wakeline.sinks.tables import next_version_location, replace_table
from wakeline.sources.tables import read_table
from wakeline.storage import materialize, resolve_work_folder


def join_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the currently nominated movies to their current directors as a batch query."""
    view = NOMINATED_MOVIES.snapshot(*read_logs(spark, data_dir))
    return view.select("movie_id", "director_id", *VIEW_COLUMNS)


def sql_script_view(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the snapshot query from the ``plans/sql`` scripts and insert into their output table."""
    inputs = {
        "movie_log": read_table(spark, data_dir, "movie_changes"),
        "director_log": read_table(spark, data_dir, "director_changes"),
    }
    output_location = next_version_location(
        resolve_work_folder(spark, "script-view", work_dir)
    )
    return NOMINATED_MOVIES_SCRIPT.run(inputs, output_location)


def join_changelog_retract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view's changelog as a retract stream, where an update is -U followed by +U."""
    return select_view_messages(
        NOMINATED_MOVIES.changes(*read_logs(spark, data_dir)).retract()
    )


def join_changelog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view's changelog as an upsert stream, where an update is a single +U."""
    return select_view_messages(
        NOMINATED_MOVIES.changes(*read_logs(spark, data_dir)).upsert()
    )


def view_versions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the view's history as an SCD Type 2 table with validity ranges in log positions."""
    log = NOMINATED_MOVIES.changes(*read_logs(spark, data_dir)).as_log(PAIR_KEY_COLUMNS)
    history = (
        log.settled()
        .versions()
        .select("movie_id", "valid_from", "valid_to", *VIEW_COLUMNS)
    )
    return replace_table(history, resolve_work_folder(spark, "view-history", work_dir))


def view_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the view as of each savepoint."""
    epochs, savepoints = read_savepoints(spark, data_dir)
    snapshots = view_at_cuts(NOMINATED_MOVIES, *read_logs(spark, data_dir), epochs)
    savepoint_snapshots = lookup_join(
        snapshots, savepoints, ["epoch"], spread_by=["movie_id"]
    )
    return savepoint_snapshots.select("savepoint_id", "movie_id", *VIEW_COLUMNS)


def view_diff_between_savepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie-director pairs added, removed or renamed between consecutive savepoints."""
    epochs, savepoints = read_savepoints(spark, data_dir)
    name_columns = ("Directors.director_name AS director", "Movies.movie_name AS movie")
    key_columns = [f"Movies.{name}" for name in PAIR_KEY_COLUMNS]
    view = replace(
        NOMINATED_MOVIES, columns=(*key_columns, *name_columns), key=PAIR_KEY_COLUMNS
    )
    logs = [
        epochs.closed_part(log) for log in read_logs_without_provenance(spark, data_dir)
    ]
    # When savepoints share a position, only the first can differ from its predecessor.
    first_savepoints = savepoints.groupBy(F.expr("epoch AS position")).agg(
        F.expr("min(savepoint_id) AS savepoint_id")
    )
    net_changes = compute_net_changes(view, *logs, epochs).frame
    return lookup_join(
        net_changes, first_savepoints, ["position"], ["before", "after"]
    ).selectExpr(
        "savepoint_id",
        *[
            f"coalesce(after, before).{name} AS {name}"
            for name in ("director_id", "movie_id")
        ],
        "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'"
        " ELSE 'renamed' END AS change_type",
        "before.director AS old_director",
        "before.movie AS old_movie",
        "after.director AS new_director",
        "after.movie AS new_movie",
    )


def net_changes_by_count(
    spark: SparkSession, data_dir: str, batch_size: int = 5000
) -> DataFrame:
    """Return the view's net changes for each batch of ``batch_size`` log positions."""
    logs = read_logs(spark, data_dir)
    messages = compute_net_changes(
        NOMINATED_MOVIES, *logs, Epochs.every(batch_size, *logs)
    ).retract()
    return select_view_messages(messages, position="batch_no")


def replay_compacted_logs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the logs up to the latest savepoint and replay them as a new consumer would.

    The replay yields the same view with fewer messages. Messages after the savepoint are unchanged.
    """
    work_folder = resolve_work_folder(spark, "compacted-logs", work_dir)
    cutoff = get_latest_savepoint(spark, data_dir)

    def compact_log(table_name: str, key: str) -> DataFrame:
        compacted = compact_through(
            read_table(spark, data_dir, table_name), [key], "seq", cutoff
        )
        return replace_table(compacted, work_folder / table_name)

    movies = movie_log(compact_log("movie_changes", "movie_id"))
    directors = director_log(compact_log("director_changes", "director_id"))
    return select_view_messages(NOMINATED_MOVIES.changes(movies, directors).retract())


def view_consistency_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile the batch query with the replayed retract and upsert streams at each savepoint.

    Rows that differ are counted in ``mismatches`` and written to the work folder.
    """
    epochs, savepoints = read_savepoints(spark, data_dir)
    logs = [epochs.closed_part(log) for log in read_logs(spark, data_dir)]
    changes = NOMINATED_MOVIES.changes(*logs)
    changes = replace(changes, frame=materialize(changes.frame))
    snapshots = view_at_cuts(NOMINATED_MOVIES, *logs, epochs)
    comparison = materialize(
        compare_encodings(snapshots, changes, PAIR_KEY_COLUMNS, epochs)
    )
    mismatches = lookup_join(
        comparison.where("NOT agrees"), savepoints, ["epoch"], PAIR_KEY_COLUMNS
    )
    replace_table(mismatches, resolve_work_folder(spark, "mismatches", work_dir))

    cumulative_message_counts = (
        epochs.label(changes.retract())
        .groupBy("epoch")
        .count()
        .selectExpr(f"explode(sequence(epoch, {epochs.count} - 1)) AS epoch", "count")
        .groupBy("epoch")
        .agg(F.expr("sum(count) AS messages"))
    )
    row_count_columns = ["static_rows", "retract_rows", "upsert_rows"]
    totals = comparison.groupBy("epoch").agg(
        *[F.sum(name).alias(name) for name in row_count_columns],
        F.expr("count_if(NOT agrees) AS mismatches"),
    )
    return (
        savepoints.join(cumulative_message_counts, "epoch", "left")
        .join(totals, "epoch", "left")
        .select("savepoint_id", "messages", *row_count_columns, "mismatches")
        .fillna(0)
    )
