"""Structured Streaming versions of the load, xG and bet-settlement jobs.

Each job reads a landed table as an append stream and keeps a stored table
current.  The state of every job is a reduction that does not depend on the
order in which rows arrive (a maximum over a struct whose leading fields are
the tie-break keys), so late rows are simply applied and a replay after a
restart gives the same state.  Progress and state live in a checkpoint under
the cluster's shared checkpoint folder.  Each micro-batch writes the table anew
from the state, and a batch that broke off is run again and gives the same table.

No watermark is set: rows that land hundreds of days late must still be
applied, so state is kept per key (per match, per fixture, per
prediction key), which is the size of the stored table itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overround.operators import backtest as B
from overround.operators import matches as M
from overround.operators import xg as X
from overround.session import checkpoint_root
from overround.sources.store import Store, file_stamp, file_system
from overround.sources.tables import Tables


# Raise this when a change makes stored progress or state unusable.
STATE_VERSION = 4


def _job_root(spark: SparkSession, job: str, data_dir: str, table: str, checkpoint: str | None) -> str:
    """The job's checkpoint folder: given, or one per data folder and state version.

    New files land in a table that is a folder.  One that is a single file can
    only be replaced, so another file starts another folder.
    """
    if checkpoint:
        return checkpoint.rstrip("/")
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    key = hashlib.sha1(f"{data_dir.rstrip('/')}|{STATE_VERSION}|{file_stamp(spark, path)}".encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{job}/{key}"


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def landed_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as an append stream of its Parquet files.

    ``{data_dir}/{name}.parquet`` may be one file or a folder that new files
    land in; the schema is taken from the table as it is now.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    casts = [
        F.col(f.name).cast("timestamp").alias(f.name) if f.dataType.typeName() == "timestamp_ntz" else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*casts)


def _snapshot_writer(store: Store, table: str, derive):
    """foreachBatch sink: the stored table anew from the complete state snapshot."""

    def write(snapshot: DataFrame, batch_id: int) -> None:
        store.replace(table, derive(snapshot))

    return write


def _run(query_builder, timeout_s: float | None) -> None:
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    if q.isActive:
        q.stop()
        raise TimeoutError(f"the stream did not catch up within {timeout_s} seconds; run it again to go on")
    if q.exception() is not None:
        raise q.exception()


def stream_feed_to_matches(
    spark: SparkSession,
    data_dir: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Keep the matches table current from the landed results feed.

    The state per match_id is the latest row with both goals, else the
    latest valid row (by landed_at, feed_file, line_no); this equals
    applying the rows as merges in landing order.  Rejected rows are
    appended to a quarantine table with their reason (exactly once, by the
    file sink's own log).  Returns the stored matches table after the stream
    has consumed everything landed so far.
    """
    t = Tables(spark, data_dir)
    root = _job_root(spark, "stream_feed_to_matches", data_dir, "match_feed", checkpoint)
    feed = landed_stream(spark, data_dir, "match_feed", max_files_per_trigger)
    rows = M.parse_feed(feed, t.team_lookup, t.competition_codes)

    state = M.latest_results(rows)
    store = Store(spark, f"{root}/tables")
    _run(
        state.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{root}/state")
        .foreachBatch(_snapshot_writer(store, "matches", lambda df: df)),
        timeout_s,
    )
    _run(
        M.quarantine(rows).writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/quarantine_state")
        .option("path", f"{root}/quarantine"),
        timeout_s,
    )
    return store.read("matches").select(
        "match_id", "kickoff_utc", "goals_home", "goals_away", "total_goals", "over_25", "landed_at"
    )


def stream_settle_bets(
    spark: SparkSession,
    data_dir: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Keep every strategy's flat-stake ledger current as predictions arrive.

    The state is the latest prediction per (model, version, match); each
    micro-batch re-derives the value bets and the ledgers from it, so a
    revised or late prediction takes its place in kickoff order.
    """
    root = _job_root(spark, "stream_settle_bets", data_dir, "predictions", checkpoint)
    preds = landed_stream(spark, data_dir, "predictions", max_files_per_trigger)
    state = B.latest_predictions(preds)
    store = Store(spark, f"{root}/tables")

    def derive(latest: DataFrame) -> DataFrame:
        bets = B.select_from_latest(latest)
        return B.ledger(bets, B.flat_fraction()).select(*B.LEDGER_COLUMNS)

    _run(
        state.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{root}/state")
        .foreachBatch(_snapshot_writer(store, "ledger", derive)),
        timeout_s,
    )
    return store.read("ledger")


def stream_xg_updates(
    spark: SparkSession,
    data_dir: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Apply xG pages to the team statistics as they are fetched.

    The state is the latest fetch of each (league, season, fixture); each
    micro-batch links that snapshot to the stored matches and rewrites the
    statistics table with xg_for and xg_against filled.
    """
    t = Tables(spark, data_dir)
    root = _job_root(spark, "stream_xg_updates", data_dir, "xg_pages", checkpoint)
    pages = landed_stream(spark, data_dir, "xg_pages", max_files_per_trigger)
    state = X.latest_fixture_state(pages)
    matches, stats = t.matches, t.team_stats
    store = Store(spark, f"{root}/tables")

    def derive(snapshot: DataFrame) -> DataFrame:
        fixtures = X.fixtures_from_state(snapshot)
        links = X.link_fixtures(fixtures, t.team_aliases, t.competitions, matches)
        return X.fill_xg(stats, links).select("match_id", "is_home", "xg_for", "xg_against")

    _run(
        state.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{root}/state")
        .foreachBatch(_snapshot_writer(store, "team_match_stats", derive)),
        timeout_s,
    )
    return store.read("team_match_stats")
