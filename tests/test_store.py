"""Loads into a store read and insert only what it lacks, report every row, and leave other seasons alone."""

from __future__ import annotations

import datetime as dt
import os
import time
from pathlib import Path

from frames import compare
from pyspark.sql import functions as F

from overround.operators.features import feature_frame
from overround.operators.loading import load_feed, save_features
from overround.operators.matches import match_landings, quarantine
from overround.plans import jobs
from overround.session import checkpoint_root
from overround.sources.store import Store, written_for_now
from overround.sources.tables import Tables

COUNTS = ("rows_read", "rejected", "skipped", "matches_inserted", "odds_inserted", "stats_inserted")


def _totals(report) -> dict[str, int]:
    return report.agg(*[F.sum(c).alias(c) for c in COUNTS]).first().asDict()


def test_second_load_inserts_nothing(spark, small, tmp_path):
    where = str(tmp_path / "store")
    dry = jobs.load_feed_by_day(spark, small, dry_run=True, store_dir=where)
    planned = _totals(dry)
    assert not (tmp_path / "store").exists()

    assert _totals(jobs.load_feed_by_day(spark, small, store_dir=where)) == planned
    store = Store(spark, where)
    stored = {name: store.read(name).count() for name in ("matches", "odds", "team_stats", "quarantine")}
    assert planned["matches_inserted"] == stored["matches"] and planned["odds_inserted"] == stored["odds"]
    assert planned["stats_inserted"] == stored["team_stats"] and planned["rejected"] == stored["quarantine"]
    assert planned["rows_read"] == sum(planned[c] for c in ("rejected", "skipped", "matches_inserted"))

    again = _totals(jobs.load_feed_by_day(spark, small, store_dir=where))
    assert again["matches_inserted"] == again["odds_inserted"] == again["stats_inserted"] == 0
    assert {name: store.read(name).count() for name in stored} == stored


def test_loads_by_date_store_what_one_load_stores(spark, small, tmp_path):
    rows = Tables(spark, small).feed_rows
    cut = dt.datetime(2022, 1, 1)
    parts, whole = Store(spark, str(tmp_path / "parts")), Store(spark, str(tmp_path / "whole"))
    load_feed(rows.where(F.col("landed_at") < cut), parts)
    load_feed(rows.where(F.col("landed_at") >= cut), parts)
    load_feed(rows, whole)
    a, b = parts.read("matches"), whole.read("matches")
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert a.where("latest.landed_at > landed_at").count() > 0


def test_odds_are_stored_when_first_read(spark, small, tmp_path):
    store = Store(spark, str(tmp_path / "lazy"))
    tables = Tables(spark, small, store=store)
    tables.loaded("matches")
    assert "odds" not in store
    whole = Store(spark, str(tmp_path / "whole"))
    load_feed(tables.feed_rows, whole)
    a, b = tables.loaded("odds"), whole.read("odds")
    assert "odds" in store and a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_first_load_that_broke_off_is_run_again(spark, small, tmp_path):
    rows = Tables(spark, small).feed_rows
    broken, whole = Store(spark, str(tmp_path / "broken")), Store(spark, str(tmp_path / "whole"))
    # The tables that were written before the load broke off.
    broken.replace("matches", match_landings(rows))
    broken.replace("quarantine", quarantine(rows))
    for store in (broken, whole):
        load_feed(rows, store)
    for name in ("matches", "odds", "team_stats", "quarantine", "to_update"):
        a, b = broken.read(name), whole.read(name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_rows_of_unknown_competitions_and_seasons_are_kept_apart(spark, small, tmp_path):
    t = Tables(spark, small)
    first = t.feed_rows.where("reason IS NULL").select("feed_file", "line_no", "landed_at").first()
    row = t.match_feed.where((F.col("feed_file") == first[0]) & (F.col("line_no") == first[1]) & (F.col("landed_at") == first[2])).limit(1)
    # A competition and a file name that are made up for the test.
    feed = row.withColumn("div", F.lit("??")).unionByName(row.withColumn("feed_file", F.lit("latest.csv")))
    store = Store(spark, str(tmp_path / "store"))
    totals = _totals(load_feed(Tables(spark, small, feed=feed).feed_rows, store))
    assert totals["rejected"] == totals["rows_read"] == 2 and totals["matches_inserted"] == 0
    assert {r.reason for r in store.read("quarantine").collect()} == {"unknown_competition", "no_season"}


def test_feature_versions_change_only_when_replaced(spark, tmp_path):
    def rows(**values):
        return spark.createDataFrame(list(values.items()), "match_id string, home_elo double")

    def saved(version="v1"):
        return {r.match_id: r.home_elo for r in Store(spark, where).read(f"features_{version}").collect()}

    def inserted():
        return Store(spark, where).read("feature_inserts/v1").first().rows_inserted

    where = str(tmp_path / "store")
    save_features(rows(a=1.0), Store(spark, where), "v1")
    save_features(rows(a=5.0), Store(spark, where), "v2")
    save_features(rows(a=2.0, b=3.0), Store(spark, where), "v1")
    assert saved() == {"a": 1.0, "b": 3.0} and inserted() == 1
    save_features(rows(a=4.0), Store(spark, where), "v1", replace=True)
    assert saved() == {"a": 4.0} and saved("v2") == {"a": 5.0}


def _files(folder) -> dict[str, float]:
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_a_merge_writes_only_the_seasons_of_its_rows(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame(values, "id int, season string, x int")

    store = Store(spark, str(tmp_path))
    store.merge("t", rows(), ["id"])
    assert store.read("t").count() == 0
    store.merge("t", rows((1, "a/b", 1), (2, "a/b", 1), (3, "c", 1)), ["id"])
    before = _files(tmp_path / "t")
    store.merge("t", rows((3, "c", 2), (4, "c", 2)), ["id"])
    assert {tuple(r) for r in store.read("t").select("id", "season", "x").collect()} == {(1, "a/b", 1), (2, "a/b", 1), (3, "c", 2), (4, "c", 2)}
    after = _files(tmp_path / "t")
    kept = {k: v for k, v in before.items() if "season=c" not in k}
    assert kept and kept.items() <= after.items()
    store.merge("t", rows(), ["id"])
    assert _files(tmp_path / "t") == after


def test_a_write_does_not_move_rows_between_tasks(spark, tmp_path):
    rows = spark.range(12, numPartitions=3).select("id", F.concat(F.lit("s"), F.col("id") % 2).alias("season"))
    Store(spark, str(tmp_path)).replace("t", rows)
    assert len(list((tmp_path / "t").rglob("*.parquet"))) == 3 * 2
    assert spark.read.parquet(str(tmp_path / "t")).count() == 12


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}


def test_writes_leave_no_shuffle_files(spark, tmp_path):
    before = _shuffle_files(spark)
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
    Store(spark, str(tmp_path)).replace("counts", counts)
    with written_for_now(counts) as kept:
        assert len(kept.collect()) == 100
    # Spark removes them in the background.
    until = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before


def _shared_files(spark) -> set[Path]:
    """Files under the checkpoint folder, of stored rows as well as checkpoints."""
    return {p for p in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*part-*") if p.is_file()}


def test_saving_features_leaves_no_copy_of_them(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "match_id string, home_elo double")
    before = _shared_files(spark)
    for replace in (False, False, True):
        assert save_features(rows, Store(spark, str(tmp_path)), "v1", replace).count() == 2
    assert _shared_files(spark) <= before


def test_frames_of_another_feed_are_stored_by_column(spark, small):
    tables = Tables(spark, small, feed=spark.range(0))
    before = _shared_files(spark)
    assert tables.stored("numbers", lambda: spark.range(5)).count() == 5
    added = _shared_files(spark) - before
    assert added and all(".parquet" in p.name for p in added)


def test_feed_rows_are_sorted_only_once_moved(spark, small):
    plan = match_landings(Tables(spark, small).feed_rows)._jdf.queryExecution().executedPlan().toString()
    # Plans list the last step first: what follows the exchange is done before it.
    assert "min(struct(" in plan and "min(struct(" not in plan[plan.index("Exchange hashpartitioning(match_id"):]


def test_a_new_file_is_read_alone_and_seen_by_every_job(spark, small, tmp_path):
    land = str(tmp_path / "landing")
    for name in ("team_aliases", "competitions", "bookmakers", "xg_pages", "predictions"):
        os.makedirs(land, exist_ok=True)
        os.symlink(f"{small}/{name}.parquet", f"{land}/{name}.parquet")
    feed = spark.read.parquet(f"{small}/match_feed.parquet")
    cut = F.lit("2022-10-01").cast("timestamp_ntz")
    feed.where(F.col("landed_at") < cut).coalesce(1).write.parquet(f"{land}/match_feed.parquet")
    before = jobs.season_summary(spark, land).agg(F.sum("matches")).first()[0]
    jobs.build_feature_table(spark, land)
    seen = set(spark.read.parquet(f"{land}/match_feed.parquet").inputFiles())

    feed.where(F.col("landed_at") >= cut).coalesce(1).write.mode("append").parquet(f"{land}/match_feed.parquet")
    new = Tables(spark, land).load_new_files()
    assert len(new["match_feed"]) == 1 and not set(new["match_feed"]) & seen and new["xg_pages"] == []
    assert Tables(spark, land).load_new_files()["match_feed"] == []
    assert before < jobs.season_summary(spark, land).agg(F.sum("matches")).first()[0]
    for job in (jobs.season_summary, jobs.build_feature_table, jobs.update_match_xg, jobs.merge_latest_results):
        got, want = job(spark, land), job(spark, small)
        assert not compare(got.toPandas(), want.toPandas(), want.columns), job


def test_yearly_runs_keep_every_table_as_a_whole_load_gives_it(spark, small, tmp_path):
    where = str(tmp_path / "store")
    report = jobs.refresh_store(spark, small, store_dir=where).toPandas()
    assert not report.duplicated(["run_year", "div", "season"]).any()
    last = report[report["run_year"] == report["run_year"].max()]
    assert report["matches_added"].sum() == last["matches"].sum() == jobs.build_matches(spark, small).count()

    t, store = Tables(spark, small), Store(spark, where)
    # Features without any saved state: from all matches, late ones in their place.
    plain = feature_frame(t.chosen_rows, t.team_windows, t.elo)
    assert not compare(store.read("features").toPandas(), plain.toPandas(), plain.columns)
    xg = jobs.update_match_xg(spark, small)
    assert not compare(store.read("team_stats").toPandas(), xg.toPandas(), xg.columns)

    files = {k: v for k, v in _files(tmp_path / "store").items() if "/matches/" in k or "/features/" in k}
    assert not compare(jobs.refresh_store(spark, small, store_dir=where).toPandas(), report, list(report.columns))
    assert files.items() <= _files(tmp_path / "store").items()


def test_xg_update_counts_filled_rows_and_dry_run_writes_nothing(spark, small, tmp_path):
    # A folder of its own, for which nothing is stored yet.
    os.symlink(small, tmp_path / "fresh")
    fresh = str(tmp_path / "fresh")
    filled = jobs.update_match_xg(spark, fresh, dry_run=True).where("xg_for IS NOT NULL").count()
    assert not os.path.exists(Tables(spark, fresh).store.folder)
    jobs.update_match_xg(spark, fresh)
    assert filled > 0 and Tables(spark, fresh).findings.read("xg_fills").first().filled_rows == filled


def test_reports_read_only_their_columns(spark, small):
    plan = jobs.season_summary(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "b365" not in plan and "h_shots" not in plan and "landed_at" not in plan
