"""Streams stopped and restarted between landings end in the batch result, with nothing lost or doubled."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import compare
from overround.plans import jobs
from overround.streaming import streams


def _land_in_parts(spark, source: str, target: str, table: str, ts: str, parts: int = 3):
    """Copy the small tables to ``target`` and land ``table`` as ``parts`` appends in ``ts`` order."""
    for name in ("team_aliases", "competitions", "bookmakers", "match_feed", "xg_pages", "predictions"):
        if name != table:
            spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    df = spark.read.parquet(f"{source}/{table}.parquet")
    cuts = df.select(F.percentile_approx(F.unix_micros(F.col(ts).cast("timestamp")), [i / parts for i in range(1, parts)])).first()[0]
    bounds = [None, *cuts, None]
    chunks = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        c = df
        if lo is not None:
            c = c.where(F.unix_micros(F.col(ts).cast("timestamp")) > lo)
        if hi is not None:
            c = c.where(F.unix_micros(F.col(ts).cast("timestamp")) <= hi)
        chunks.append(c)
    return chunks


def test_feed_stream_restarts_between_landings(spark, small, tmp_path):
    land, ck = str(tmp_path / "landing"), str(tmp_path / "ck")
    chunks = _land_in_parts(spark, small, land, "match_feed", "landed_at")
    path = f"{land}/match_feed.parquet"
    chunks[0].write.parquet(path)
    partial = streams.stream_feed_to_matches(spark, land, checkpoint=ck).count()
    for c in chunks[1:]:
        c.write.mode("append").parquet(path)
        got = streams.stream_feed_to_matches(spark, land, checkpoint=ck, max_files_per_trigger=1)
    want = jobs.merge_latest_results(spark, small)
    assert partial <= want.count()
    assert not compare(got.toPandas(), want.toPandas(), want.columns)
    quarantined = spark.read.parquet(f"{ck}/quarantine")
    assert quarantined.count() == jobs.quarantine_feed_rows(spark, small).count()


def test_settlement_stream_restarts_between_landings(spark, small, tmp_path):
    land, ck = str(tmp_path / "landing"), str(tmp_path / "ck")
    chunks = _land_in_parts(spark, small, land, "predictions", "predicted_at_utc")
    path = f"{land}/predictions.parquet"
    for i, c in enumerate(chunks):
        (c.write.mode("append") if i else c.write).parquet(path)
        got = streams.stream_settle_bets(spark, land, checkpoint=ck)
    want = jobs.flat_stake_ledger(spark, small)
    assert not compare(got.toPandas(), want.toPandas(), want.columns)


def test_xg_stream_equals_batch_update(spark, small, tmp_path):
    land, ck = str(tmp_path / "landing"), str(tmp_path / "ck")
    chunks = _land_in_parts(spark, small, land, "xg_pages", "fetched_at", parts=2)
    path = f"{land}/xg_pages.parquet"
    for i, c in enumerate(chunks):
        (c.write.mode("append") if i else c.write).parquet(path)
        got = streams.stream_xg_updates(spark, land, checkpoint=ck)
    want = jobs.update_match_xg(spark, small)
    assert not compare(got.toPandas(), want.toPandas(), want.columns)
