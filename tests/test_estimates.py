"""Estimates stay within their promised error of the exact values."""

from pyspark.sql import functions as F

from tunekeep.plans import audits, migration


def test_playlist_reach_error(spark, sf_dir):
    est = audits.approx_playlist_reach_per_video(spark, sf_dir)
    exact = (migration.Catalog(spark, sf_dir).collection_video.groupBy("video_id")
             .agg(F.count_distinct("collection_id").alias("x")))
    worst = (est.join(exact, "video_id")
             .select(F.max(F.abs(F.col("est_playlists") - F.col("x")) / F.col("x")).alias("e"))
             .first().e)
    assert worst <= 0.05


def test_pending_urls_per_owner_error(spark, sf_dir):
    est = audits.approx_pending_urls_per_owner(spark, sf_dir)
    pending = migration.MigrationPlan(migration.Catalog(spark, sf_dir)).pending
    exact = pending.groupBy("user_id").agg(F.count_distinct("youtube_url").alias("x"),
                                           F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, est.user_id.eqNullSafe(exact.user_id)).collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert abs(r.est_urls - r.x) <= 0.05 * r.x and r.n_items == r.n


def test_duration_quantile_ranks(spark, sf_dir):
    import math
    est = {r.source_name: r for r in audits.approx_duration_quantiles(spark, sf_dir).collect()}
    ds = migration.Catalog(spark, sf_dir).datasources
    for name, r in est.items():
        vals = sorted(x.duration_ms for x in ds.filter(ds.source_name.eqNullSafe(name))
                      .filter("duration_ms is not null").collect())
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= 0.01 * len(vals) for k in ranks)
