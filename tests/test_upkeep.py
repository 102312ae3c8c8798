"""Undone backfills, tracks of sources and new review sheets, on small tables made up for the test."""

import datetime

from tunekeep.config import WATCH_URL_PREFIX
from tunekeep.plans import upkeep
from tunekeep.sources.catalog import Catalog
from tunekeep.sources.schemas import DATASOURCES, TABLES, VIDEOS

URL = WATCH_URL_PREFIX
DAY = datetime.datetime(2020, 1, 1)


def row(schema, **values):
    return tuple(values.get(name) for name in schema.fieldNames())


def source(name, **values):
    return row(DATASOURCES, id=name, **{"valid": 1, "is_migrate": 0, **values})


def with_new_tables(spark, base, run, folder, names):
    """A catalog folder whose named tables are those that a run wrote."""
    for name in TABLES:
        path = run.path(name) if name in names else f"{base}/{name}.parquet"
        spark.read.parquet(path).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_rollback_of_links_with_a_popular_url(spark, make_catalog):
    """300 links and 300 videos share a URL; each playlist's items are looked at once, not once for each link."""
    many = range(300)
    base = make_catalog(
        videos=[row(VIDEOS, id=k, filename=f"youtube_{1:0>11}___{k}", valid=1) for k in many],
        collections=[(k, f"P{k}", None, 1) for k in many], collection_video=[(k, k, 1, None, DAY) for k in many if k % 3],
        datasources=[source(f"s{k}", is_migrate=upkeep.BATCH) for k in many],
        collection_datasource=[(f"P{k}", f"s{k}", 1, None, f"{URL}{1:0>11}") for k in many])
    cat = Catalog(spark, base)
    assert upkeep.legacy_items(cat, cat.collection_datasource).count() == 200
    assert {(r.datasource_id, r.holds) for r in upkeep.batch_links(cat, upkeep.BATCH).collect()} == {(f"s{k}", k % 3 > 0) for k in many}
