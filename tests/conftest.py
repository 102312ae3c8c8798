import datetime
import json
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_ROOT, "sf0.01")
TABLES = ["videos", "collections", "users", "collection_video", "datasources", "collection_datasource",
          "tracks", "albums", "artists", "releases", "trackcountlog", "crawlingtasks",
          "sheet_rows"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("tunekeep-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tunekeep-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return SF


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{SF}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    return v


def rows_of(records, columns, json_columns=()):
    out = []
    for r in records:
        row = []
        for c in columns:
            v = r[c]
            if c in json_columns and v is not None:
                try:
                    v = json.dumps(json.loads(v), sort_keys=True)
                except ValueError:
                    pass
            row.append(_norm(v))
        out.append(tuple(row))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, json_columns=()):
    return rows_of([r.asDict() for r in df.collect()], df.columns, json_columns)


def duck_rows(con, sql, columns, json_columns=()):
    frame = con.execute(sql).fetchdf()
    recs = frame.astype(object).where(frame.notna(), None).to_dict("records")
    return rows_of(recs, columns, json_columns)


@pytest.fixture
def make_catalog(spark, tmp_path):
    """Write a small catalog folder: given tables as row lists, the rest empty."""
    from tunekeep.sources.schemas import TABLES

    def build(**tables):
        base = str(tmp_path / "catalog")
        for name, schema in TABLES.items():
            rows = tables.get(name, [])
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
                f"{base}/{name}.parquet")
        return base
    return build
