"""Change scripts: the jobs' edits as ordered SQL statements.

For teams that apply changes through a database's own tooling, each job can
export its change set as text, one statement per line, ordered so that
replaying the script gives the same result as the DataFrame job.  Literals
are fully escaped; rows that must not be applied become comment lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekeep.config import ALBUMPAGE, SINGLEPAGE, CurationParams, MigrationParams, SheetLayout
from tunekeep.functions import sqltext as sql
from tunekeep.plans import curation, merges, migration as mig
from tunekeep.sources.catalog import Catalog
from tunekeep.sources.schemas import DATASOURCES


def _lit(c: str):
    return sql.literal(F.col(c))


def crawl_task_statements(tasks: DataFrame) -> DataFrame:
    stmt = sql.render("INSERT INTO crawlingtasks (id, action_id, object_id, task_detail, priority) "
                      "VALUES ({id}, {action_id}, {object_id}, {task_detail}, {priority});",
                      id=_lit("id"), action_id=_lit("action_id"), object_id=_lit("object_id"),
                      task_detail=_lit("task_detail"), priority=sql.number(F.col("priority")))
    return tasks.select("sheet", "row_pos", stmt.alias("statement"))


def crawl_task_insert_script(spark: SparkSession, base_dir: str,
                             params: CurationParams | None = None) -> DataFrame:
    """Insert statements for the image crawl tasks of both review sheets."""
    rows = Catalog(spark, base_dir).sheet_rows
    tasks = None
    for layout in (SINGLEPAGE, ALBUMPAGE):
        t = curation.image_tasks(rows, layout, params).withColumn("sheet", F.lit(layout.sheet))
        tasks = t if tasks is None else tasks.unionByName(t)
    return crawl_task_statements(tasks)


def wiki_statements(changes: DataFrame, table: str, key: str) -> DataFrame:
    clear = sql.render(f"UPDATE {table} SET info = JSON_REPLACE(JSON_REMOVE(info, '$.wiki'), "
                       f"'$.wiki_url', 'not ok') WHERE {key} = {{target}};",
                       target=_lit("target_id"))
    put = sql.render(f"UPDATE {table} SET info = JSON_SET(IFNULL(info, JSON_OBJECT()), '$.wiki', "
                     f"JSON_OBJECT('brief', {{brief}}), '$.wiki_url', {{url}}) "
                     f"WHERE {key} = {{target}};",
                     brief=_lit("brief"), url=_lit("url"), target=_lit("target_id"))
    stmt = F.when(F.col("op") == "clear_wiki", clear).otherwise(put)
    return changes.select("row_pos", "step", stmt.alias("statement"))


def _wiki_script(spark: SparkSession, base_dir: str, layout: SheetLayout, table: str,
                 key: str) -> DataFrame:
    changes = curation.change_set(Catalog(spark, base_dir).sheet_rows, layout)
    return wiki_statements(changes, table, key)


def track_wiki_change_script(spark: SparkSession, base_dir: str) -> DataFrame:
    """The track sheet's wiki review as ordered update statements."""
    return _wiki_script(spark, base_dir, SINGLEPAGE, "tracks", "id")


def album_wiki_change_script(spark: SparkSession, base_dir: str) -> DataFrame:
    """The album sheet's wiki review as ordered update statements."""
    return _wiki_script(spark, base_dir, ALBUMPAGE, "albums", "uuid")


def _value(name: str, dtype: str):
    c = F.col(name)
    if dtype in ("string",):
        return sql.literal(c)
    if dtype.startswith("timestamp"):
        return sql.timestamp(c)
    return sql.number(c)


def backfill_statements(backfilled: DataFrame) -> DataFrame:
    fields = [(f.name, f.dataType.simpleString()) for f in DATASOURCES.fields]
    names = ", ".join(n for n, _ in fields)
    values = F.concat_ws(", ", *[_value(n, t) for n, t in fields])
    insert = F.concat(F.lit(f"INSERT INTO datasources ({names}) VALUES ("), values, F.lit(");"))
    note = F.concat(F.lit("-- video "), F.col("video_id").cast("string"),
                    F.lit(" was already migrated to datasources"))
    stmt = F.when(F.col("already_migrated"), note).otherwise(insert)
    return backfilled.select("video_id", stmt.alias("statement"))


def backfill_insert_script(spark: SparkSession, base_dir: str,
                           params: MigrationParams | None = None) -> DataFrame:
    """The backfill as insert statements, a comment for each migrated video."""
    plan = mig.MigrationPlan(Catalog(spark, base_dir), params)
    return backfill_statements(plan.backfill())


def link_statements(links: DataFrame) -> DataFrame:
    stmt = sql.render("INSERT INTO collection_datasource (collection_id, datasource_id, priority, "
                      "ext, source_uri) VALUES ({c}, {d}, {p}, {e}, {u});",
                      c=_lit("collection_id"), d=_lit("datasource_id"),
                      p=sql.number(F.col("priority")), e=_lit("ext"), u=_lit("source_uri"))
    return links.select("collection_id", "priority", "source_uri", stmt.alias("statement"))


def link_insert_script(spark: SparkSession, base_dir: str,
                       params: MigrationParams | None = None) -> DataFrame:
    """The final playlist links as insert statements for the link table.

    Links without a source and links whose key already exists are held back.
    """
    plan = mig.MigrationPlan(Catalog(spark, base_dir), params)
    return link_statements(merges.new_links(plan.links(), plan.collection_datasource))
