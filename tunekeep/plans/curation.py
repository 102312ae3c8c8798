"""Review-sheet curation: reports, image crawl tasks and wiki edits.

Each sheet layout (track "singlepage", album "albumpage") drives the same
plans with a different key column, status column and catalog table.  Sheet
keys are matched with semi-joins, never gathered into a list on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunekeep.config import ALBUMPAGE, SINGLEPAGE, CurationParams, SheetLayout
from tunekeep.functions import ids, jsondoc
from tunekeep.operators.reports import or_message_row
from tunekeep.sources.catalog import Catalog
from tunekeep.sources.sheets import rejected_rows, sheet_table

LAYOUTS = {"singlepage": SINGLEPAGE, "albumpage": ALBUMPAGE}


def _params(params: CurationParams | None) -> CurationParams:
    return params or CurationParams()


def sheet_frame(sheet_rows: DataFrame, layout: SheetLayout) -> DataFrame:
    return sheet_table(sheet_rows, layout.sheet, layout.columns)


def lists_key(layout: SheetLayout) -> Column:
    """Whether a sheet row has a well-formed key: not NULL, not '' and not the header token."""
    k = F.col(layout.key_column)
    return k.isNotNull() & (k != "") & (k != layout.key_header_token)


def listed_keys(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """Well-formed keys of the key column."""
    return sheet.filter(lists_key(layout)).select("row_pos", F.col(layout.key_column).alias("key"))


# ---------------------------------------------------------------- reports

def wiki_report(sheet_rows: DataFrame, catalog: DataFrame, layout: SheetLayout,
                key_name: str, catalog_key: str) -> DataFrame:
    keys = listed_keys(sheet_frame(sheet_rows, layout), layout)
    rows = catalog.join(keys.select(F.col("key").alias(catalog_key)), catalog_key, "left_semi")
    return rows.select(F.col(catalog_key).alias(key_name), "title", "artist",
                       jsondoc.text_at(F.col("info"), "$.wiki_url").alias("wiki_url"),
                       jsondoc.text_at(F.col("info"), "$.wiki.brief").alias("wiki_content"))


def album_wiki_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title, artist and wiki fields of the albums listed in the album sheet."""
    cat = Catalog(spark, base_dir)
    return wiki_report(cat.sheet_rows, cat.albums, ALBUMPAGE, "uuid", "uuid")


def track_wiki_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title, artist and wiki fields of the tracks listed in the track sheet."""
    cat = Catalog(spark, base_dir)
    return wiki_report(cat.sheet_rows, cat.tracks, SINGLEPAGE, "trackid", "id")


def lyrics_report(sheet_rows: DataFrame, tracks: DataFrame) -> DataFrame:
    keys = listed_keys(sheet_frame(sheet_rows, SINGLEPAGE), SINGLEPAGE)
    rows = tracks.join(keys.select(F.col("key").alias("id")), "id", "left_semi")
    return rows.select(F.col("id").alias("trackid"), "title", "artist", "lyrics")


def track_lyrics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title, artist and lyrics of the tracks listed in the track sheet."""
    cat = Catalog(spark, base_dir)
    return lyrics_report(cat.sheet_rows, cat.tracks)


# ---------------------------------------------------------------- image tasks

def requests_image(layout: SheetLayout) -> Column:
    """Whether a sheet row flags a missing artist image and gives a usable image URL."""
    a, s, u = F.col("Artist_UUID"), F.col(layout.status_column), F.col("image_url")
    return (a.isNotNull() & (a != "") & (a != "Artist_UUID") & (s == "missing")
            & u.isNotNull() & (u != ""))


def image_requests(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """Rows that request an artist image."""
    return sheet.filter(requests_image(layout)).select(
        "row_pos", F.col("Artist_UUID").alias("artist_uuid"), "image_url")


def image_tasks(sheet_rows: DataFrame, layout: SheetLayout,
                params: CurationParams | None = None) -> DataFrame:
    """One crawl task per qualifying row, with an id stable for the run id, row, artist and image."""
    p = _params(params)
    req = image_requests(sheet_frame(sheet_rows, layout), layout)
    detail = jsondoc.object_text({"url": F.col("image_url"), "object_type": F.lit("artist"),
                                  "when_exists": F.lit("replace"), "PIC": F.lit(p.task_owner)})
    return req.select(
        "row_pos",
        ids.stable_id(p.run_id, f"image-task/{layout.sheet}", F.col("row_pos"),
                      F.col("artist_uuid"), F.col("image_url")).alias("id"),
        F.lit(p.image_action_id).alias("action_id"),
        F.col("artist_uuid").alias("object_id"),
        F.lit(p.task_priority).cast("int").alias("priority"),
        detail.alias("task_detail"),
        F.col("image_url").alias("url"))


def image_crawl_tasks_singlepage(spark: SparkSession, base_dir: str,
                                 params: CurationParams | None = None) -> DataFrame:
    """Artist-image crawl tasks requested by the track sheet."""
    return image_tasks(Catalog(spark, base_dir).sheet_rows, SINGLEPAGE, params)


def image_crawl_tasks_albumpage(spark: SparkSession, base_dir: str,
                                params: CurationParams | None = None) -> DataFrame:
    """Artist-image crawl tasks requested by the album sheet."""
    return image_tasks(Catalog(spark, base_dir).sheet_rows, ALBUMPAGE, params)


def failed_image_report(sheet_rows: DataFrame, crawlingtasks: DataFrame, artists: DataFrame,
                        layout: SheetLayout, params: CurationParams | None = None) -> DataFrame:
    """Incomplete image tasks created on the report day for the flagged artists."""
    p = _params(params)
    flagged = image_tasks(sheet_rows, layout, p).select(F.col("object_id"))
    day = F.lit(p.as_of).cast("date")
    start = day.cast("timestamp_ntz")
    end = F.date_add(day, 1).cast("timestamp_ntz")
    tasks = crawlingtasks.filter((F.col("action_id") == p.image_action_id)
                                 & (F.col("status") == "incomplete")
                                 & (F.col("created_at") >= start) & (F.col("created_at") < end))
    tasks = tasks.join(flagged, "object_id", "left_semi")
    report = tasks.join(artists, tasks.object_id == artists.uuid).select(
        tasks.id.alias("task_id"), artists.name.alias("artist_name"),
        artists.uuid.alias("artist_uuid"),
        jsondoc.text_at(tasks.task_detail, "$.url").alias("old_image_url"),
        tasks.status.alias("task_status"),
        artists.square_image_url.alias("artist_image_url"))
    return or_message_row(report, "artist_name", p.success_message)


def failed_image_report_singlepage(spark: SparkSession, base_dir: str,
                                   params: CurationParams | None = None) -> DataFrame:
    """Today's failed image tasks for artists flagged in the track sheet."""
    cat = Catalog(spark, base_dir)
    return failed_image_report(cat.sheet_rows, cat.crawlingtasks, cat.artists, SINGLEPAGE, params)


def failed_image_report_albumpage(spark: SparkSession, base_dir: str,
                                  params: CurationParams | None = None) -> DataFrame:
    """Today's failed image tasks for artists flagged in the album sheet."""
    cat = Catalog(spark, base_dir)
    return failed_image_report(cat.sheet_rows, cat.crawlingtasks, cat.artists, ALBUMPAGE, params)


def image_requests_unknown_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image requests whose artist id matches no artist."""
    cat = Catalog(spark, base_dir)
    out = None
    for layout in (SINGLEPAGE, ALBUMPAGE):
        req = (image_requests(sheet_frame(cat.sheet_rows, layout), layout)
               .withColumn("sheet", F.lit(layout.sheet)))
        out = req if out is None else out.unionByName(req)
    known = cat.artists.select(F.col("uuid").alias("artist_uuid"))
    return (out.join(known, "artist_uuid", "left_anti")
            .select("sheet", "row_pos", "artist_uuid", "image_url"))


# ---------------------------------------------------------------- sheets

def singlepage_sheet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The track sheet as one string column per header name."""
    return sheet_frame(Catalog(spark, base_dir).sheet_rows, SINGLEPAGE)


def albumpage_sheet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The album sheet as one string column per header name."""
    return sheet_frame(Catalog(spark, base_dir).sheet_rows, ALBUMPAGE)


def sheet_row_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet rows with more cells than their header."""
    return rejected_rows(Catalog(spark, base_dir).sheet_rows).drop("cells")


def sheet_unknown_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed sheet keys that match no catalog row."""
    cat = Catalog(spark, base_dir)
    out = None
    for layout, table, key in ((SINGLEPAGE, cat.tracks, "id"), (ALBUMPAGE, cat.albums, "uuid")):
        keys = listed_keys(sheet_frame(cat.sheet_rows, layout), layout)
        unknown = (keys.join(table.select(F.col(key).alias("key")), "key", "left_anti")
                   .select(F.lit(layout.sheet).alias("sheet"), "row_pos",
                           F.col("key").alias("key_value")))
        out = unknown if out is None else out.unionByName(unknown)
    return out


# ---------------------------------------------------------------- wiki review

def review_outcome() -> tuple[Column, Column]:
    """The label of a sheet row's wiki review, and whether it is eligible to edit the catalog."""
    memo = F.col("memo")
    both = F.col("url_to_add").isNotNull() & F.col("content_to_add").isNotNull()
    label = (F.when(memo == "not ok", F.lit("remove wiki"))
             .when((memo == "added") & both, F.lit("wiki added")))
    return label, F.coalesce(memo.isin("added", "not ok") & both, F.lit(False))


def wiki_reviews(sheet_rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Every readable data row with its label and eligibility."""
    sheet = sheet_frame(sheet_rows, layout)
    label, eligible = review_outcome()
    return sheet.select("row_pos", F.col(layout.wiki_key_column).alias("key"), "memo",
                        F.col("url_to_add").alias("url"), F.col("content_to_add").alias("content"),
                        label.alias("label"), eligible.alias("eligible"))


def eligible_edits(sheet_rows: DataFrame, layout: SheetLayout) -> DataFrame:
    return wiki_reviews(sheet_rows, layout).filter("eligible").drop("label", "eligible")


def net_edits(edits: DataFrame) -> DataFrame:
    """Per key: the last eligible edit (by row_pos) and whether any added a wiki.

    Applying a key's edits in order equals one step from the original document
    decided by these two facts, so the fold is a plain aggregate that combines
    map-side, however many rows review the same key.
    """
    last = F.max_by(F.struct("memo", "url", "content"), F.col("row_pos"))
    return edits.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_edits"), F.min("row_pos").alias("first_row_pos"),
        F.max("row_pos").alias("last_row_pos"), last.alias("last"),
        F.bool_or(F.col("memo") == "added").alias("any_added"))


def apply_net_edit(info: Column, last_memo: Column, last_url: Column, last_content: Column,
                   any_added: Column) -> Column:
    """The document after a key's edits, from its original text."""
    obj = jsondoc.as_object(info)
    base = F.when(info.isNull(), F.create_map().cast("map<string,variant>")).otherwise(obj)
    brief = F.to_variant_object(F.struct(last_content.alias("brief")))
    added = jsondoc.with_entries(base, {"wiki": brief,
                                        "wiki_url": jsondoc.variant_text(last_url)})
    rejected_after_add = jsondoc.with_entries(
        jsondoc.without_keys(base, "wiki"), {"wiki_url": jsondoc.variant_text(F.lit("not ok"))})
    cleared = jsondoc.without_keys(obj, "wiki")
    rejected = F.when(F.map_contains_key(obj, "wiki_url"),
                      jsondoc.with_entries(cleared, {"wiki_url":
                                                     jsondoc.variant_text(F.lit("not ok"))})
                      ).otherwise(cleared)
    new = (F.when(last_memo == "added", added)
           .when(any_added, rejected_after_add)
           .otherwise(rejected))
    unreadable = info.isNotNull() & obj.isNull()
    return (F.when(info.isNull() & ~any_added, info)
            .when(unreadable, info)
            .otherwise(jsondoc.to_text(new)))


def wiki_update(sheet_rows: DataFrame, catalog: DataFrame, layout: SheetLayout,
                key: str) -> DataFrame:
    """New info documents of the catalog rows the review edits."""
    net = net_edits(eligible_edits(sheet_rows, layout)).withColumnRenamed("key", key)
    rows = catalog.select(key, "info").join(net, key)
    new_info = apply_net_edit(F.col("info"), F.col("last.memo"), F.col("last.url"),
                              F.col("last.content"), F.col("any_added"))
    out = rows.select(key, new_info.alias("info"))
    return out.select(key, "info", jsondoc.text_at(F.col("info"), "$.wiki_url").alias("wiki_url"),
                      jsondoc.text_at(F.col("info"), "$.wiki.brief").alias("wiki_brief"))


def track_wiki_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track info documents after the track sheet's wiki review."""
    cat = Catalog(spark, base_dir)
    return wiki_update(cat.sheet_rows, cat.tracks, SINGLEPAGE, "id")


def album_wiki_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Album info documents after the album sheet's wiki review."""
    cat = Catalog(spark, base_dir)
    return wiki_update(cat.sheet_rows, cat.albums, ALBUMPAGE, "uuid")


def updated_snapshot(catalog: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """The catalog table with ``info`` replaced on edited rows only."""
    new = updates.select(key, F.col("info").alias("_new_info"), F.lit(True).alias("_edited"))
    joined = catalog.join(new, key, "left")
    return joined.select(*[F.when(F.col("_edited"), F.col("_new_info")).otherwise(F.col("info"))
                           .alias("info") if c == "info" else F.col(c) for c in catalog.columns])


def review_labels(sheet_rows: DataFrame, layout: SheetLayout) -> DataFrame:
    return wiki_reviews(sheet_rows, layout).select("row_pos", "label", "eligible")


def track_wiki_review_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wiki action label of every track-sheet row."""
    return review_labels(Catalog(spark, base_dir).sheet_rows, SINGLEPAGE)


def album_wiki_review_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wiki action label of every album-sheet row."""
    return review_labels(Catalog(spark, base_dir).sheet_rows, ALBUMPAGE)


def labelled_sheet(sheet_rows: DataFrame, layout: SheetLayout, name: str = "label") -> DataFrame:
    """The raw sheet rows with the label added, aligned by row_pos."""
    labels = review_labels(sheet_rows, layout).select("row_pos", F.col("label").alias(name))
    rows = sheet_rows.filter(F.col("sheet") == layout.sheet)
    return rows.join(labels, "row_pos", "left").select("sheet", "row_pos", "cells", name)


def wiki_edit_net_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reviewed key: how many eligible edits, the last one and any addition."""
    cat = Catalog(spark, base_dir)
    out = None
    for layout in (SINGLEPAGE, ALBUMPAGE):
        edits = eligible_edits(cat.sheet_rows, layout).filter(F.col("key").isNotNull())
        net = net_edits(edits).select(
            F.lit(layout.sheet).alias("sheet"), F.col("key").alias("key_value"), "n_edits",
            "first_row_pos", "last_row_pos", F.col("last.memo").alias("last_memo"),
            F.col("last.url").alias("last_url"), F.col("last.content").alias("last_content"),
            "any_added")
        out = net if out is None else out.unionByName(net)
    return out


def change_set(sheet_rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Typed edits in (row_pos, step) order: clear, then set for additions."""
    edits = eligible_edits(sheet_rows, layout)
    clear = F.struct(F.lit(1).alias("step"), F.lit("clear_wiki").alias("op"),
                     F.lit(None).cast("string").alias("url"),
                     F.lit(None).cast("string").alias("brief"))
    put = F.struct(F.lit(2).alias("step"), F.lit("set_wiki").alias("op"),
                   F.col("url").alias("url"), F.col("content").alias("brief"))
    steps = F.when(F.col("memo") == "added", F.array(clear, put)).otherwise(F.array(clear))
    return (edits.select("row_pos", F.col("key").alias("target_id"),
                         F.explode(steps).alias("s"))
            .select("row_pos", F.col("s.step").alias("step"), "target_id",
                    F.col("s.op").alias("op"), F.col("s.url").alias("url"),
                    F.col("s.brief").alias("brief")))


def track_wiki_change_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed wiki edits the track sheet issues, in sheet order."""
    return change_set(Catalog(spark, base_dir).sheet_rows, SINGLEPAGE)


def album_wiki_change_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed wiki edits the album sheet issues, in sheet order."""
    return change_set(Catalog(spark, base_dir).sheet_rows, ALBUMPAGE)


def wiki_status(catalog: DataFrame, key: str, keep: tuple[str, ...] = ()) -> DataFrame:
    info = F.col("info")
    obj = jsondoc.as_object(info)
    others = F.size(jsondoc.without_keys(obj, "wiki", "wiki_url")) > 0
    return catalog.select(key, *keep, jsondoc.is_object(info).alias("readable"),
                          jsondoc.text_at(info, "$.wiki_url").alias("wiki_url"),
                          jsondoc.text_at(info, "$.wiki.brief").alias("wiki_brief"),
                          F.when(obj.isNotNull(), others).alias("has_other_keys"))


def wiki_status_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wiki fields and readability of every track info document."""
    return wiki_status(Catalog(spark, base_dir).tracks, "id", ("valid",))


def wiki_status_albums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wiki fields and readability of every album info document."""
    return wiki_status(Catalog(spark, base_dir).albums, "uuid")


def sheet_conflicting_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose eligible wiki reviews disagree: both 'added' and 'not ok' rows.

    Sheet order decides the outcome of such keys, so editors confirm them.
    """
    cat = Catalog(spark, base_dir)
    out = None
    for layout in (SINGLEPAGE, ALBUMPAGE):
        edits = eligible_edits(cat.sheet_rows, layout).filter(F.col("key").isNotNull())
        per_key = (edits.groupBy("key").agg(
            F.count(F.when(F.col("memo") == "added", True)).alias("n_added"),
            F.count(F.when(F.col("memo") == "not ok", True)).alias("n_not_ok"),
            F.max_by("memo", "row_pos").alias("final_memo"))
            .filter((F.col("n_added") > 0) & (F.col("n_not_ok") > 0))
            .select(F.lit(layout.sheet).alias("sheet"), F.col("key").alias("key_value"),
                    "n_added", "n_not_ok", "final_memo"))
        out = per_key if out is None else out.unionByName(per_key)
    return out
