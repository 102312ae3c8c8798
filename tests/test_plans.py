"""Physical plans: no Cartesian products, no row-at-a-time Python, scans pruned."""

import pytest

from tunekeep.plans import  migration


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pending_items_prune_and_push_down(spark, sf_dir):
    df = migration.pending_playlist_items(spark, sf_dir)
    text = plan_text(df)
    assert "GreaterThan(created_at," in text
    assert "EqualTo(valid,1)" in text
    # The video scan reads only the columns the URL derivation needs.
    assert "ReadSchema: struct<id:bigint,filename:string,valid:int>" in text


def test_case_insensitive_match_runs_without_python(spark, sf_dir):
    text = plan_text(migration.best_source_per_url_ci(spark, sf_dir))
    assert "ArrowEvalPython" not in text
    assert "BatchEvalPython" not in text
    assert "translate(" in text
