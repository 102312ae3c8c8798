"""Priority collisions in the link table after a run's links are added."""

import pandas as pd

from tunekeep.plans import audits

COLUMNS = ["collection_id", "n_links", "n_new_links", "n_priorities", "n_colliding",
           "n_colliding_links", "first_colliding"]


def brute_force(existing, added):
    """Count every playlist's links position by position in plain Python."""
    rows = [(c, p, 0) for c, p in existing] + [(c, p, 1) for c, p in added]
    out = []
    for c in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == c]
        slots = {}
        for _, p, new in mine:
            n, n_new = slots.get(p, (0, 0))
            slots[p] = (n + 1, n_new + new)
        hits = {p: v for p, v in slots.items() if p is not None and v[0] > 1 and v[1] > 0}
        if hits:
            out.append((c, len(mine), sum(r[2] for r in mine),
                        len([p for p in slots if p is not None]), len(hits),
                        sum(v[0] for v in hits.values()), min(hits)))
    return sorted(out, key=lambda t: (t[0] is None, str(t[0])))


def as_rows(df):
    return sorted([tuple(r) for r in df.select(*COLUMNS).collect()],
                  key=lambda t: (t[0] is None, str(t[0])))


def test_hand_case(spark):
    # Made-up playlists: p1 collides old-with-new at 1 and new-with-new at 3;
    # p2 repeats a priority among old links only (not this run's doing);
    # p3 has NULL priorities and a repeated row; NULL playlist ids group together.
    existing = [("p1", 1), ("p1", 2), ("p2", 5), ("p2", 5), ("p3", None), (None, 4)]
    added = [("p1", 1), ("p1", 3), ("p1", 3), ("p2", 6), ("p3", None), ("p3", 7), ("p3", 7),
             (None, 4)]
    schema = "collection_id string, priority int"
    got = as_rows(audits.priority_collisions(spark.createDataFrame(existing, schema),
                                             spark.createDataFrame(added, schema)))
    assert got == brute_force(existing, added)
    assert got == [("p1", 5, 3, 3, 2, 4, 1), ("p3", 4, 3, 1, 1, 2, 7),
                   (None, 2, 1, 1, 1, 2, 4)]
