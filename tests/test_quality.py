"""Quality views of the rating inputs on hand-made rows."""

from __future__ import annotations

import datetime as dt
import unicodedata

from tessera.operators.quality import late_ratings_by_delay, occupation_variants


def test_delay_is_floored_to_whole_days(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [
        (t0, t0 + dt.timedelta(hours=23)),
        (t0, t0 + dt.timedelta(days=1)),
        (t0, t0 + dt.timedelta(days=30, seconds=5)),
        (t0, t0 - dt.timedelta(hours=1)),
        (None, t0),
    ]
    df = spark.createDataFrame(rows, "rated_at TIMESTAMP, loaded_at TIMESTAMP")
    got = sorted(tuple(r) for r in late_ratings_by_delay(df).collect())
    assert got == [(-1, 1), (0, 1), (1, 1), (30, 1)]


def test_spellings_group_by_case_space_and_unicode_form(spark):
    composed = unicodedata.normalize("NFC", "te\u0301cnico")
    decomposed = unicodedata.normalize("NFD", composed)
    assert composed != decomposed
    rows = [("engineer", 10), ("Engineer", 3), ("engineer ", 2), (composed, 5), (decomposed, 4),
            ("writer", 7), (None, 1), ("a\tb", 1), ("a b", 1)]
    df = spark.createDataFrame(rows, "occupation STRING, n_ratings BIGINT")
    got = sorted(tuple(r) for r in occupation_variants(df).collect())
    assert got == sorted([
        ("engineer", "engineer", 10, 3, 15), ("engineer", "Engineer", 3, 3, 15), ("engineer", "engineer ", 2, 3, 15),
        (composed, composed, 5, 2, 9), (composed, decomposed, 4, 2, 9),
    ])
