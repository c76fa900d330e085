"""Operators leave the user's columns alone, whatever their names."""

from __future__ import annotations

import pytest
from made import documents, words
from panelkit.llm.line_dedup import without_repeated_lines
from panelkit.llm.sharding import balanced_shards
from panelkit.llm.source_mixing import mixed_sources
from pyspark.sql import functions as F


@pytest.mark.parametrize(
    "operator,helpers",
    [
        (lambda df: balanced_shards(df, 3, link="lang"), ["home", "_of", "_large", "_link", "_key", "_from"]),
        (mixed_sources, ["_source", "_whole", "_last", "_salt"]),
        (without_repeated_lines, ["_of", "_ranges"]),
    ],
)
def test_columns_named_like_helpers_stay(spark, operator, helpers):
    plain = documents(spark, [" ".join(words(i % 7, 12)) for i in range(30)])
    named = plain.withColumns({c: F.concat(F.lit(c), "doc_id") for c in helpers})
    got, want = operator(named), operator(plain)
    assert got.filter(" or ".join(f"{c} != concat('{c}', doc_id)" for c in helpers)).count() == 0
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))


def test_earlier_shards_are_replaced(spark):
    once = balanced_shards(documents(spark, ["a", "b", "c"]), 2, link="lang")
    assert balanced_shards(once, 2, link="lang").columns == once.columns
