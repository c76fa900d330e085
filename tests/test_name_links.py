"""Misspelt district names against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import re
import unicodedata
from collections import defaultdict

import pytest

from panelkit.operators.names import probable_spellings
from panelkit.plans.sheets import district_name_links
from panelkit.schema import PANEL_COLUMNS


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def nearest(name: str, known: list[str]) -> list[tuple[str, int]]:
    near = [(k, edits(name, k)) for k in known if abs(len(k) - len(name)) <= 2]
    least = min((d for _, d in near), default=9)
    return [(k, d) for k, d in near if d == least] if least <= 2 and 4 * least < len(name) else []


def test_every_name_within_two_edits_is_found(spark):
    pick, letters = random.Random(3), "abé𐐷"
    word = lambda n: "".join(pick.choice(letters) for _ in range(n))
    known = list({word(pick.randrange(3, 14)) for _ in range(400)})
    unknown = set()
    for name in known:
        new = list(name)
        for _ in range(pick.randrange(1, 4)):
            at = pick.randrange(len(new) + 1)
            new[at : at + pick.randrange(2)] = word(pick.randrange(2))
        unknown.add("".join(new))
    unknown = [n for n in unknown if n and n not in known]
    tables = [spark.createDataFrame([("s", n) for n in names] + [("other", "x" * 9)] * first, "state string, name string") for names, first in ((unknown, False), (known, True))]
    got = probable_spellings(*tables, "state", "name", "match").collect()
    want = [(n, k, d) for n in unknown for k, d in nearest(n, known)]
    assert sorted((r["name"], r["match"], r["edits"]) for r in got) == sorted(want) and len(want) > 100


def normal(name: str | None) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name or "").lower()).strip()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_links_of_delivered_names(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    lines = {(r["source_file"], r["line_no"]): r for r in spark.read.parquet(f"{folder}/raw_sheet.parquet").collect()}
    delivered, codes = defaultdict(int), defaultdict(set)
    for r in lines.values():
        if any((r[c] or "").strip() != c for c in PANEL_COLUMNS):
            delivered[normal(r["state_name"]), normal(r["district_name"])] += 1
    for r in spark.read.parquet(f"{folder}/district_panel.parquet").collect():
        codes[normal(r["state_name"]), normal(r["district_name"])].add(r["district_code"])
    by_state = defaultdict(list)
    for state, name in codes:
        if state and name:
            by_state[state].append(name)
    want = []
    for (state, name), n in delivered.items():
        if state and name and (state, name) not in codes:
            for match, d in nearest(name, by_state[state]):
                found = codes[state, match] - {None}
                want.append((state, name, match, d, n, min(found) if len(found) == 1 else None))
    got = [tuple(r) for r in district_name_links(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and want
