"""Misspelt names: pairs of names a few edits apart, found without comparing all of them."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most edits that are looked for, and the parts into which known names are cut.
MOST_EDITS, PARTS = 2, 4


def _keys(group: Column, name: Column, places: list[tuple[int, ...]]) -> Column:
    """A key for each of ``places``: two parts of a known name, where they stand in ``name``.

    A place holds the numbers of both parts, by how many characters each is
    shifted, and how much longer ``name`` is than the known one.
    """

    def key(place: Column) -> Column:
        length = F.length(name) - place[4]
        start = lambda part: F.floor(length * part / PARTS).cast("int")
        text = lambda part, shift: F.substring(name, start(part) + shift + 1, start(part + 1) - start(part))
        return F.xxhash64(group, length, place[0], place[1], text(place[0], place[2]), text(place[1], place[3]))

    return F.transform(F.array(*(F.array(*map(F.lit, p)) for p in places)), key)


def probable_spellings(unknown: DataFrame, known: DataFrame, group: str, name: str, match: str) -> DataFrame:
    """For each name of ``unknown``, the nearest names of ``known`` in the same ``group``: both tables' columns and ``edits``.

    Edits are insertions, deletions and replacements of single characters.  At
    most two count, and fewer than a quarter of the name's length; all names
    with the fewest are returned.  Both tables have distinct, non-NULL names.

    Two edits leave at least two of a name's four parts as they are, moved by
    two characters at most.  So only names that agree in two parts are
    compared, which keeps pairs few even in a group with most of the names.
    """
    pairs = list(combinations(range(PARTS), 2))
    steps = [s for s in product(range(-MOST_EDITS, MOST_EDITS + 1), repeat=3) if sum(map(abs, s)) <= MOST_EDITS]
    moved = [(i, j, a, a + b, a + b + c) for i, j in pairs for a, b, c in steps]
    wanted = unknown.where(F.length(name) > 4).withColumn("__key", F.explode(F.array_distinct(_keys(F.col(group), F.col(name), moved))))
    listed = known.withColumnRenamed(group, "__group").withColumnRenamed(name, match)
    listed = listed.withColumn("__of", F.explode(_keys(F.col("__group"), F.col(match), [(i, j, 0, 0, 0) for i, j in pairs])))
    edits = F.levenshtein(name, match, MOST_EDITS)
    met = wanted.join(listed, (F.col("__key") == F.col("__of")) & (F.col(group) == F.col("__group"))).withColumn("edits", edits)
    near = met.where((F.col("edits") >= 0) & (F.col("edits") * 4 < F.length(name))).drop("__key", "__of", "__group").dropDuplicates([group, name, match])
    fewest = near.groupBy(F.col(group).alias("__group"), F.col(name).alias("__name")).agg(F.min("edits").alias("__fewest"))
    same = (F.col(group) == F.col("__group")) & (F.col(name) == F.col("__name")) & (F.col("edits") == F.col("__fewest"))
    return near.join(fewest, same).drop("__group", "__name", "__fewest")
