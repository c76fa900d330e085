"""Sharding documents by balanced label propagation, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import materialised, running_total, with_helper_columns


def _filled(rank: Column, room: list[int]) -> Column:
    """The shard that holds place ``rank`` when shards take ``room[i]`` rows each, in order."""
    ends, total = [], 0
    for n in room:
        total += n
        ends.append(total)
    return F.size(F.filter(F.array(*(F.lit(x) for x in ends)), lambda end: end <= rank))


@with_helper_columns("_link", "_start", "home", "_of", "_from", "_large", "_key", "_rank", "_amount", "_block", "_base", "_of__block", "_of_shard")
def balanced_shards(documents: DataFrame, shards: int, id_column: str = "doc_id", link: str = "link", rounds: int = 4) -> DataFrame:
    """``documents`` plus ``shard`` and ``slot``: linked rows together, row counts at most one apart.

    Rows are linked if they are equal in ``link`` (null links to nothing).
    Every row starts in the shard that its id's hash gives.  In each round,
    groups of linked rows that are still spread over shards move to the one
    that holds most of their members among those with room for all of them;
    a shard takes groups until its quota is full.  A group too large for any
    shard is laid over as few shards as the room left allows, and rows without
    links fill what remains.  ``slot`` numbers the rows of a shard from 0
    without gaps.  Columns already named ``shard`` or ``slot`` are replaced.

    Per-shard totals, ``shards`` rows, are all that reaches the driver.
    ``documents`` should be light, as its rows are shuffled; join texts
    afterwards.  Null ids and repeated rows are placed like any other row; an
    empty table stays empty.
    """
    documents = documents.drop("shard", "slot")
    start = F.pmod(F.xxhash64(F.lit("start"), id_column), F.lit(shards)).cast("int")
    # Rows that are equal in every column are told apart by nothing; numbering them takes any order.
    rows = materialised(documents.withColumn("_link", F.when(F.col(link).isNotNull(), F.xxhash64(F.lit("link"), link))).withColumn("_start", start))
    total = rows.count()
    room = [total // shards + (i < total % shards) for i in range(shards)]
    votes = materialised(rows.filter("_link is not null").groupBy("_link", "_start").agg(F.count("*").alias("n")))
    groups = votes.groupBy("_link").agg(F.sum("n").alias("members")).filter("members > 1")
    open_groups, homes = groups, None
    for _ in range(rounds):
        free = F.array(*(F.lit(n) for n in room))
        choice = votes.join(open_groups, "_link").filter(F.element_at(free, F.col("_start") + 1) >= F.col("members"))
        choice = choice.groupBy("_link").agg(F.max_by("_start", F.struct("n", F.xxhash64("_link", "_start"))).alias("home"), F.first("members").alias("members"))
        placed = running_total(choice, ["home"], "_link", F.col("members"), "before").filter(F.col("before") + F.col("members") <= F.element_at(free, F.col("home") + 1))
        placed = materialised(placed.select("_link", "home", "members"))
        taken = {r["home"]: r["n"] for r in placed.groupBy("home").agg(F.sum("members").alias("n")).collect()}
        if not taken:
            break
        room = [n - taken.get(i, 0) for i, n in enumerate(room)]
        homes = placed if homes is None else homes.unionByName(placed)
        open_groups = open_groups.join(placed, "_link", "left_anti")
    # Rows meet their group's shard by link and first shard together, which spreads a large group over many tasks.
    spread = votes.select(F.col("_link").alias("_of"), F.col("_start").alias("_from"))
    same = (F.col("_link") == F.col("_of")) & (F.col("_start") == F.col("_from"))
    if homes is not None:
        found = spread.join(homes.select("_link", "home"), F.col("_of") == F.col("_link")).drop("_link")
        rows = rows.join(found, same, "left").drop("_of", "_from")
    else:
        rows = rows.withColumn("home", F.lit(None).cast("int"))
    left_over = spread.join(open_groups.select("_link"), F.col("_of") == F.col("_link")).select("_of", "_from", F.lit(True).alias("_large"))
    rest = rows.filter("home is null").join(left_over, same, "left").drop("_of", "_from")
    # Rows of one large group get hashes near each other, and so neighbouring places; the low bits spread them over tasks.
    own = F.xxhash64(F.lit("place"), id_column)
    low = (1 << 56) - 1
    near = F.shiftrightunsigned("_link", 57) * F.lit(1 << 56) + own.bitwiseAND(F.lit(low))
    single = own.bitwiseOR(F.lit(-(1 << 63)))  # after all groups
    rest = running_total(rest.withColumn("_key", F.when(F.col("_large"), near).otherwise(single)), [], "_key", F.lit(1), "_rank", [id_column])
    rest = rest.withColumn("shard", _filled(F.col("_rank"), room))
    settled = rows.filter("home is not null").withColumn("shard", F.col("home"))
    columns = [*documents.columns, "shard"]
    both = materialised(settled.select(*columns).unionByName(rest.select(*columns)).withColumn("_key", F.xxhash64(F.lit("slot"), id_column)))
    return running_total(both, ["shard"], "_key", F.lit(1), "slot", [id_column]).select(*columns, F.col("slot").cast("long"))


def equal_text_rows(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, link)``: what sharding needs of each document, without its text.

    ``size`` is the text's UTF-8 bytes plus 8.  Equal texts have equal links;
    a null text counts as an empty one.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    size, crc = F.octet_length(text).cast("long") + 8, F.crc32(text.cast("binary"))
    return documents.select(F.col(id_column).alias("doc_id"), size.alias("size"), crc.alias("text_crc32"), F.struct(F.xxhash64(text), size, crc).alias("link"))
