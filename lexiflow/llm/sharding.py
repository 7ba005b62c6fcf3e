"""Even shards that keep linked documents together: balanced label propagation.

Groups of linked documents start together: large ones are fitted into shards by
size, small ones go by a hash to where room is left. In each pass a link looks up
how many of its documents each shard holds, and its documents move to the shard
that holds most, as far as that shard's quota has room. Documents without links
cut no edge wherever they lie, so they fill the shards up at the end, to equal
counts. Everything is a join or an aggregation of narrow rows.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.storage import numbered, stored
from lexiflow.session import read_table


def _part_of_room(requests: dict[int, int], room: dict[int, int], shards: int) -> list[float]:
    """The share of its requests that each shard can take."""
    return [min(1.0, max(0, room[s]) / requests[s]) if requests.get(s) else 0.0 for s in range(shards)]


def _lookup(values: list, key) -> F.Column:
    """Element ``key`` of a short list of constants."""
    return F.element_at(F.array(*(F.lit(v) for v in values)), key + 1)


def fit_groups(sizes: list[int], quota: int, shards: int) -> tuple[list[list[tuple[int, int]]], list[int]]:
    """Shards for groups in descending order of size, and the room left.

    A group goes whole into the fullest shard that can take it. One that fits
    nowhere fills the emptiest shards. Each group gets (end, shard) pairs: its
    members before ``end`` that have no shard yet go to ``shard``."""
    room, placed = [quota] * shards, []
    for size in sizes:
        pieces, done = [], 0
        while done < size:
            fits = [s for s in range(shards) if room[s] >= size - done]
            shard = min(fits, key=lambda s: room[s]) if fits else max(range(shards), key=lambda s: room[s])
            taken = min(room[shard], size - done)
            if not taken:  # no room anywhere
                break
            room[shard] -= taken
            done += taken
            pieces.append((done, shard))
        placed.append(pieces or [(size, 0)])
    return placed, room


def first_shards(members: DataFrame, quota: int, shards: int) -> DataFrame:
    """``node, link, shard`` with the nodes of each link in as few shards as
    there is room for. Only links with over 1/32 of a shard are gathered, at
    most 32 for each shard and link of a node."""
    sizes = members.groupBy("link").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > quota / 32)
    large = sorted(sizes.collect(), key=lambda r: (-r["size"], r["link"]))
    placed, room = fit_groups([r["size"] for r in large], quota, shards)
    ends = [sum(room[: s + 1]) for s in range(shards)]
    free = F.pmod(F.xxhash64("link"), F.lit(max(1, ends[-1])))
    by_hash = F.least(F.size(F.filter(F.array(*(F.lit(e) for e in ends)), lambda end: end <= free)), F.lit(shards - 1))
    if not large:
        return members.select("node", "link", by_hash.alias("shard"))
    starts, total = {}, 0
    for row in sorted(large, key=lambda r: r["link"]):
        starts[row["link"]] = total
        total += row["size"]
    plan = members.sparkSession.createDataFrame(
        [(r["link"], starts[r["link"]], pieces) for r, pieces in zip(large, placed, strict=True)],
        "link long, first long, pieces array<struct<end:long,shard:int>>",
    )
    small = members.join(F.broadcast(plan), "link", "left_anti").select("node", "link", by_hash.alias("shard"))
    ranked = numbered(members.join(F.broadcast(plan.select("link")), "link").select("node", "link"), "link", "node")
    position = F.col("row_no") - F.col("first")
    piece = F.filter("pieces", lambda x: x["end"] > position)
    shard = F.coalesce(F.get(piece, F.lit(0))["shard"], F.element_at("pieces", -1)["shard"])
    return small.union(ranked.join(F.broadcast(plan), "link").select("node", "link", shard.alias("shard")))


def propagate(members: DataFrame, quota: int, shards: int) -> DataFrame:
    """Shards for linked documents: ``node, link, shard`` from ``node, link``.

    A node may have several links and follows the one whose documents are most
    concentrated. ``quota`` bounds the nodes of a shard, up to the chance of
    the draw that picks among too many requests. Passes go on until no node
    moves, or moves bring no more neighbours together."""
    start = first_shards(members, quota, shards).groupBy("node").agg(F.min("shard").alias("shard"))
    placed = stored(members.select("node", "link").join(start, "node"), "shards")
    before, most = placed, -1.0
    for number in count():
        loads = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count_distinct("node").alias("n")).collect()}
        room = {s: quota - loads.get(s, 0) for s in range(shards)}
        held = stored(placed.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n")), "held")
        together = held.agg(F.sum(F.col("n").cast("double") ** 2)).first()[0] or 0.0
        if together <= most:
            return before
        before, most = placed, together
        # Ties between shards differ from link to link, so no shard attracts them all.
        rank = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")
        is_open = _lookup([room[s] > 0 for s in range(shards)], F.col("shard"))
        best = stored(
            held.groupBy("link").agg(
                F.max(F.when(is_open, rank)).alias("best"),
                F.map_from_entries(F.collect_list(F.struct("shard", rank))).alias("held"),
            ),
            "best-shards",
        )
        wish = placed.join(best, "link").withColumn("own", F.col("held")[F.col("shard")])
        wish = wish.groupBy("node").agg(
            F.max(F.when(F.col("best") > F.col("own"), F.col("best"))).alias("best"), F.first("shard").alias("from")
        )
        wish = stored(wish.where("best is not null").select("node", F.col("best.shard").alias("to")), "requests")
        requests = {r["to"]: r["n"] for r in wish.groupBy("to").agg(F.count(F.lit(1)).alias("n")).collect()}
        if not requests:
            break
        draw = F.pmod(F.xxhash64(F.lit(number), "node"), F.lit(1 << 20)) / float(1 << 20)
        moves = wish.where(draw < _lookup(_part_of_room(requests, room, shards), F.col("to")))
        placed = stored(
            placed.join(moves, "node", "left").select("node", "link", F.coalesce("to", "shard").alias("shard")), "shards"
        )
    return placed


def balanced_shards(docs: DataFrame, links: DataFrame, shards: int = 24) -> DataFrame:
    """Put every node of ``docs`` into one of ``shards`` shards whose counts
    differ by one at most: ``node, shard, slot``, with slots gapless from 0.

    ``docs`` has one row per ``node``; ``links`` has ``node`` and ``link``,
    where nodes with an equal link are neighbours. Nodes without neighbours, or
    beyond a shard's exact share, go where there is room. Null links link
    nothing. An empty table gives no rows."""
    total = docs.count()
    share = [total // shards + (s < total % shards) for s in range(shards)]
    sizes = links.where("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("size"))
    shared = stored(sizes.where("size > 1").select("link"), "links")
    members = stored(links.select("node", "link"), "members").join(shared, "link")
    placed = propagate(members, max(share), shards)
    placed = placed.groupBy("node").agg(F.min("link").alias("link"), F.first("shard").alias("shard"))
    # The last documents in the order of links leave a shard that is too full.
    ranked = numbered(placed, "shard", "link", "node")
    counts = {r["shard"]: r["n"] for r in ranked.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    before = [sum(counts.get(t, 0) for t in range(s)) for s in range(shards)]
    slot = F.col("row_no") - _lookup(before, F.col("shard"))
    kept = stored(ranked.withColumn("slot", slot).where(F.col("slot") < _lookup(share, F.col("shard"))).select("node", "shard", "slot"), "kept")
    taken = [min(counts.get(s, 0), share[s]) for s in range(shards)]
    rest = numbered(docs.select("node").join(kept, "node", "left_anti"), "node")
    # Free slots of all shards in a row: the k-th left node takes the k-th.
    ends = [sum(share[: s + 1]) - sum(taken[: s + 1]) for s in range(shards)]
    target = F.size(F.filter(F.array(*(F.lit(e) for e in ends)), lambda end: end <= F.col("row_no")))
    rest = rest.withColumn("shard", target)
    first = [t - (e - (n - t)) for t, e, n in zip(taken, ends, share, strict=True)]
    return kept.union(rest.select("node", "shard", (F.col("row_no") + _lookup(first, F.col("shard"))).alias("slot")))


def document_shards(spark, data_dir: str, shards: int = 24) -> DataFrame:
    """All ``documents`` in even shards, with equal texts side by side.

    ``size`` is the UTF-8 length of the text plus 8. Rows are the unit of
    balance; repeated rows are documents of their own. A null text has no
    bytes and, like an empty one, equals other texts without bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("link"),
    )
    rows = stored(numbered(docs, "link", "doc_id", name="node"), "documents")
    placed = stored(balanced_shards(rows.select("node"), rows.select("node", "link"), shards), "placed")
    return rows.join(placed, "node").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
