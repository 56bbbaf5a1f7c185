"""Cutting a corpus into shards of near equal size that hold alike documents.

A k-d tree splits the documents where half of the bytes lie on either side,
along the metadata dimension that spreads widest in the part at hand, until each
part has its target size.  Medians are found by summing bytes into bins and
looking closer at the bin that holds the median, so each step sends a few
thousand sums to the driver, whatever the number of documents.
"""

from __future__ import annotations

from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajframe.llm.storage import staged

#: Groups of equal texts with more than this part of a shard's bytes are placed one by one, before the rest.
GROUP_SHARE = 1 / 16
#: Bits of a place on the split axis: the dimension's value and the text's hash.
VALUE_BITS, HASH_BITS = 24, 24
BIN_BITS = 12


def leading_characters(column: Column) -> Column:
    """A number that orders strings by their first six bytes."""
    padded = F.rpad(F.hex(F.substring(F.encode(F.coalesce(column, F.lit("")), "UTF-8"), 1, 6)), 12, "0")
    return F.conv(padded, 16, 10).cast("double")


def _pick(values: dict[int, object], default: Column) -> Column:
    """The value for each row's node."""
    pairs = [x for node, value in values.items() for x in (F.lit(node), F.lit(value))]
    return F.coalesce(F.create_map(*pairs)[F.col("node")], default) if pairs else default


def _median_places(units: DataFrame, shares: dict[int, float]) -> dict[int, int]:
    """For each node, the place before which about the given share of its bytes lies."""
    bits = VALUE_BITS + HASH_BITS
    cuts, below = dict.fromkeys(shares, 0), dict.fromkeys(shares, 0)
    goal = {}
    for shift in range(bits - BIN_BITS, -1, -BIN_BITS):
        inside = units.where(F.col("node").isin(list(shares)) & (F.shiftright("place", shift + BIN_BITS) == _pick({n: c >> shift + BIN_BITS for n, c in cuts.items()}, F.lit(-1))))
        bins: dict[int, list] = {node: [] for node in shares}
        for node, at, size in inside.groupBy("node", F.shiftright("place", shift).alias("bin")).agg(F.sum("size")).orderBy("node", "bin").collect():
            bins[node].append((at, size))
        for node, found in bins.items():
            goal.setdefault(node, shares[node] * sum(size for _, size in found))
            for k, (at, size) in enumerate(found):
                if below[node] + size >= goal[node] or k == len(found) - 1:
                    cuts[node] = at << shift
                    if shift == 0 and goal[node] - below[node] > below[node] + size - goal[node]:
                        cuts[node] += 1
                    break
                below[node] += size
    return cuts


def _place_large(groups: list[tuple[int, int]], shards: int, room: float) -> tuple[list[tuple[int, int, int]], list[float]]:
    """(group, part, shard) of large groups, the largest first into the emptiest shard, and what each shard then holds.

    A group is cut only if it is larger than a shard, then into as few equal parts as fit.
    """
    held = [(0.0, shard) for shard in range(shards)]
    parts = [(size / n, group, part) for group, size in groups for n in [max(1, -int(-size // room))] for part in range(n)]
    out = []
    for size, group, part in sorted(parts, key=lambda p: (-p[0], *p[1:])):
        filled, shard = heappop(held)
        heappush(held, (filled + size, shard))
        out.append((group, part, shard))
    return out, [filled for filled, _ in sorted(held, key=lambda h: h[1])]


def kd_tree_shards(docs: DataFrame, dimensions: dict[str, Column], size: Column, target_bytes: int | None = None, shards: int | None = None, group_column: str = "text") -> DataFrame:
    """Add ``shard``, numbered from 0 along the tree, to every row.

    Give either the size that shards should have or their number.
    ``dimensions`` are numbers by which documents are alike; null counts as 0.
    ``size`` is what a row adds to its shard.  Rows that are equal in
    ``group_column``, such as copies of a text, stay together, except where they
    are more than a shard holds.  They are placed by the least of their values; large
    groups, of which each shard has room for few, go first to where most room
    is, and the tree fills what they leave.  Null is a value like others.
    An empty table gives no rows.
    """
    names = list(dimensions)
    rows = docs.withColumns({"_group": F.xxhash64(group_column), "_size": size.cast("long")})
    values = [F.min(F.coalesce(dimensions[name].cast("double"), F.lit(0.0))).alias(f"d{k}") for k, name in enumerate(names)]
    groups = staged(rows.groupBy("_group").agg(F.sum("_size").alias("size"), *values), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, round(total / target_bytes))
    room = max(1.0, total / shards)
    # At most a few for each shard: together they can't hold more than everything.
    large = F.col("size") > max(1.0, room * GROUP_SHARE)
    placed, held = _place_large([tuple(r) for r in groups.where(large).select("_group", "size").collect()], shards, room)
    units = staged(groups.where(~large).withColumn("node", F.lit(0)), "units")

    def space(start: int, count: int) -> float:
        return sum(max(room - filled, 0.0) for filled in held[start : start + count])

    leaves, first, spread = {0: shards}, {0: 0}, None
    finished: dict[int, int] = {}
    while leaves:
        finished |= {node: first[node] for node, count in leaves.items() if count == 1}
        leaves = {node: count for node, count in leaves.items() if count > 1}
        if not leaves:
            break
        ends = [f(f"d{k}").alias(f"{n}{k}") for k in range(len(names)) for n, f in (("low", F.min), ("high", F.max))]
        ranges = {r["node"]: r for r in units.groupBy("node").agg(*ends).collect()}
        spread = spread or [max(ranges[0][f"high{k}"] - ranges[0][f"low{k}"], 1e-300) if ranges else 1.0 for k in range(len(names))]
        places = F.lit(0).cast("long")
        for node in leaves:
            if node in ranges:
                widths = [(ranges[node][f"high{k}"] - ranges[node][f"low{k}"]) for k in range(len(names))]
                k = max(range(len(names)), key=lambda k: widths[k] / spread[k])
                along = F.floor((F.col(f"d{k}") - ranges[node][f"low{k}"]) / (widths[k] or 1.0) * ((1 << VALUE_BITS) - 1))
                places = F.when(F.col("node") == node, along).otherwise(places)
        place = F.shiftleft(places.cast("long"), HASH_BITS) + F.shiftrightunsigned("_group", 64 - HASH_BITS)
        units = units.withColumn("place", place)
        cuts = _median_places(units, {node: space(first[node], count // 2) / max(space(first[node], count), 1e-9) for node, count in leaves.items()})
        right = F.col("place") >= _pick(cuts, F.lit(1 << 62))
        split = F.col("node").isin(list(leaves))
        units = staged(units.withColumn("node", F.when(split, 2 * F.col("node") + F.when(right, 2).otherwise(1)).otherwise(F.col("node"))).drop("place"), "units")
        first |= {2 * n + 1: first[n] for n in leaves} | {2 * n + 2: first[n] + c // 2 for n, c in leaves.items()}
        leaves = {2 * n + 1: c // 2 for n, c in leaves.items()} | {2 * n + 2: c - c // 2 for n, c in leaves.items()}
    units = units.select("_group", F.lit(0).alias("_part"), _pick(finished, F.lit(0)).cast("int").alias("shard"))
    if placed:
        spark = docs.sparkSession
        units = units.unionByName(spark.createDataFrame(placed, "_group long, _part int, shard int"))
        parts = spark.createDataFrame([(group, part + 1) for group, part, _ in placed], "_group long, _part int").groupBy("_group").agg(F.max("_part").alias("_parts"))
        salt = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c != group_column], F.lit(5))
        rows = rows.join(F.broadcast(parts), "_group", "left")
        rows = rows.withColumn("_part", F.coalesce(F.pmod(salt, F.col("_parts")), F.lit(0)).cast("int")).drop("_parts")
    else:
        rows = rows.withColumn("_part", F.lit(0))
    return rows.drop("shard").join(units, ["_group", "_part"]).drop("_group", "_part", "_size")
