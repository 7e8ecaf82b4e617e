"""The tree of shared beginnings of conversations.

A node stands for the first turns that some conversations have in common. It is named
by a rolling hash of 127 bits over the turns' hashes, which can be continued from any
point: conversations are sorted by turn over all partitions, even one that is longer
than a partition, and what a partition needs of the one before is a few numbers.

Totals over subtrees go up in bands of a fixed number of levels. Every node adds its
own figures to its ancestors within its band, all bands at once. The node at a band's
upper edge then holds the total of its band, and from the lowest band upwards it hands
the completed total to its own ancestors within the band above. A node is thus copied
to one band of ancestors at most, and the rounds handle only nodes at the edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAND = 32
PRIME = (1 << 127) - 1
FACTOR = 0x5D8F3C1A7E2B4960F1C3A5978E6D4B27
INVERSE = pow(FACTOR, -1, PRIME)
ID_BYTES = 16
CHUNK_IDS = 50_000
MEMBERS = "conv_id long, depth long, path binary, chars long, ends boolean"


@dataclass(frozen=True)
class Beginning:
    """The turns of one conversation up to some point: how many, their hash, and the latest turns' own hashes."""

    conv_id: int | None = None
    depth: int = 0
    value: int = 1
    latest: tuple[int, ...] = ()

    def then(self, turns: int, value: int, latest: tuple[int, ...]) -> Beginning:
        return replace(self, depth=self.depth + turns, value=(self.value * pow(FACTOR, turns, PRIME) + value) % PRIME,
                       latest=(self.latest + latest)[-BAND:])

    def path(self) -> list[bytes]:
        """The nodes of the last turns, up to the upper edge of the band."""
        values, value = [self.value], self.value
        for key in self.latest[::-1][:self.depth - _edge(self.depth)]:
            value = (value - key) * INVERSE % PRIME
            values.append(value)
        return [value.to_bytes(ID_BYTES, "big") for value in values[::-1]]


def _edge(depth: int) -> int:
    """Depth of the node at the upper edge of a node's band, which belongs to the band above."""
    return (depth - 1) // BAND * BAND if depth else 0


def _rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[batch[name].to_pylist() for name in names])


def _segment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up the last conversation of a partition, as far as the partition holds it."""
    part = first = last = None
    started, turns, value, latest = False, 0, 0, []
    for part, conv_id, key in _rows(batches, "part", "conv_id", "key"):
        if first is None:
            first = last = conv_id
        if key is None:
            last, started, turns, value, latest = conv_id, True, 0, 0, []
        else:
            turns, value = turns + 1, (value * FACTOR + int.from_bytes(key, "big")) % PRIME
            latest = [*latest[1 - BAND:], key]
    if part is not None:
        yield pa.RecordBatch.from_pylist([{"part": part, "first": first, "last": last, "started": started, "turns": turns,
                                           "value": value.to_bytes(ID_BYTES, "big"), "latest": b"".join(latest)}])


def _keys(joined: bytes) -> tuple[int, ...]:
    return tuple(int.from_bytes(joined[at:at + ID_BYTES], "big") for at in range(0, len(joined), ID_BYTES))


def _walk(begun: dict[int, Beginning], next_conv: dict[int, int | None]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Name the node of every turn. A row is written once the next one tells whether its conversation ends."""
    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict[str, Any]] = []
        held, depth, value, path = None, 0, 1, []
        for part, conv_id, key, chars in _rows(batches, "part", "conv_id", "key", "chars"):
            if held:
                out.append({**held, "ends": key is None})
            elif key is not None:  # the conversation began in an earlier partition
                depth, value, path = begun[part].depth, begun[part].value, begun[part].path()
            if key is None:
                depth, value, path = 0, 1, [(1).to_bytes(ID_BYTES, "big")]
            else:
                value = (value * FACTOR + int.from_bytes(key, "big")) % PRIME
                path = [*(path if depth % BAND else path[-1:]), value.to_bytes(ID_BYTES, "big")]
                depth += 1
            held = {"conv_id": conv_id, "depth": depth, "path": b"".join(path), "chars": chars}
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist(out)
                out = []
        if held:
            yield pa.RecordBatch.from_pylist([*out, {**held, "ends": next_conv.get(part) != held["conv_id"]}])

    return walk


def _members(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and each of its beginnings, the empty one included."""
    spark = turns.sparkSession
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    content = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.lit(True).alias("is_turn"), "turn", key.alias("key"), F.length(text).cast("long").alias("chars"))
    ids = conversations.select(F.col("conv_id").cast("long")).unionByName(content.select("conv_id")).where("conv_id is not null").distinct()
    starts = ids.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast(content.schema["turn"].dataType).alias("turn"),
                        F.lit(None).cast("binary").alias("key"), F.lit(0).cast("long").alias("chars"))
    order = ["conv_id", "is_turn", "turn", "key"]
    # Written, so that both passes see the same partitions.
    ordered = (content.unionByName(starts).repartitionByRange(*order).sortWithinPartitions(*order)
               .select("conv_id", "key", "chars").checkpoint().withColumn("part", F.spark_partition_id()))
    segments = ordered.mapInArrow(
        _segment, "part long, first long, last long, started boolean, turns long, value binary, latest binary").collect()
    begun, next_conv, state, before = {}, {}, Beginning(), None
    for row in sorted(segments):  # one for each partition
        begun[row.part], next_conv[before] = state, row.first
        state = (Beginning(row.last) if row.started else state).then(row.turns, int.from_bytes(row.value, "big"), _keys(row.latest))
        before = row.part
    return ordered.mapInArrow(_walk(begun, next_conv), MEMBERS)


def _credits(nodes: DataFrame, *figures: str) -> DataFrame:
    """Copy each node's figures to the nodes on its path; ``edge`` marks the one at the upper edge of its band, but not the root."""
    place = F.sequence(F.lit(0), (F.length("path") / ID_BYTES).cast("int") - 1)
    return (nodes.select("path", "depth", *figures, F.explode(place).alias("place"))
            .select(F.substring("path", F.col("place") * ID_BYTES + 1, F.lit(ID_BYTES)).alias("node"),
                    ((F.col("place") == 0) & (F.col("depth") > BAND)).alias("edge"), *figures,
                    ((F.col("place") + 2) * ID_BYTES == F.length("path")).alias("is_parent")))


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """``node``, ``n_children``, and ``leaves`` and ``saved`` summed over the whole subtree."""
    total = lambda name: F.sum(name).alias(name)
    within = (_credits(nodes, "leaves", "saved").groupBy("node", "edge")
              .agg(total("leaves"), total("saved"), F.count_if("is_parent").alias("n_children"))).checkpoint()
    done = within.select("node", "n_children", *[F.when(~F.col("edge"), F.col(name)).otherwise(0).alias(name) for name in ("leaves", "saved")])
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    if deepest > BAND:
        edges = within.where("edge").select("node", "leaves", "saved").join(nodes.select("node", "path", "depth"), "node").checkpoint()
        from_below = None
        for depth in range(_edge(deepest), 0, -BAND):
            whole = edges.where(F.col("depth") == depth)
            if from_below is not None:
                added = from_below.select("node", F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
                whole = whole.join(added, "node", "left").withColumns({
                    name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0)) for name in ("leaves", "saved")})
            handed = (_credits(whole, "leaves", "saved").groupBy("node", "edge").agg(total("leaves"), total("saved"))).checkpoint()
            from_below = handed.where("edge")
            done = done.unionByName(handed.where("not edge").select("node", F.lit(0).alias("n_children"), "leaves", "saved"))
    return done.groupBy("node").agg(total("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node to texts of bounded length, several for a node with very many."""
    node, ids = None, []
    made = lambda: pa.RecordBatch.from_pylist([{"node": node, "first": ids[0], "ids": ",".join(map(str, ids))}])
    for now, conv_id in _rows(batches, "node", "conv_id"):
        if ids and (now != node or len(ids) == CHUNK_IDS):
            yield made()
            ids = []
        node = now
        ids.append(conv_id)
    if ids:
        yield made()


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    out = []
    for now, ids in _rows(batches, "node", "ids"):
        if now != node:
            if digest:
                out.append({"node": node, "ends_sha256": digest.hexdigest()})
            node, digest = now, hashlib.sha256(ids.encode())
        else:
            digest.update(f",{ids}".encode())
        if len(out) >= 10_000:
            yield pa.RecordBatch.from_pylist(out)
            out = []
    if digest:
        yield pa.RecordBatch.from_pylist([*out, {"node": node, "ends_sha256": digest.hexdigest()}])


def _end_digests(members: DataFrame, node: Column) -> DataFrame:
    """SHA-256 of the ids that end at each node. It has to be computed in one row, so the ids are joined to long texts before."""
    ends = members.where("ends").select(node.alias("node"), "conv_id")
    texts = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
             .mapInArrow(_joined_ids, "node binary, first long, ids string"))
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Which beginnings do conversations share, and what does storing each only once save?

    ``turns`` holds ``conv_id``, ``turn`` (the order; null first, equal ones by a hash of
    their content), ``role`` and ``text`` (null: empty); ``conversations`` lists every
    ``conv_id``, also of those without turns. Rows without ``conv_id`` are passed over; a repeated
    turn counts as one more turn. Returns a row for each node, the root without turns included:
    ``conv_id``, the smallest one that begins so; ``depth``, its turns; ``parent_conv_id``, that of the
    node above; ``n_convs``, ``n_children`` and ``n_leaves``, the childless nodes in its subtree;
    ``saved_tokens``, the characters of all turns in the subtree that other conversations share;
    ``ends_sha256``, of the comma-joined ids of those that end here.
    """
    members = _members(turns, conversations).checkpoint()
    node = F.substring("path", F.length("path") - ID_BYTES + 1, F.lit(ID_BYTES))
    nodes = (members.groupBy(node.alias("node"))
             .agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("path").alias("path"),
                  F.count("*").alias("n_convs"), F.first("chars").alias("chars"), F.every("ends").cast("long").alias("leaves"))
             .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))).checkpoint()
    above = F.when(F.col("depth") > 0, F.substring("path", F.length("path") - 2 * ID_BYTES + 1, F.lit(ID_BYTES)))
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.withColumn("above", above).join(parents, "above", "left")
            .join(_subtree_totals(nodes), "node").join(_end_digests(members, node), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
