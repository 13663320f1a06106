"""All pairs of near embeddings with equal labels, by cover trees.

Unit vectors are near when their distance is below a bound that follows from the
cosine. A cover tree nests balls of halving radii; two of its nodes can hold near
pairs only if their centres are no further apart than both radii and the bound.
The top of the tree deals large labels out to tasks: vectors belong to the
nearest of some sampled centres, and a pair of cells that fails the test is never
compared. Each task walks the trees of its cells together in the same way.
Nothing is approximated: what is left is compared in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.components import connected_components
from roadrisk.llm.frames import runs
from roadrisk.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class EmbeddingConfig:
    """A label with more than ``cell`` different vectors is dealt out in cells; ``leaf`` vectors are compared at once."""

    cosine: float = 0.93
    cell: int = 2000
    leaf: int = 64

    @property
    def distance(self) -> float:
        return float(np.sqrt(2 - 2 * self.cosine)) + 1e-7


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of doubles scaled to length 1."""
    vectors = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


class Node:
    """A ball around ``centre`` that covers ``members`` (row numbers)."""

    __slots__ = ("centre", "radius", "members", "children")

    def __init__(self, vectors: np.ndarray, members: np.ndarray, centre: int):
        self.members, self.centre, self.children = members, vectors[centre], []
        self.radius = float(np.sqrt(((vectors[members] - self.centre) ** 2).sum(axis=1).max()))


def cover_tree(vectors: np.ndarray, leaf: int) -> Node:
    """Nodes of halving radius, down to ``leaf`` members or to where halving no longer groups them."""
    root = Node(vectors, np.arange(len(vectors)), 0)
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if len(node.members) <= leaf or node.radius < 1e-9:
            continue
        # Centres more than half the radius apart, the furthest member next.
        own = vectors[node.members]
        nearest = np.sqrt(((own - node.centre) ** 2).sum(axis=1))
        at, centres = np.zeros(len(own), np.int64), [int(nearest.argmin())]
        while nearest.max() > node.radius / 2 and len(centres) <= 2 * len(own) // leaf:
            new = int(nearest.argmax())
            distance = np.sqrt(((own - own[new]) ** 2).sum(axis=1))
            closer = distance < nearest
            nearest[closer], at[closer] = distance[closer], len(centres)
            centres.append(new)
        node.children = [Node(vectors, node.members[group], int(node.members[c])) for k, c in enumerate(centres) if len(group := np.flatnonzero(at == k))]
        if max(len(x.members) for x in node.children) == len(node.members):
            node.children = [Node(vectors, part, int(part[0])) for part in np.array_split(node.members, -(-len(node.members) // leaf))]
        waiting += node.children
    return root


def near_pairs(vectors: np.ndarray, one: Node, other: Node, config: EmbeddingConfig):
    """Walk two trees together; yields arrays of row numbers of all near pairs, each pair once."""
    waiting = [(one, other)]
    while waiting:
        a, b = waiting.pop()
        if a is not b and np.sqrt(((a.centre - b.centre) ** 2).sum()) > a.radius + b.radius + config.distance:
            continue
        if not a.children and not b.children:
            near = vectors[a.members] @ vectors[b.members].T >= config.cosine
            i, j = np.nonzero(np.triu(near, 1) if a is b else near)
            if len(i):
                yield a.members[i], b.members[j]
        elif a is b:
            waiting += [(x, y) for k, x in enumerate(a.children) for y in a.children[k:]]
        elif a.children and (not b.children or a.radius >= b.radius):
            waiting += [(x, b) for x in a.children]
        else:
            waiting += [(a, x) for x in b.children]


def _cells(classes: DataFrame, config: EmbeddingConfig) -> DataFrame:
    """classes with ``task``: a row for each task that needs it, and ``side``, 0 or 1, the cell of the pair it is in."""
    spark = classes.sparkSession
    # Of labels that need several cells: as many centres as cells, chosen by a hash.
    sizes = classes.groupBy("label", "width").agg(F.count("*").alias("size")).where(F.col("size") > config.cell)
    share = F.pmod(F.xxhash64("class_id"), F.col("size")) < F.ceil(F.col("size") / config.cell)
    sample = classes.join(F.broadcast(sizes), ["label", "width"]).where(share).select("label", "width", "embedding").toArrow()
    centres: dict[tuple, np.ndarray] = {}
    for key in dict.fromkeys(zip(sample["label"].to_pylist(), sample["width"].to_pylist(), strict=True)):
        own = sample.filter(pa.array([k == key for k in zip(sample["label"].to_pylist(), sample["width"].to_pylist(), strict=True)]))
        centres[key] = unit_vectors(own["embedding"].combine_chunks())
    centres_held = spark.sparkContext.broadcast(centres)

    def place(label: pa.Array, width: pa.Array, embedding: pa.Array) -> pa.Array:
        cell, distance = np.zeros(len(label), np.int64), np.full(len(label), 2.0)
        keys = np.array(list(zip(label.to_pylist(), width.to_pylist(), strict=True)), np.int64).reshape(-1, 2)
        for key in np.unique(keys, axis=0):
            own = centres_held.value.get((int(key[0]), int(key[1])))
            if own is not None:
                rows = np.flatnonzero((keys == key).all(axis=1))
                product = np.clip(unit_vectors(embedding.take(pa.array(rows))) @ own.T, -1, 1)
                cell[rows] = product.argmax(axis=1)
                distance[rows] = np.sqrt(2 - 2 * product.max(axis=1)) + 1e-7
        return pa.StructArray.from_arrays([pa.array(cell), pa.array(distance)], ["cell", "distance"])

    placed = classes.withColumn("place", F.arrow_udf(place, "cell long, distance double").asNondeterministic()("label", "width", "embedding"))
    placed = placed.select("class_id", "copies", "embedding", "label", "width", "place.*").checkpoint()
    # A cell that is still too large is cut into parts of the same radius.
    nodes = placed.groupBy("label", "width", "cell").agg(F.max("distance").alias("radius"), F.count("*").alias("size"))
    nodes = nodes.withColumn("parts", F.ceil(F.col("size") / config.cell)).checkpoint()
    table: dict[tuple, list[tuple[int, float, int]]] = {}
    # The hash may pick no centre for a label: it is then one cell of several parts.
    several = nodes.groupBy("label", "width").agg(F.sum("parts").alias("all")).where("all > 1")
    for x in nodes.join(several, ["label", "width"], "left_semi").collect():
        table.setdefault((x.label, x.width), []).append((x.cell, x.radius, x.parts))
    table_held = spark.sparkContext.broadcast(table)

    def partners(label: pa.Array, width: pa.Array, cell: pa.Array, part: pa.Array) -> pa.Array:
        """All pairs of parts, as "cell.part|cell.part", that may hold near pairs with this one."""
        known, out = {}, []
        for key in zip(*(x.to_pylist() for x in (label, width, cell, part)), strict=True):
            if key not in known:
                own, at = table_held.value.get(key[:2], [(0, 2.0, 1)]), centres_held.value.get(key[:2])
                radius = next(r for c, r, _ in own if c == key[2])
                pairs = []
                for c, r, parts in own:
                    if c == key[2] or np.sqrt(((at[c] - at[key[2]]) ** 2).sum()) <= r + radius + config.distance:
                        for p in range(parts):
                            pairs.append((*sorted([(key[2], key[3]), (c, p)]),))
                known[key] = [{"pair": f"{a[0]}.{a[1]}|{b[0]}.{b[1]}", "side": int(a != b and (key[2], key[3]) == b)} for a, b in pairs]
            out.append(known[key])
        return pa.array(out, pa.list_(pa.struct([("pair", pa.string()), ("side", pa.int32())])))

    placed = placed.join(nodes.select("label", "width", "cell", "parts"), ["label", "width", "cell"])
    placed = placed.withColumn("part", F.pmod(F.xxhash64("class_id", F.lit(1)), F.col("parts").cast("long")))
    pairs = F.arrow_udf(partners, "array<struct<pair:string,side:int>>").asNondeterministic()("label", "width", "cell", "part")
    return (placed.select("class_id", "copies", "embedding", "label", "width", F.explode(pairs).alias("own"))
            .select(F.xxhash64("label", "width", "own.pair").alias("task"), "own.side", "class_id", "copies", "embedding"))


def near_embeddings(vectors: DataFrame, config: EmbeddingConfig = EmbeddingConfig()) -> DataFrame:
    """Link vectors with equal labels and a cosine of 0.93 or more.

    vectors: vec_id (long, unique, not null), embedding (array of numbers) and label
    (integer); other columns are ignored. Returns one row for each vector: vec_id,
    n_links (other vectors linked to it), component_id (smallest vec_id that links lead
    to, its own included) and kept (whether it is that vector). Vectors link with nothing
    if they or their label are null, if they are empty or zero or hold a component that
    is null or not finite, or if their lengths differ. No vectors give no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    values = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.exists(values, lambda x: x != 0)
              & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.when(F.coalesce(usable, F.lit(False)), values).alias("embedding"))
    # Equal vectors are one class, compared once.
    key = ["label", "embedding"]
    classes = (rows.where("embedding is not null").groupBy(*key).agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
               .withColumn("width", F.size("embedding").cast("long")).checkpoint())

    def compare(batches):
        for held in runs(batches):
            ids, copies, side = (np.asarray(held[x]) for x in ("class_id", "copies", "side"))
            units, links, first = unit_vectors(held["embedding"].combine_chunks()), np.zeros(len(ids), np.int64), ids.copy()
            groups = [np.flatnonzero(side == k) for k in (0, 1) if (side == k).any()]
            trees = []
            for group in groups:
                tree, waiting = cover_tree(units[group], config.leaf), []
                waiting.append(tree)
                while waiting:
                    node = waiting.pop()
                    node.members = group[node.members]
                    waiting += node.children
                trees.append(tree)
            ends = []
            for a, b in near_pairs(units, trees[0], trees[-1], config):
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                ends.append(np.column_stack([a, b]))
            # A link from each vector to the smallest around it, again and again, connects the same vectors.
            edges = np.concatenate(ends) if ends else np.zeros((0, 2), np.int64)
            while len(edges):
                least = np.minimum(first[edges[:, 0]], first[edges[:, 1]])
                before = first.copy()
                np.minimum.at(first, edges[:, 0], least)
                np.minimum.at(first, edges[:, 1], least)
                if (before == first).all():
                    break
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(first)], ["class_id", "links", "first"])

    tasks = _cells(classes, config).repartition("task").sortWithinPartitions("task")
    found = tasks.mapInArrow(compare, "class_id long, links long, first long").checkpoint()
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    group = connected_components(found.select("class_id", "first"))
    classes = (classes.join(links, "class_id", "left").join(group, F.col("class_id") == F.col("node"), "left")
               .select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component_id")))
    return (rows.join(classes, key, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
