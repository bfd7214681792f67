"""Near-duplicate embeddings by an epsilon grid order join.

Two unit vectors with cosine ``c`` are ``sqrt(2 - 2c)`` apart, so a smallest cosine is a largest
distance, epsilon.  Vectors are projected on the leading principal directions of all vectors and sorted
by the epsilon-wide grid cells of these coordinates.  The sorted sequence is cut into blocks, and neighbouring
blocks form groups.  Two groups meet in a task if some of their blocks have one label and bounding boxes within
epsilon, so a block travels once for each group that it meets, not for each block.  There, such blocks are joined
by halving their two intervals until they are small or provably too far apart.

Equal vectors are joined once and counted.  A pair of blocks returns link counts and a tree of links
for each connected group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.config import stored
from clickwatch.operators.components import connected_components

GRID_DIMENSIONS = 4
BLOCK_ROWS = 1024
#: Neighbouring blocks that travel together, as a power of two.
GROUP_BITS = 3
LEAF_ROWS = 256


def _units(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length one, padded with zeros to ``width``."""
    offsets = column.offsets.to_numpy()
    size = np.diff(offsets)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(size)), size), np.arange(size.sum()) - np.repeat(offsets[:-1] - offsets[0], size)] = column.flatten()
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _moments(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros((width, width))
    for batch in batches:
        units = _units(batch.column("embedding"), width)
        total += units.T @ units
    yield pa.record_batch({"place": pa.array(range(width * width), pa.int32()), "value": pa.array(total.ravel())})


def _cells(batches: Iterator[pa.RecordBatch], directions: np.ndarray, epsilon: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = _units(batch.column("embedding"), len(directions)) @ directions
        cells = np.floor(place / epsilon).astype(np.int32)
        columns = {f"cell{i}": pa.array(cells[:, i]) for i in range(cells.shape[1])}
        yield pa.record_batch({**{c: batch.column(c) for c in batch.schema.names}, **columns})


def _pack(batches: Iterator[pa.RecordBatch], directions: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Blocks of neighbouring vectors of one label and length."""
    for batch in batches:
        label = batch.column("label").to_numpy()
        width = np.diff(batch.column("embedding").offsets.to_numpy())
        change = np.flatnonzero((np.diff(label) != 0) | (np.diff(width) != 0)) + 1
        bounds = [0, *change.tolist(), len(label)]
        for start, stop in zip(bounds, bounds[1:]):
            for at in range(start, stop, BLOCK_ROWS):
                rows = batch.slice(at, min(BLOCK_ROWS, stop - at))
                place = _units(rows.column("embedding"), len(directions)) @ directions
                ids = rows.column("first").to_numpy()
                yield pa.record_batch(
                    {
                        "label": rows.column("label")[:1],
                        "width": pa.array([int(width[at])], pa.int32()),
                        "low": pa.array([place.min(0).tolist()], pa.list_(pa.float64())),
                        "high": pa.array([place.max(0).tolist()], pa.list_(pa.float64())),
                        "ids": pa.array([ids.astype("<i8").tobytes()]),
                        "copies": pa.array([rows.column("copies").to_numpy().astype("<i8").tobytes()]),
                        "vectors": pa.array([rows.column("embedding").flatten().to_numpy().astype("<f4").tobytes()]),
                    }
                )


def _intervals(a: np.ndarray, b: np.ndarray, epsilon: float, i: int = 0, j: int = 0) -> Iterator[tuple[slice, slice]]:
    """Parts of two sorted sequences of coordinates that may be within epsilon of each other."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    if (gap**2).sum() > epsilon**2:
        return
    if max(len(a), len(b)) <= LEAF_ROWS:
        yield slice(i, i + len(a)), slice(j, j + len(b))
    elif len(a) >= len(b):
        half = len(a) // 2
        yield from _intervals(a[:half], b, epsilon, i, j)
        yield from _intervals(a[half:], b, epsilon, i + half, j)
    else:
        half = len(b) // 2
        yield from _intervals(a, b[:half], epsilon, i, j)
        yield from _intervals(a, b[half:], epsilon, i, j + half)


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that it is connected with."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


class Block:
    """The vectors of a block with their coordinates on the grid."""

    def __init__(self, row: dict, directions: np.ndarray):
        self.number, self.kind = row["number"], (row["label"], row["width"])
        self.ids, self.copies = (np.frombuffer(row[c], "<i8") for c in ("ids", "copies"))
        self.vectors = np.frombuffer(row["vectors"], "<f4").reshape(-1, row["width"]).astype(float)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.place = (self.vectors / self.norms[:, None]) @ directions[: row["width"]]


def _link(a: Block, b: Block, epsilon: float, cosine: float) -> pa.Table | None:
    same = a is b
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    # A little slack keeps rounding from skipping pairs on the edge.
    for i, j in _intervals(a.place, b.place, epsilon + 1e-9):
        x, y = np.nonzero((a.vectors[i] @ b.vectors[j].T) / np.outer(a.norms[i], b.norms[j]) >= cosine)
        left.append(x + i.start)
        right.append(y + j.start)
    x, y = np.concatenate(left), np.concatenate(right)
    if same:
        x, y = x[x < y], y[x < y]
    if not len(x):
        return None
    linked_a = np.bincount(x, b.copies[y], len(a.ids)).astype(np.int64)
    linked_b = np.bincount(y, a.copies[x], len(b.ids)).astype(np.int64)
    ids = a.ids if same else np.concatenate([a.ids, b.ids])
    linked = linked_a + linked_b if same else np.concatenate([linked_a, linked_b])
    root = _roots(len(ids), x, y if same else y + len(a.ids))
    some = linked > 0
    return pa.table({"node": ids[some], "near": ids[root][some], "linked": linked[some]})


def _join(table: pa.Table, directions: np.ndarray, epsilon: float, cosine: float) -> pa.Table:
    """Links between all blocks of two groups, or within one."""
    group_a, group_b = table["group_a"][0].as_py(), table["group_b"][0].as_py()
    loaded = [Block(row, directions) for row in table.to_pylist()]
    sides = [[b for b in loaded if b.number >> GROUP_BITS == group] for group in (group_a, group_b)]
    pairs = [(a, b) for a in sides[0] for b in sides[1] if a.kind == b.kind and a.number <= b.number]
    found = [t for a, b in pairs if (t := _link(a, b, epsilon, cosine))]
    return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in ("node", "near", "linked")})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Vectors (``embedding``) are linked if they have the same ``label`` and length and a cosine of at
    least ``cosine``.  ``n_links`` counts the other rows linked directly, equal vectors included;
    ``component_id`` is the smallest ``vec_id`` reachable, itself included; ``kept`` marks the rows that
    have it themselves.  Rows without a label, and vectors that are null, empty, zero or hold null, NaN
    or infinite numbers, are linked with nothing.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    distinct = stored(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").cast("long").alias("first"), F.count("*").alias("copies")), "vectors"
    )
    width = distinct.agg(F.max(F.size("embedding"))).first()[0]
    if width is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    moments = distinct.mapInArrow(lambda b: _moments(b, width), "place int, value double").groupBy("place").agg(F.sum("value"))
    square = np.zeros(width * width)
    for place, value in moments.collect():
        square[place] = value
    directions = np.linalg.eigh(square.reshape(width, width))[1][:, ::-1][:, : min(GRID_DIMENSIONS, width)]
    epsilon = float(np.sqrt(2 - 2 * cosine))

    cells = [f"cell{i}" for i in range(directions.shape[1])]
    schema = "label long, embedding array<float>, first long, copies long, " + ", ".join(f"{c} int" for c in cells)
    order = ["label", F.size("embedding"), *cells, "first"]
    grid = distinct.mapInArrow(lambda b: _cells(b, directions, epsilon), schema)
    packed = (
        grid.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            lambda b: _pack(b, directions),
            "label long, width int, low array<double>, high array<double>, ids binary, copies binary, vectors binary",
        )
    )
    blocks = stored(packed.withColumn("number", F.monotonically_increasing_id()), "vector-blocks")
    group = lambda number: F.shiftright(number, GROUP_BITS)
    boxes = blocks.select("number", "label", "width", "low", "high")
    cell = lambda bound, by: F.floor(F.col(bound)[0] / epsilon) + F.lit(by)
    a = boxes.select(*[F.col(c).alias(f"{c}_a") for c in boxes.columns], F.explode(F.sequence(cell("low", 0), cell("high", 0))).alias("cell"))
    b = boxes.select(*[F.col(c).alias(f"{c}_b") for c in boxes.columns], F.explode(F.sequence(cell("low", -1), cell("high", 1))).alias("cell"))
    gap = F.aggregate(
        F.arrays_zip("low_a", "high_a", "low_b", "high_b"),
        F.lit(0.0),
        lambda s, x: s + F.pow(F.greatest(F.lit(0.0), x.low_a - x.high_b, x.low_b - x.high_a), 2),
    )
    met = (a.cell == b.cell) & (a.label_a == b.label_b) & (a.width_a == b.width_b) & (a.number_a <= b.number_b)
    near = a.join(b, met).where(gap <= (epsilon + 1e-9) ** 2)
    tasks = near.select(group("number_a").alias("group_a"), group("number_b").alias("group_b"), F.explode(F.array("number_a", "number_b")).alias("number"))
    links = stored(
        tasks.distinct()
        .join(blocks.drop("low", "high"), "number")
        .groupBy("group_a", "group_b")
        .applyInArrow(lambda t: _join(t, directions, epsilon, cosine), "node long, near long, linked long"),
        "vector-links",
    )
    groups = connected_components(links, "node", "near").withColumnRenamed("node", "first")
    linked = links.groupBy(F.col("node").alias("first")).agg(F.sum("linked").alias("linked"))
    known = distinct.join(linked, "first", "left").join(groups, "first", "left").select(
        "label",
        "embedding",
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    return vectors.join(known, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
