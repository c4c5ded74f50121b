"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Vectors become whole numbers, ``floor(scale * x)``, so that sums and distances
are exact and the codes don't depend on how the rows are dealt. They are cut
into equal parts, and each part position learns a codebook of its own by
rounds of assigning every part to its nearest entry and moving the entries to
the means of their parts.

The parts of a block of vectors stand in a tree of balls (an anchors
hierarchy): far-apart anchors gather the parts around them, the tree is joined
upwards from the anchors and split further below them, and every ball keeps
the sum and count of its parts. A round walks each tree from the top with the
entries that can still be nearest to some part of the ball. The list shrinks on
the way down, and a ball with one entry left adds its cached sum without a look
at its parts. The trees are built once and serve every round.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.session import materialize

BLOCK_ROWS = 4096
LEAF_PARTS = 64


class Tree(NamedTuple):
    """Balls in an order that puts parents before their children; the parts of each stand together."""

    order: np.ndarray  # the row of each part in its block
    parts: np.ndarray
    ranges: np.ndarray  # first part and the one after the last, for each ball
    children: np.ndarray  # two balls each, -1 for a leaf
    centres: np.ndarray
    radii: np.ndarray
    sums: np.ndarray


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def gather_around_anchors(parts: np.ndarray) -> np.ndarray:
    """The anchor of each part. A new anchor is the part farthest from its own; it takes the parts nearer to it."""
    owner, far = np.zeros(len(parts), int), squares(parts, parts[0])
    for anchor in range(1, math.isqrt(len(parts)) + 1):
        farthest = far.argmax()
        if not far[farthest]:
            break
        distance = squares(parts, parts[farthest])
        owner[distance < far] = anchor
        far = np.minimum(far, distance)
    return owner


def join_upwards(nodes: list, centres: np.ndarray, radii: np.ndarray, counts: np.ndarray):
    """One binary tree of ``nodes``: the two that fit the smallest ball are joined until one is left."""
    span = np.sqrt(squares(centres[:, None], centres)) + radii[:, None] + radii
    np.fill_diagonal(span, np.inf)
    for _ in range(len(nodes) - 1):
        i, j = np.unravel_index(span.argmin(), span.shape)
        nodes[i] = (nodes[i], nodes[j])
        middle = (centres[i] * counts[i] + centres[j] * counts[j]) / (counts[i] + counts[j])
        radii[i] = max(math.dist(middle, centres[k]) + radii[k] for k in (i, j))
        centres[i], counts[i] = middle, counts[i] + counts[j]
        span[j], span[:, j] = np.inf, np.inf
        joined = np.where(np.isinf(span[i]), np.inf, np.sqrt(squares(centres, middle)) + radii + radii[i])
        span[i], span[:, i] = joined, joined
    return nodes[i]


def split(parts: np.ndarray, rows: np.ndarray):
    """The rows nested in pairs; an array of rows is a leaf. Equal parts stay in one leaf, however many."""
    if len(rows) <= LEAF_PARTS:
        return rows
    owner = gather_around_anchors(parts[rows])
    counts = np.bincount(owner)
    if len(counts) == 1:
        return rows
    groups = np.split(rows[owner.argsort(kind="stable")], counts.cumsum()[:-1])
    centres = np.array([parts[group].mean(0) for group in groups])
    radii = np.array([math.sqrt(squares(parts[group], centre).max()) for group, centre in zip(groups, centres)])
    return join_upwards([split(parts, group) for group in groups], centres, radii, counts.astype(float))


def build_tree(parts: np.ndarray) -> Tree:
    order, ranges, children = [], [], []
    waiting, placed = [(split(parts, np.arange(len(parts))), None)], 0
    while waiting:
        node, place = waiting.pop()
        if place is not None:
            children[place[0]][place[1]] = len(ranges)
        if isinstance(node, tuple):
            waiting += [(node[1], (len(ranges), 1)), (node[0], (len(ranges), 0))]
            ranges.append([placed, placed])
        else:
            order.append(node)
            ranges.append([placed, placed + len(node)])
            placed += len(node)
        children.append([-1, -1])
    for ball in range(len(ranges) - 1, -1, -1):
        if children[ball][0] >= 0:
            ranges[ball] = [ranges[children[ball][0]][0], ranges[children[ball][1]][1]]
    order = np.concatenate(order)
    parts = parts[order]
    sums = np.array([parts[low:high].sum(0) for low, high in ranges])
    centres = sums / np.array([[high - low] for low, high in ranges])
    radii = np.array([math.sqrt(squares(parts[low:high], centre).max()) for (low, high), centre in zip(ranges, centres)])
    small = np.int16 if np.abs(parts).max() < 1 << 15 else np.int32
    return Tree(order.astype(np.int32), parts.astype(small), np.array(ranges), np.array(children), centres, radii, sums)


def find_owners(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which entry is nearest to what: balls with their entry, then single parts with theirs.

    Together they hold each part of the tree once. Ties go to the entry listed first.
    """
    balls, able = np.zeros(1, int), np.ones((1, len(entries)), bool)
    owned, owners, leaves, lists = [], [], [], []
    while len(balls):
        far = np.where(able, np.sqrt(squares(tree.centres[balls][:, None], entries)), np.inf)
        # Every part of a ball lies within its radius of the centre, so an entry this much farther is nearest to none.
        reach = far.min(1) + 2 * tree.radii[balls]
        able = far <= (reach * (1 + 1e-9) + 1e-6)[:, None]
        alone, leaf = able.sum(1) == 1, tree.children[balls, 0] < 0
        owned.append(balls[alone])
        owners.append(able[alone].argmax(1))
        leaves.append(balls[~alone & leaf])
        lists.append(able[~alone & leaf])
        inner = ~alone & ~leaf
        balls, able = tree.children[balls[inner]].ravel(), able[inner].repeat(2, 0)
    leaves, lists = np.concatenate(leaves), np.concatenate(lists)
    sizes = np.diff(tree.ranges[leaves]).ravel()
    open_parts = np.arange(sizes.sum()) + (tree.ranges[leaves, 0] - sizes.cumsum() + sizes).repeat(sizes)
    nearest = np.zeros(len(open_parts), int)
    for low in range(0, len(open_parts), BLOCK_ROWS):
        some = slice(low, low + BLOCK_ROWS)
        far = squares(tree.parts[open_parts[some]].astype(np.int64)[:, None], entries)
        far[~lists.repeat(sizes, 0)[some]] = np.iinfo(np.int64).max
        nearest[some] = far.argmin(1)
    return np.concatenate(owned), np.concatenate(owners), open_parts, nearest


def add_up(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """For each entry, the sum of the parts nearest to it, and last their number."""
    balls, owners, parts, nearest = find_owners(tree, entries)
    totals = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    np.add.at(totals[:, :-1], owners, tree.sums[balls])
    np.add.at(totals[:, -1], owners, np.diff(tree.ranges[balls]).ravel())
    np.add.at(totals[:, :-1], nearest, tree.parts[parts])
    np.add.at(totals[:, -1], nearest, 1)
    return totals


def assign(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of the block and its squared distance."""
    balls, owners, parts, nearest = find_owners(tree, entries)
    chosen = np.zeros(len(tree.order), int)
    for (low, high), owner in zip(tree.ranges[balls], owners):
        chosen[low:high] = owner
    chosen[parts] = nearest
    codes, errors = np.empty_like(chosen), np.empty(len(chosen), np.int64)
    codes[tree.order], errors[tree.order] = chosen, squares(tree.parts.astype(np.int64), entries[chosen])
    return codes, errors


def whole(vector: Column) -> Column:
    """True for a vector without null, infinite or undefined components; false for a null vector."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def to_integers(column, scale: int, size: int) -> np.ndarray:
    """Vectors of an Arrow column as whole numbers, a row each."""
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    if len(flat) != len(column) * size or set(column.value_lengths().to_pylist()) - {size}:
        raise ValueError(f"every vector must have {size} components")
    # Below this, the squared distance of two vectors fits 64 bits.
    if len(flat) and np.abs(flat).max() > 2 ** 30 / math.sqrt(size):
        raise ValueError("vector components are too large to be coded exactly")
    return flat.astype(np.int64).reshape(-1, size)


def load_trees(block) -> list[Tree]:
    return [Tree(*arrays) for arrays in pickle.loads(block.as_py())]


def plant_trees(kept: DataFrame, vector: str, parts: int, scale: int, size: int) -> DataFrame:
    """A row per block of vectors: ``ids``, ``labels`` and ``trees``, one for each part position."""
    import pyarrow as pa

    def build(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(low, BLOCK_ROWS)
                cut = to_integers(block.column(vector), scale, size).reshape(block.num_rows, parts, size // parts)
                trees = pickle.dumps([tuple(build_tree(cut[:, position])) for position in range(parts)])
                lists = [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column(name)) for name in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([trees], pa.binary())], ["ids", "labels", "trees"])

    kinds = [kept.schema[name].dataType.simpleString() for name in ("vec_id", "label")]
    return kept.select("vec_id", "label", vector).mapInArrow(build, f"ids array<{kinds[0]}>, labels array<{kinds[1]}>, trees binary")


def move_entries(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round. An entry moves to the floor of its parts' mean; one without parts stays."""
    import pyarrow as pa

    parts, entries, width = books.shape

    def total(batches):
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for block in batch.column("trees"):
                for position, tree in enumerate(load_trees(block)):
                    totals[position] += add_up(tree, books[position])
        slots = np.flatnonzero(totals[:, :, -1])
        chosen = totals.reshape(-1, width + 1)[slots]
        yield pa.RecordBatch.from_arrays([pa.array(slots), *map(pa.array, chosen.T)], ["slot", *(f"t{i}" for i in range(width + 1))])

    names = [f"t{i}" for i in range(width + 1)]
    sums = blocks.select("trees").mapInArrow(total, "slot long, " + ", ".join(f"{name} long" for name in names))
    moved = books.reshape(-1, width).copy()
    # A row for each codebook entry, however many vectors there are.
    for slot, *means, count in sums.groupBy("slot").agg(*[F.sum(F.col(name).cast("decimal(38,0)")) for name in names]).collect():
        moved[slot] = [int(value) // int(count) for value in means]
    return moved.reshape(books.shape)


def encode_blocks(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hexadecimal digits a part) and ``error`` (the squared distance lost)."""
    import pyarrow as pa

    def encode(batches):
        for batch in batches:
            for i, block in enumerate(batch.column("trees")):
                codes, errors = zip(*(assign(tree, book) for tree, book in zip(load_trees(block), books)))
                digits = [row.tobytes().hex() for row in np.array(codes, np.uint8).T.copy()]
                ids, labels = (batch.column(name).slice(i, 1).flatten() for name in ("ids", "labels"))
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(digits, pa.string()), pa.array(np.sum(errors, 0))],
                                                 ["vec_id", "label", "code", "error"])

    kinds = [blocks.schema[name].dataType.elementType.simpleString() for name in ("ids", "labels")]
    return blocks.mapInArrow(encode, f"vec_id {kinds[0]}, label {kinds[1]}, code string, error long")


def compress_vectors(vectors: DataFrame, vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks (part, entry, component) that decode them.

    ``vectors`` has ``vec_id``, ``label`` and the vector; other columns are not
    read. Rows whose vector is null or has null or non-finite components are
    left out. Codebooks start with the parts of the ``entries`` (at most 256)
    least ids, null ids last, equal ids by vector; with fewer rows they have
    fewer entries. Repeated rows and null ids stay. Vectors must have one
    length, a multiple of ``parts``; an empty table gives no codes.
    """
    import pyarrow as pa

    kept = vectors.where(whole(F.col(vector)))
    start = [row[0] for row in kept.orderBy(F.asc_nulls_last("vec_id"), vector).select(vector).limit(entries).collect()]
    size = len(start[0]) if start else parts
    if size % parts or not size:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    seeds = to_integers(pa.array(start, pa.list_(pa.float64())), scale, size).reshape(len(start), parts, size // parts)
    books = seeds.transpose(1, 0, 2).copy()
    blocks = materialize(plant_trees(kept, vector, parts, scale, size), "vector-trees")
    for _ in range(rounds if start else 0):
        books = move_entries(blocks, books)
    return encode_blocks(blocks, books), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal integers with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the error of all vectors of the same label. Null labels count as one."""
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, coded["label"].eqNullSafe(totals["_label"])).drop("_label")
