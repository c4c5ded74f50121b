"""Near-duplicate documents: an exact Jaccard join on sets of word n-grams.

1. Candidates. The least n-grams of a set under random orders form keys of
   five. Two sets that reach the similarity share a key but for one chance in
   10**12, whatever their size.
2. Families. Of the sets that share a key, those are linked whose sizes and
   bitmaps of hashed n-grams let them be similar: bits that only one of two
   has bound their overlap from above. A key that thousands of sets share
   links them all. Links form forests (one per member, not per pair).
3. Tiles. A family is cut by set size into tiles of bounded size. Within a tile
   sets are sorted by size and compared within the band that the similarity
   allows. Wider bitmaps bound each overlap; pairs that pass are intersected
   exactly. A tile returns a spanning forest of its links, never all pairs.
4. The rest. Neighbouring tiles share the set at their border, so a family of
   similar texts is joined as a whole after one pass over it. Only sets outside
   a family's largest component are then compared with its other tiles, and of
   these only with those whose sizes allow the similarity.

Equal sets are one node throughout, so exact copies cost nothing. Nodes are
64-bit hashes of sets: among ten billion different sets, about three pairs
would be taken for equal.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import running_total
from agora.llm.components import connected_components
from agora.session import materialize


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None, n: int) -> np.ndarray:
    """The sorted hashes of the text's distinct ``n``-word sequences, A-Z in lower case; fewer words are one sequence."""
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(n, len(words))
    joined = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(words) - span + 1 + i]
    ordered = np.sort(scramble(joined))
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


def set_id(found: np.ndarray) -> int | None:
    return int(scramble(found + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) if found.size else None


def least_keys(found: np.ndarray, percent: int, rows: int = 5, miss: float = 1e-12) -> np.ndarray:
    """Hashes of ``rows`` least n-grams each. Two sets of ``percent`` similarity share none with a chance of ``miss``."""
    count = math.ceil(math.log(miss) / math.log1p(-(min(percent, 99) / 100) ** rows))
    if not found.size:
        return np.empty(0, np.uint64)
    factors = scramble(np.arange(1, 2 * count * rows + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(count * rows, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 512):
        order = short[start:start + 512] * (factors[0] | np.uint32(1))
        order += factors[1]
        np.minimum(least, order.min(axis=1), out=least)
    keys = np.arange(count, dtype=np.uint64)
    for column in least.reshape(count, rows).T:
        keys = scramble(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def bitmap(found: np.ndarray) -> bytes:
    """Bits set where an n-gram's hash falls: at least two for each n-gram, from 1024 up to 65536."""
    width = 1 << min(max((2 * len(found) - 1).bit_length(), 10), 16)
    bits = np.zeros(width, bool)
    bits[(found % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def fold(bits: bytes, width: int) -> np.ndarray:
    """The bitmap as it would be with ``width`` bytes."""
    return np.bitwise_or.reduce(np.frombuffer(bits, np.uint64).reshape(-1, width // 8), axis=0)


def shared_keys(batches, most: int, held: int = 1 << 20):
    """Of keys and nodes sorted by both, those whose key several nodes have, once for each set of nodes.

    The new key stands for the set of nodes. A key of over ``held`` nodes goes
    out in pieces that overlap by ``most`` nodes.
    """
    rest = np.zeros((2, 0), np.int64)
    for batch in itertools.chain(batches, [None]):
        rows = rest if batch is None else np.concatenate([rest, np.stack([batch.column(i).to_numpy() for i in (0, 1)])], axis=1)
        rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))[:rows.shape[1]]]
        done = rows.shape[1] if batch is None or not rows.size else np.searchsorted(rows[0], rows[0, -1])
        rest, rows = (rows[:, -most:], rows) if not done and rows.shape[1] > held else (rows[:, done:], rows[:, :done])
        if not rows.size:
            continue
        starts = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
        counts = np.diff(np.append(starts, rows.shape[1]))
        together = np.add.reduceat(scramble(rows[1].view(np.uint64)), starts).view(np.int64)
        first = np.zeros(len(starts), bool)
        first[np.unique(together, return_index=True)[1]] = True
        kept = np.repeat(first & (counts > 1), counts)
        yield np.repeat(together, counts)[kept], rows[1, kept]


def groups_of(batches, most: int):
    """Nodes, sizes and bitmaps of each run of rows with one key. A run of over ``most`` rows may come in pieces, which
    overlap and have at least ``most`` rows each."""
    rows, last = [], None
    for batch in batches:
        for key, *row in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if rows and key != last:
                yield rows
                rows = []
            elif len(rows) == 2 * most:
                yield rows
                rows = rows[-most:]
            rows.append(row)
            last = key
    if rows:
        yield rows


def likely_forest(sizes: np.ndarray, maps: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets (ascending by size) which sizes and bitmaps let be similar."""
    group, links = np.arange(len(sizes)), []
    ends = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    folded, at, width = None, 0, 0
    for i in range(len(sizes) - 1):
        if len(maps[i]) != width:
            at, width = i, len(maps[i])
            reach = ends[np.searchsorted([len(bits) for bits in maps], width, side="right") - 1]
            folded = np.stack([fold(bits, width) for bits in maps[i:reach]])
        others = i + 1 + np.flatnonzero(group[i + 1:ends[i]] != group[i])
        if not len(others):
            continue
        only_i = np.bitwise_count(folded[i - at] & ~folded[others - at]).sum(axis=1, dtype=np.int64)
        only_j = np.bitwise_count(folded[others - at] & ~folded[i - at]).sum(axis=1, dtype=np.int64)
        least = -(-percent * (sizes[i] + sizes[others]) // (100 + percent))
        for j in others[np.minimum(sizes[i] - only_i, sizes[others] - only_j) >= least]:
            if group[i] != group[j]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def forest(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between positions in ``sets`` (ascending by size) that join exactly the sets that similar pairs connect.

    Sets with equal numbers in ``known`` are joined already and aren't compared.
    """
    sizes = np.array([len(found) for found in sets])
    bits = 1 << min(max(int(4 * sizes[-1]).bit_length(), 10), max(10, (1 << 29) // len(sets)).bit_length() - 1)
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for row, found in enumerate(sets):
        place = found % np.uint64(bits)
        np.bitwise_or.at(maps[row], (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    group, links = np.arange(len(sets)) if known is None else np.array(known), []
    for i, found in enumerate(sets[:-1]):
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        others = i + 1 + np.flatnonzero(group[i + 1:last] != group[i])
        # With only_i bits in i alone, at most size - only_i n-grams can be shared.
        only_i = np.bitwise_count(maps[i] & ~maps[others]).sum(axis=1, dtype=np.int64)
        least = -(-percent * (sizes[i] + sizes[others]) // (100 + percent))
        for j in others[sizes[i] - only_i >= least]:
            if group[i] != group[j]:
                at = np.searchsorted(sets[j], found)
                shared = int((sets[j][np.minimum(at, sizes[j] - 1)] == found).sum())
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    links.append((i, int(j)))
                    group[group == group[j]] = group[i]
    return links


def size_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Deal the sets of each ``family`` to tiles by ``size``: ``members`` with ``tile``, from 0 in ascending order.

    A tile's sets have about ``tile_shingles`` n-grams together. A set that
    reaches over the border of its tile is also in the one where it ends, so
    tiles next to each other have a set in common.
    """
    placed = running_total(members.withColumn("spot", F.struct("size", "node")), ["family"], "spot", "size", "start")
    tile = lambda at: F.floor(at / tile_shingles).cast("int")
    ends = F.array_distinct(F.array(tile(F.col("start")), tile(F.col("start") + F.col("size"))))
    return placed.withColumn("tile", F.explode(ends)).select(*members.columns, "tile")


def tiles_for_the_rest(tiled: DataFrame, found: DataFrame, percent: int, tile_shingles: int) -> DataFrame:
    """What is still to compare in families of several tiles: (family, tile, other, node, digest, root).

    ``tiled`` is what ``size_tiles`` gives and ``found`` the ``root`` of each
    ``node`` joined within tiles. The sets outside their family's largest
    component are dealt to tiles of their own (``other``), each of which meets
    the family's tiles of fitting sizes.
    """
    rooted = tiled.join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = materialize(rooted, "rooted")
    weights = rooted.groupBy("family", "root").agg(F.sum("size").alias("weight"))
    largest = weights.groupBy("family").agg(F.max(F.struct("weight", "root"))["root"].alias("largest"))
    rest = rooted.join(largest, "family").where("root != largest").drop("largest", "tile").distinct()
    rest = materialize(size_tiles(rest, tile_shingles).withColumnRenamed("tile", "other"), "rest")
    span = [F.min("size").alias("low"), F.max("size").alias("high")]
    these, others = tiled.groupBy("family", "tile").agg(*span), rest.groupBy("family", "other").agg(*span)
    fitting = (percent * F.col("a.low") <= 100 * F.col("b.high")) & (percent * F.col("b.low") <= 100 * F.col("a.high"))
    meeting = these.alias("a").join(others.alias("b"), (F.col("a.family") == F.col("b.family")) & fitting).select("a.family", "tile", "other")
    columns = ["family", "tile", "other", "node", "digest", "root"]
    return rooted.join(meeting, ["family", "tile"]).select(*columns).union(rest.join(meeting, ["family", "other"]).select(*columns))


def group_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, tile_shingles: int = 8_000_000,
                          most_compared: int = 4096) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the least ``doc_id`` that similar pairs lead to, a row per document.

    Documents are linked if 100 * shared n-grams >= ``percent`` * n-grams of
    both. A null or blank text has no n-grams and is linked with nothing.
    Repeated rows stay. A null id is never the least; where a component has no
    other, ``component_id`` is null.
    """
    import pyarrow as pa

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")

    def describe(batches):
        """Each text's set; its bitmap and keys where a task meets the set first."""
        seen = set()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingles(text.as_py(), n)
                node = set_id(found)
                new = node is not None and node not in seen and not seen.add(node)
                rows.append((len(found), node, bitmap(found) if new else None, least_keys(found, percent).view(np.int64) if new else None))
            columns = zip(*rows) if rows else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), *map(pa.array, columns, kinds)],
                                             ["doc_id", "digest", "n_shingles", "node", "bitmap", "keys"])

    def keep_shared(batches):
        for columns in shared_keys(batches, most_compared):
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["key", "node"])

    def link_alike(batches):
        """Of rows sorted by key, links that join the nodes of a key whose bitmaps let them be similar."""
        for rows in groups_of(batches, most_compared):
            nodes, sizes, maps = zip(*sorted(rows, key=lambda row: row[1]))
            if len(nodes) >= most_compared:
                links = [(i, i + 1) for i in range(len(nodes) - 1)]
            else:
                links = likely_forest(np.array(sizes), maps, percent)
            if links:
                ends = np.array(nodes)[np.array(links)]
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    def drop_copies(batches):
        seen = set()
        for batch in batches:
            places = list(zip(*(batch.column(name).to_pylist() for name in ("node", "tile", "other"))))
            new = [place not in seen and not seen.add(place) for place in places]
            yield batch.filter(pa.array(new, pa.bool_()))

    def compare(tile: pa.Table) -> pa.Table:
        sets, roots = {}, {}
        for node, root, text in zip(tile.column("node").to_pylist(), tile.column("root").to_pylist(), tile.column("text")):
            if node not in sets:
                sets[node], roots[node] = shingles(text.as_py(), n), root
        nodes = sorted(sets, key=lambda node: len(sets[node]))
        known = np.unique([roots[node] for node in nodes], return_inverse=True)[1]
        links = forest([sets[node] for node in nodes], percent, known)
        return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.int64()), "b": pa.array([nodes[j] for _, j in links], pa.int64())})

    described = materialize(texts.mapInArrow(
        describe, f"doc_id {kind}, digest long, n_shingles long, node long, bitmap binary, keys array<long>"), "sets")
    keys = described.select(F.explode("keys").alias("key"), "node").repartition("key").sortWithinPartitions("key", "node")
    shared = keys.mapInArrow(keep_shared, "key long, node long").distinct()
    sizes = described.where("node is not null").groupBy("node").agg(
        F.min("n_shingles").alias("size"), F.min("digest").alias("digest"), F.first("bitmap", ignorenulls=True).alias("bitmap"))
    meeting = shared.join(sizes.select("node", "size", "bitmap").hint("shuffle_hash"), "node")
    meeting = meeting.select("key", "node", "size", "bitmap").repartition("key").sortWithinPartitions("key")
    members = connected_components(meeting.mapInArrow(link_alike, "a long, b long"))
    members = members.union(members.select("root", "root").distinct()).toDF("node", "family")
    members = materialize(members.join(sizes.drop("bitmap"), "node"), "families")
    weights = members.groupBy("family").agg(F.sum("size").alias("weight"))
    weighed = members.join(weights, "family")
    small = weighed.where(F.col("weight") < tile_shingles).drop("weight").withColumn("tile", F.lit(0))
    tiled = materialize(size_tiles(weighed.where(F.col("weight") >= tile_shingles).drop("weight"), tile_shingles), "tiles")

    def links_within(tiles: DataFrame) -> DataFrame:
        placed = texts.select("digest", "text").join(tiles.hint("shuffle_hash"), "digest").select("node", "root", "family", "tile", "other", "text")
        return placed.mapInArrow(drop_copies, placed.schema).groupBy("family", "tile", "other").applyInArrow(compare, "a long, b long")

    every = small.unionByName(tiled).withColumns({"other": F.lit(-1), "root": F.col("node")})
    found = connected_components(links_within(every))
    rest = tiles_for_the_rest(tiled, found, percent, tile_shingles) if not tiled.isEmpty() else None
    if rest is not None and not rest.isEmpty():
        found = connected_components(found.union(links_within(rest)))
    grouped = described.drop("bitmap", "digest", "keys").join(found, "node", "left").withColumn("component", F.coalesce("root", "node")).drop("root", "node")
    least = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, grouped: DataFrame) -> DataFrame:
    """``docs`` without those that have a lower ``doc_id`` in their group. Rows with one id stay or go together; null ids stay."""
    others = grouped.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
