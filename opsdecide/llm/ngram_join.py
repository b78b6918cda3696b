"""Similarity self-join of documents on word shingles, over trees of count vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsdecide.llm.components import connected_components
from opsdecide.llm.hashing import mix, shingle_hashes, text_slices
from opsdecide.session import materialize

GROUPS = 64       # coordinates of a point in the tree
SINGLE_BELOW = 64   # smaller sets index every shingle as a group of its own
FAN = 8           # children of a tree node
TILE = 2000       # documents in one tree, and of one cell that are compared in one task
BOX_SHINGLES = 4_000_000   # shingles of a tile whose pairs are compared in one task, 32 MB
TREE_WORDS = 512           # longest bitmap that travels to the trees, 4 KB; longer ones are folded
CELL_TILES = 16            # tiles of related cells in one tree
BROADCAST_PAIRS = 200_000  # at most two rows of about 100 bytes a pair


def _most_different(size: int, partner: int, percent: int) -> int:
    """Shingles that two linked sets of these sizes can differ in: (1 - t) / (1 + t) of both sizes."""
    return (100 - percent) * (size + partner) // (100 + percent)


def _cells(shingles: np.ndarray, band: int, most: int, percent: int) -> np.ndarray:
    """Keys of the first ``most + 1`` groups of a set that hold shingles, in the grouping of ``band``.

    Linked sets differ in at most ``most`` groups.  Up to the first non-empty group in which they agree
    there are only groups in which they differ, so both sets key that group, with the same content.
    """
    if band < SINGLE_BELOW or percent < 75:
        return np.sort(mix(shingles, 3))[:most + 1]
    top = _most_different(2 * band, 200 * band // percent, percent)
    # few enough groups for large ones, and enough that more than ``top`` hold shingles
    group = mix(shingles, band) % np.uint64(1.08 * top + 2.3 * top**0.5 + 1)
    order = np.argsort(group, kind="stable")
    group = group[order]
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    content = np.add.reduceat(mix(shingles, 5)[order], first)
    return mix(content[:most + 1] + mix(group[first[:most + 1]], band))


def _index_entry(shingles: np.ndarray, percent: int):
    size = len(shingles)
    partner = 100 * size // percent
    band = 1 << (size.bit_length() - 1)
    keys = [_cells(shingles, band, _most_different(size, min(partner, 2 * band - 1), percent), percent)]
    if partner >= 2 * band and not (2 * band < SINGLE_BELOW or percent < 75):
        keys.append(_cells(shingles, 2 * band, _most_different(size, partner, percent), percent))
    elif partner >= 2 * band:
        keys = [_cells(shingles, band, _most_different(size, partner, percent), percent)]
    # Eight bits a shingle or more: few shingles of unlike sets fall on the same ones.
    width = max(64, 1 << (8 * size - 1).bit_length())
    places = (mix(shingles, 7) % np.uint64(width)).astype(np.int64)
    bits = np.packbits(np.bincount(places, minlength=width) > 0, bitorder="little").view(np.int64)
    return np.unique(np.concatenate(keys)).view(np.int64), np.bincount(places % GROUPS, minlength=GROUPS), bits


def _node(shingles: np.ndarray) -> int:
    """One 64-bit name for a set of shingles."""
    return int(mix(np.array([mix(shingles, 11).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _sets(texts, size):
    for _, words in text_slices(texts, lower=True):
        for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
            yield np.unique(shingle_hashes(words.hash[begin:end], size))


def _lists(arrays, dtype):
    values = np.concatenate(arrays) if arrays else np.empty(0, dtype)
    return pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, arrays)], dtype=np.int64), pa.array(values))


def index_documents(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: number of shingles, name of its set, its point in the tree, its bitmap, and cell keys."""

    def indexed(batches):
        for batch in batches:
            sizes, nodes, entries = [], [], []
            for shingles in _sets(batch.column("text"), size):
                sizes.append(len(shingles))
                nodes.append(_node(shingles) if len(shingles) else None)
                entries.append(_index_entry(shingles, percent) if len(shingles) else [np.empty(0, np.int64)] * 3)
            keys, points, bits = zip(*entries) if entries else ([], [], [])
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                                   pa.array(nodes, pa.int64()), _lists(points, np.int64).cast(pa.list_(pa.int32())),
                                   _lists(bits, np.int64).cast(pa.list_(pa.int64())),
                                   _lists(keys, np.int64).cast(pa.list_(pa.int64()))],
                                  ["doc_id", "text_key", "n_shingles", "node", "point", "bits", "cells"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(indexed, f"doc_id {kind}, text_key long, n_shingles long, node long, point array<int>,"
                                    " bits array<long>, cells array<long>")


class Bitmaps:
    """Bitmaps of sets of shingles, of a power of two of 64-bit words each.

    A bit that only one of two sets has comes from a shingle that only this set has.  So the bits that differ are a
    lower bound of the shingles that do, and linked sets never have too many.
    """

    def __init__(self, lists: pa.Array):
        self.starts, self.values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        self.lengths = np.diff(self.starts)

    def _folded(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Bitmaps of these rows, halves of longer ones laid over each other."""
        out = np.empty((len(rows), length), np.uint64)
        for own in np.unique(self.lengths[rows]):
            at = np.flatnonzero(self.lengths[rows] == own)
            words = self.values[self.starts[rows[at], None] + np.arange(own)]
            out[at] = np.bitwise_or.reduce(words.reshape(len(at), -1, length), axis=1)
        return out

    def apart(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Least number of shingles in which the sets of rows ``i`` and ``j`` differ."""
        out, lengths = np.empty(len(i), np.int64), np.minimum(self.lengths[i], self.lengths[j])
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for at in np.array_split(same, 1 + len(same) * length // (1 << 20)):
                differ = self._folded(i[at], length) ^ self._folded(j[at], length)
                out[at] = np.bitwise_count(differ).sum(axis=1)
        return out


def tree_join(counts: np.ndarray, cells: np.ndarray, labels: np.ndarray, percent: int):
    """Pairs of points of one cell, under different labels, that may be linked, from a packed R-tree.

    Points are packed ``FAN`` to a node in order of cell, label and size; a node holds the largest count of each
    coordinate and the smallest size below it, and its ranges of cells and labels.  The summed minima of two
    nodes' counts bound every overlap between them, so a pair of nodes that falls short is dropped with all below it.
    """
    sizes = counts.sum(axis=1)
    order = np.lexsort((sizes, labels, cells))
    cells, labels = cells[order], labels[order]
    levels = [(counts[order], sizes[order], cells, cells, labels, labels)]
    while len(levels[-1][0]) > FAN:
        at = np.arange(0, len(levels[-1][0]), FAN)
        folds = (np.maximum, np.minimum, np.minimum, np.maximum, np.minimum, np.maximum)
        levels.append(tuple(fold.reduceat(values, at) for fold, values in zip(folds, levels[-1])))
    i, j = np.triu_indices(len(levels[-1][0]))
    waiting = [(len(levels) - 1, i, j)]
    while waiting:
        level, i, j = waiting.pop()
        if len(i) > 50_000:
            waiting += [(level, i[50_000:], j[50_000:])]
            i, j = i[:50_000], j[:50_000]
        top, least, first, last, low, high = levels[level]
        open_ = (last[i] >= first[j]) & ((low[i] != high[j]) | (high[i] != low[j]))
        i, j = i[open_], j[open_]
        overlap = np.minimum(top[i], top[j]).sum(axis=1)
        open_ = (100 + percent) * overlap >= percent * (least[i] + least[j])
        i, j = i[open_], j[open_]
        if level == 0:
            yield order[i], order[j]
        elif len(i):
            child = np.arange(FAN)
            below = len(levels[level - 1][0])
            i, j = np.broadcast_arrays((i[:, None] * FAN + child)[:, :, None], (j[:, None] * FAN + child)[:, None, :])
            fits = (i <= j) & (j < below)
            waiting.append((level - 1, i[fits], j[fits]))


def _open_cells(labelled: DataFrame) -> DataFrame:
    """``cell, size, lead`` of the cells that hold several labels.  Of cells with the same nodes, one is enough.

    The lead is the least hash of the nodes, which cells with mostly the same nodes mostly share.
    """
    members = [F.bit_xor(F.xxhash64("node", F.lit(salt))).alias(f"members_{salt}") for salt in (1, 2)]
    mixed = labelled.groupBy("cell").agg(F.count("*").alias("size"), F.min("label").alias("l"), F.max("label").alias("h"),
                                         F.min(F.xxhash64("node")).alias("lead"), *members)
    return (mixed.where("l <> h").groupBy("size", "lead", "members_1", "members_2").agg(F.min("cell").alias("cell"))
            .select("cell", "size", "lead"))


def _candidates(labelled: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs from the trees of the cells that hold several labels.

    Cells with the same lead go into the same tree, or a few, so that a pair that stands in many cells leaves the task
    once.  Small ones are put together into trees of about ``TILE`` nodes; a larger cell is dealt out as pairs of tiles.
    """
    cells = materialize(_open_cells(labelled), "open-cells")
    trees = F.lit(1 + (cells.agg(F.sum("size")).first()[0] or 0) // TILE)
    alone = F.col("size") > TILE
    loads = cells.where(~alone).groupBy("lead").agg(F.sum("size").alias("load"))
    part = F.pmod(F.xxhash64("cell"), F.ceil(F.col("load") / (CELL_TILES * TILE)))
    tree = (F.when(alone, F.struct(F.lit(0).alias("kind"), F.col("cell").alias("key")))
            .when(F.col("load") > TILE, F.struct(F.lit(1).alias("kind"), F.xxhash64("lead", part).alias("key")))
            .otherwise(F.struct(F.lit(2).alias("kind"), F.pmod("lead", trees).alias("key"))))
    cells = cells.join(loads, "lead", "left").select("cell", "size", tree.alias("tree"))
    tiles = F.when(alone, F.ceil(F.col("size") / TILE)).otherwise(1)
    bits = F.when(F.size("bits") > TREE_WORDS, F.transform(F.sequence(F.lit(1), F.lit(TREE_WORDS)), lambda at: F.aggregate(
        F.sequence(at, F.size("bits"), F.lit(TREE_WORDS)), F.lit(0).cast("long"),
        lambda word, k: word.bitwiseOR(F.element_at("bits", k))))).otherwise(F.col("bits"))
    dealt = (labelled.join(cells, "cell").join(nodes.select("node", "n_shingles", "point", bits.alias("bits")), "node")
             .withColumn("tile", F.pmod(F.xxhash64("node"), tiles))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
             .select("tree.kind", "tree.key", F.least("tile", "other").alias("t"), F.greatest("tile", "other").alias("u"),
                     "cell", "node", "label", "n_shingles", "point", "bits"))

    def pairs(table):
        cells, nodes, labels, sizes = (table[c].to_numpy() for c in ("cell", "node", "label", "n_shingles"))
        counts = table["point"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, GROUPS)
        bitmaps, found = Bitmaps(table["bits"].combine_chunks()), [np.empty((0, 2), np.int64)]
        for i, j in tree_join(counts, cells, labels, percent):
            near = (100 + percent) * bitmaps.apart(i, j) <= (100 - percent) * (sizes[i] + sizes[j])
            found.append(np.sort(np.stack([nodes[i[near]], nodes[j[near]]], axis=1), axis=1))
        a, b = np.unique(np.concatenate(found), axis=0).T
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("kind", "key", "t", "u").applyInArrow(pairs, "a long, b long").distinct()


def _within_bound(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose bitmaps differ in no more places than linked sets may.

    Bitmaps are as long as a power of two; of two, the longer is folded in half.
    """
    a = nodes.select(F.col("node").alias("a"), F.col("bits").alias("ba"), F.col("n_shingles").alias("na"))
    b = nodes.select(F.col("node").alias("b"), F.col("bits").alias("bb"), F.col("n_shingles").alias("nb"))

    def folded(bits, other):
        half = F.size(other)
        return F.when(F.size(bits) > half, F.zip_with(F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half),
                                                      lambda x, y: x.bitwiseOR(y))).otherwise(bits)

    differ = F.zip_with(folded(F.col("ba"), F.col("bb")), folded(F.col("bb"), F.col("ba")), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differ, F.lit(0), lambda n, c: n + c)
    return (pairs.join(a, "a").join(b, "b").where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
            .where((100 + percent) * apart <= (100 - percent) * (F.col("na") + F.col("nb"))).select("a", "b"))


def _boxes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``first, node, low, high, partners``: the boxes of pairs that need each node's set, and its partners there.

    Every node goes where its smallest partner's smallest partner is.  Such a place is cut into tiles of about
    ``BOX_SHINGLES``.  A box holds the pairs between two tiles, so that a set travels once for all its pairs there.
    """
    both = pairs.union(pairs.select("b", "a"))
    near = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("next")), "partners")
    near = near.join(near.select(F.col("node").alias("next"), F.col("next").alias("home")), "next").select("node", "home")
    near = nodes.select("node", "first", "n_shingles").join(near, "node")
    tiles = near.groupBy("home").agg(F.ceil(F.sum("n_shingles") / BOX_SHINGLES).alias("tiles"))
    near = materialize(near.join(tiles, "home").select(
        "node", "first", F.struct("home", F.pmod(F.xxhash64("node"), "tiles").alias("tile")).alias("place")), "places")
    a = near.select(F.col("node").alias("a"), F.col("place").alias("pa"))
    b = near.select(F.col("node").alias("b"), F.col("place").alias("pb"))
    ends = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("partner")),
                   F.struct(F.col("b").alias("node"), F.lit(None).cast("long").alias("partner")))
    return (pairs.join(a, "a").join(b, "b")
            .select(F.least("pa", "pb").alias("low"), F.greatest("pa", "pb").alias("high"), F.explode(ends).alias("end"))
            .groupBy("end.node", "low", "high").agg(F.collect_list("end.partner").alias("partners"))
            .join(near.select("node", "first"), "node"))


def _linked(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose sets overlap enough, counted exactly.  Only texts that stand in a pair are read again."""
    pairs = materialize(pairs, "pairs")
    wanted = materialize(_boxes(pairs, nodes).select(
        F.col("first.doc_id").alias("wanted_id"), F.col("first.text_key").alias("wanted_key"),
        F.xxhash64("low", "high").alias("box"), "node", "partners"), "wanted")
    wanted = F.broadcast(wanted) if pairs.count() <= BROADCAST_PAIRS else wanted   # else all texts are shuffled
    texts = rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id"))
                      & (F.col("text_key") == F.col("wanted_key"))).select("box", "node", "partners", "text")

    def sets(batches):
        for batch in batches:
            shingles = _lists([s.view(np.int64) for s in _sets(batch.column("text"), size)], np.int64)
            yield pa.record_batch([*batch.columns[:3], shingles.cast(pa.list_(pa.int64()))],
                                  ["box", "node", "partners", "shingles"])

    def compare(box):
        nodes = box["node"].to_numpy()
        found = [s.values.to_numpy().view(np.uint64) for s in box["shingles"]]
        at, links = {node: i for i, node in enumerate(nodes.tolist())}, []
        for node, own, partners in zip(nodes.tolist(), found, box["partners"]):
            for partner in partners.values.to_pylist():
                other = found[at[partner]]
                few, many = sorted((own, other), key=len)
                both = np.count_nonzero(many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few)
                if (100 + percent) * both >= percent * (len(few) + len(many)):
                    links.append((node, partner))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    # Repeated rows bring a set twice; it is dropped where it arrives.
    boxes = (texts.mapInArrow(sets, "box long, node long, partners array<long>, shingles array<long>")
             .repartition("box").dropDuplicates(["box", "node"]))
    return materialize(boxes.groupBy("box").applyInArrow(compare, "a long, b long"), "links")


def ngram_jaccard_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their word shingles.

    Words are runs without white space, lower-cased for A-Z; a set holds the distinct runs of ``size``
    words, or the whole text if it is shorter.  Two sets link at ``percent`` hundredths or more (over 50).
    Returns ``doc_id, n_shingles, component_id``: the smallest id reachable by links.

    Equal sets are one node.  Hashing shingles into groups turns each set into a point of group counts;
    sets that agree in one group's content fall into the same cell.  First every node of a cell is compared
    with the cell's two end nodes, which joins large groups of copies without listing their pairs.  Cells
    that still hold several components are searched with an R-tree of the points, whose pairs are sifted by bitmaps
    of the sets before they leave the task, and then verified.

    NULL, empty and blank texts have 0 shingles and link with nothing.  Repeated ids get a row each and may
    name different groups.  Other columns are ignored; an empty table gives no rows.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("text_key"),
                       F.col(text_col).alias("text"))
    index = materialize(index_documents(rows, size, percent), "shingle-index")

    # Flipping leading bits by cell makes the end nodes of a large group's cells 16 different ones.
    flip = F.pmod("cell", F.lit(8)) * F.lit(1 << 60)
    keyed = index.select("node", F.explode("cells").alias("cell")).withColumn("flipped", F.col("node").bitwiseXOR(flip))
    shared = (keyed.groupBy("cell").agg(F.min("flipped").alias("low"), F.max("flipped").alias("high"))
              .where("low <> high").select("cell", F.col("low").bitwiseXOR(flip).alias("low"),
                                           F.col("high").bitwiseXOR(flip).alias("high")))
    cells = materialize(keyed.drop("flipped").join(shared, "cell").distinct(), "shingle-cells")
    nodes = materialize(index.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("bits").alias("bits"), F.first("point").alias("point"),
        F.first("n_shingles").alias("n_shingles")), "shingle-nodes")

    ends = cells.select("node", F.explode(F.array("low", "high")).alias("end")).where("node <> end")
    pairs = ends.select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")).distinct()
    links = _linked(_within_bound(pairs, nodes, percent), nodes, rows, size, percent)
    parts = connected_components(links)

    labelled = cells.join(parts, "node", "left").select("cell", "node", F.coalesce("component", "node").alias("label"))
    late = _candidates(labelled, nodes, percent).join(pairs, ["a", "b"], "left_anti")
    late = _linked(late, nodes, rows, size, percent)
    parts = connected_components(links.union(late)) if not late.isEmpty() else parts

    nodes = nodes.join(parts, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    first = nodes.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    named = nodes.join(first, "component").select("node", "component_id")
    return index.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
