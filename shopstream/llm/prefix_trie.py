"""The tree of conversation beginnings: which turns conversations share from the start.

A node stands for a distinct sequence of first turns.  Sequences are told apart by a chain of
hashes, one for each prefix, so no text is moved or compared.

1. Every task gathers its conversations in a z-fast trie: a trie whose nodes cover all turns up
   to the next branch, found through a hash table.  A node's handle there is its prefix at the
   depth, among those it covers, that is divisible by the highest power of two.  A search for
   the node at which a conversation leaves the trie therefore takes as many steps as the number
   of turns has binary digits.  When the trie is full, its edges are expanded to single turns
   and it starts anew.
2. Equal nodes of all tries are added up.  A beginning that most conversations share thus
   reaches the shuffle as one row per trie.
3. A node belongs to its smallest conversation.  Each conversation's own nodes are the end of its
   path, so it can tell every node above how many children, leaves and bytes it adds, once each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import stored

WIDTH = 16
TURNS_HELD = 200_000
IDS_IN_CHUNK = 50_000
# Parents with over this share of all nodes as children, at most as many as its inverse, are broadcast.
HOT_SHARE = 0.0001
NODES = pa.schema([("prefix", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()),
                   ("conv", pa.int64()), ("n_convs", pa.int64()), ("bytes_on", pa.int64()), ("goes_on", pa.bool_())])
NODES_DDL = ("prefix binary, parent binary, depth long, size long, conv long, n_convs long, bytes_on long, "
             "goes_on boolean")
PATHS = pa.schema([("conv", pa.int64()), ("path", pa.binary()), ("sizes", pa.list_(pa.int64()))])
BELOW = pa.schema([("prefix", pa.binary()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                   ("tree_bytes", pa.int64())])
CHUNKS = pa.schema([("prefix", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
HASHES = pa.schema([("prefix", pa.binary()), ("ends_sha256", pa.string())])


def prefix(path: bytes, depth: int) -> bytes:
    """The hash of the first ``depth`` turns of a path; empty for none."""
    return path[WIDTH * (depth - 1):WIDTH * depth] if depth else b""


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """The turns ``start`` to ``end`` of ``path``, between two branches of the trie."""

    __slots__ = ("path", "sizes", "start", "end", "parent", "children", "conv", "n_convs", "total")

    def __init__(self, path: bytes, sizes: np.ndarray, start: int, end: int, parent: Node | None):
        self.path, self.sizes, self.start, self.end, self.parent = path, sizes, start, end, parent
        self.children: dict[bytes, Node] = {}
        self.conv: int | None = None
        self.n_convs = self.total = 0

    @property
    def handle(self) -> bytes:
        return prefix(self.path, fattest(self.start - 1, self.end))

    def add(self, conv: int, n_convs: int, total: int) -> None:
        """Count conversations that end here or below."""
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.n_convs += n_convs
        self.total += total


class ZFastTrie:
    """Conversations by their beginnings; see the module's description."""

    def __init__(self):
        self.root = Node(b"", np.empty(0, np.int64), 0, 0, None)
        self.by_handle: dict[bytes, Node] = {}
        self.turns = 0

    def exit_node(self, path: bytes, length: int) -> Node:
        """The node within or behind which a path leaves the trie."""
        node, low, high = self.root, 0, length
        while low < high:
            depth = fattest(low, high)
            found = self.by_handle.get(prefix(path, depth))
            if found is None:
                high = depth - 1
            elif found.end <= length and prefix(found.path, found.end) == prefix(path, found.end):
                node, low = found, found.end
            else:
                return found
        return node.children.get(prefix(path, node.end + 1), node) if node.end < length else node

    def _link(self, node: Node) -> None:
        node.parent.children[prefix(node.path, node.start)] = node
        self.by_handle[node.handle] = node

    def insert(self, conv: int, path: bytes, sizes: np.ndarray) -> None:
        """Add a conversation with the hashes of its prefixes and the bytes of its turns."""
        length = len(path) // WIDTH
        node = self.exit_node(path, length)
        common, beyond = max(node.start - 1, 0), min(node.end, length) + 1
        while beyond - common > 1:
            middle = (common + beyond) // 2
            if prefix(node.path, middle) == prefix(path, middle):
                common = middle
            else:
                beyond = middle
        if common < node.end:
            upper = Node(node.path, node.sizes, node.start, common, node.parent)
            del self.by_handle[node.handle]
            node.start, node.parent = common + 1, upper
            self._link(upper)
            self._link(node)
            node = upper
        if common < length:
            node = Node(path, sizes, common + 1, length, node)
            self._link(node)
            self.turns += length - common
        node.add(conv, 1, int(sizes.sum()))

    def expand(self) -> pa.RecordBatch:
        """One row for each prefix, with the conversations that begin with it."""
        columns: list[list] = [[] for _ in NODES]
        for node in sorted([*self.by_handle.values(), self.root], key=lambda n: -n.end):
            if not node.n_convs:
                continue
            if node.parent:
                node.parent.add(node.conv, node.n_convs, node.total)
            before = np.concatenate([[0], np.cumsum(node.sizes)])
            for depth in range(node.start, node.end + 1):
                above = int(before[depth - 1]) if depth else 0
                row = (prefix(node.path, depth), prefix(node.path, depth - 1) if depth else None, depth,
                       int(node.sizes[depth - 1]) if depth else 0, node.conv, node.n_convs,
                       node.total - node.n_convs * above, depth < node.end or bool(node.children))
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODES, strict=True)],
                                          schema=NODES)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            yield from zip(*map(pa.Array.to_pylist, whole.slice(start, 1000).columns), strict=True)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, weight: int) -> Iterator[pa.RecordBatch]:
    """Gather rows into record batches; ``weight`` is the number of the column that holds most."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[weight])
        if size > 1 << 23:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all prefixes of each conversation, whose turns come in order."""
    def paths() -> Iterator[tuple]:
        last, path, sizes = None, [], []
        for conv, symbol, size in _rows(batches):
            if conv != last:
                if last is not None:
                    yield last, b"".join(path), sizes
                last, path, sizes = conv, [], []
            if symbol is not None:
                before = path[-1] if path else b""
                path.append(hashlib.blake2b(before + symbol, digest_size=WIDTH).digest())
                sizes.append(size)
        if last is not None:
            yield last, b"".join(path), sizes

    return _in_batches(paths(), PATHS, 1)


def _partial_nodes(batches: Iterator[pa.RecordBatch], turns_held: int) -> Iterator[pa.RecordBatch]:
    trie = ZFastTrie()
    for conv, path, sizes in _rows(batches):
        trie.insert(conv, path, np.array(sizes, np.int64))
        if trie.turns >= turns_held:
            yield trie.expand()
            trie = ZFastTrie()
    yield trie.expand()


def _below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each conversation's own nodes, from depth ``top`` on, add to every node on its path."""
    def rows() -> Iterator[tuple]:
        for path, sizes, top, goes_on in _rows(batches):
            left = sum(sizes[max(top, 1) - 1:])
            for depth, size in enumerate([0, *sizes]):
                yield prefix(path, depth), int(top - 1 <= depth < len(sizes)), int(not goes_on), left
                left -= size if depth >= top else 0

    return _in_batches(rows(), BELOW, 0)


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each prefix, joined by commas, in pieces of limited length."""
    def chunks() -> Iterator[tuple]:
        last, ids = None, []
        for end, conv in _rows(batches):
            if ids and (end != last or len(ids) >= size):
                yield last, ids[0], ",".join(map(str, ids))
                ids = []
            last = end
            ids.append(conv)
        if ids:
            yield last, ids[0], ",".join(map(str, ids))

    return _in_batches(chunks(), CHUNKS, 2)


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash over all pieces of each prefix, which come in order."""
    def hashes() -> Iterator[tuple]:
        last, digest = None, None
        for end, _, ids in _rows(batches):
            if digest and end == last:
                digest.update(b",")
            else:
                if digest:
                    yield last, digest.hexdigest()
                last, digest = end, hashlib.sha256()
            digest.update(ids.encode())
        if digest:
            yield last, digest.hexdigest()

    return _in_batches(hashes(), HASHES, 1)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add each node's parent's conversation; children of one parent are not gathered in a task."""
    names = nodes.where("n_children > 0").select(F.col("prefix").alias("parent"), F.col("conv").alias("parent_conv"),
                                                 "n_children")
    limit = nodes.count() * HOT_SHARE
    hot = F.broadcast(names.where(F.col("n_children") > limit).drop("n_children"))
    others = names.where(F.col("n_children") <= limit).drop("n_children")
    return nodes.join(hot, "parent").unionByName(nodes.join(hot, "parent", "left_anti").join(others, "parent", "left"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                 order_col: str = "turn", role_col: str = "role", text_col: str = "text",
                 turns_held: int = TURNS_HELD, ids_in_chunk: int = IDS_IN_CHUNK) -> DataFrame:
    """One row for every distinct sequence of first turns, from the root (no turns) on.

    ``turns`` has a row per turn.  ``conversations`` may name further ones, by ``conv_col``,
    that have no turns.  Returns, besides ``prefix`` (a hash of the sequence):

    - ``conv_id``, the smallest conversation that begins so, ``depth``, and ``parent_conv_id``,
      the parent's ``conv_id`` (null for the root);
    - ``n_convs``, the conversations that begin so; ``n_children`` and ``n_leaves``, the nodes
      that follow directly and the last ones below (a childless node is its own);
    - ``saved_bytes``: text bytes in this node and below that are repeated, and that a shared
      prefix would save;
    - ``ends_sha256``: hash of the ids, ascending and joined by commas, that end here.

    Turns go by ``order_col``, nulls first; those with equal order go by a hash of their
    content.  Null roles and texts are empty.  Turns without a conversation id are in no
    conversation.  A text may be of any length; a conversation's hashes, 16 bytes a turn, are
    held in one row.  Other columns are ignored.  Without conversations there are no nodes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    content = F.concat_ws(":", F.length(role), role, text)
    symbol = F.substring(F.unhex(F.sha2(content.cast("binary"), 256)), 1, WIDTH)
    steps = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(order_col).alias("place"),
                         symbol.alias("symbol"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")),
                                  allowMissingColumns=True)
    paths = stored(steps.where("conv IS NOT NULL").repartition("conv").sortWithinPartitions("conv", "place", "symbol")
                   .select("conv", "symbol", "size").mapInArrow(_paths, "conv long, path binary, sizes array<long>"))
    nodes = stored(paths.mapInArrow(lambda b: _partial_nodes(b, turns_held), NODES_DDL)
                   .groupBy("prefix", "parent", "depth", "size")
                   .agg(F.min("conv").alias("conv"), F.sum("n_convs").alias("n_convs"),
                        F.sum("bytes_on").alias("bytes_on"), F.max("goes_on").alias("goes_on")))
    owners = nodes.groupBy("conv").agg(F.min("depth").alias("top"), F.max_by("goes_on", "depth").alias("goes_on"))
    below = paths.join(owners, "conv").select("path", "sizes", "top", "goes_on") \
        .mapInArrow(_below, "prefix binary, n_children long, n_leaves long, tree_bytes long") \
        .groupBy("prefix").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "tree_bytes")])
    # An end that very many conversations share is first written down in pieces by many tasks.
    ends = paths.select(F.expr(f"right(hex(path), {2 * WIDTH})").alias("end"), "conv") \
        .select(F.unhex("end").alias("prefix"), "conv").repartitionByRange("prefix", "conv") \
        .sortWithinPartitions("prefix", "conv") \
        .mapInArrow(lambda b: _chunks(b, ids_in_chunk), "prefix binary, first long, ids string") \
        .repartition("prefix").sortWithinPartitions("prefix", "first") \
        .mapInArrow(_hashes, "prefix binary, ends_sha256 string")
    return _with_parents(stored(nodes.join(below, "prefix").join(ends, "prefix", "left"))).select(
        "prefix", F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", (F.col("bytes_on") - F.col("tree_bytes")).alias("saved_bytes"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
