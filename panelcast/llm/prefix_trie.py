"""The trie of conversation beginnings: which turns do conversations share from their start on?

Conversations are dealt into shards by ranges of their ids. A shard indexes its turns: for each position and
turn a bitset tells which conversations have that turn there. Walking down from the root, the bitset of a node
intersected with those of the next position gives its children, their sizes and the conversations that end.

Nodes of different shards meet by a hash of their path. Sums over a subtree need the whole trie's nodes, so each
node's share is credited to one shard, added up along that shard's own nodes, and the shards' sums are added.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.llm.lineage import store

# ``at`` numbers a shard's nodes from the root down, each subtree in one go of ``size`` nodes.
NODE = "path binary, shard long, at int, parent int, size int, depth long, first long, members long, bytes long"
LOCAL = f"{NODE}, inner boolean, ends string"
KNOWN = f"{NODE}, inner boolean, owned boolean, conv_id long, n_convs long, ends_sha256 string"
PART = (
    "path binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)


def in_order(conversations: DataFrame) -> DataFrame:
    """Turns numbered from 0 in ``place``, by ``turn`` with NULL first; missing roles and texts are empty.

    Turns with the same number go by role and text. Rows without conv_id are left out.
    """
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")) - 1
    return turns.select("conv_id", place.alias("place"), "role", "text")


class Shard:
    """Vertical index of some conversations: bitsets of conversation numbers by position and turn."""

    def __init__(self):
        self.ids: list[int] = []
        self.turns: list[list[bytes]] = []
        self.postings: list[dict[bytes, int]] = []
        self.sizes: dict[bytes, int] = {}

    def add(self, conv_id: int, place: int | None, turn: bytes, size: int) -> None:
        if not self.ids or self.ids[-1] != conv_id:
            self.ids.append(conv_id)
            self.turns.append([])
        if place is None:
            return
        if len(self.postings) == len(self.turns[-1]):
            self.postings.append(defaultdict(int))
        self.postings[len(self.turns[-1])][turn] |= 1 << len(self.ids) - 1
        self.turns[-1].append(turn)
        self.sizes[turn] = size

    def nodes(self) -> pd.DataFrame:
        """All nodes from the root down."""
        ended = defaultdict(int)
        for number, turns in enumerate(self.turns):
            ended[len(turns)] |= 1 << number
        rows, open_ = [], [(b"", -1, 0, (1 << len(self.ids)) - 1, 0)]
        while open_:
            path, parent, depth, members, size = open_.pop()
            ends = members & ended[depth]
            at, left = len(rows), members ^ ends
            rows.append([path, parent, 1, depth, self.ids[_lowest(members)], members.bit_count(), size, bool(left), self._text(ends)])
            while left:
                turn = self.turns[_lowest(left)][depth]
                child = members & self.postings[depth][turn]
                left &= ~child
                open_.append((hashlib.blake2b(path + turn, digest_size=16).digest(), at, depth + 1, child, self.sizes[turn]))
        for row in reversed(rows):
            if row[1] >= 0:
                rows[row[1]][2] += row[2]
        found = pd.DataFrame(rows, columns=["path", "parent", "size", "depth", "first", "members", "bytes", "inner", "ends"])
        return found.assign(shard=self.ids[0], at=np.arange(len(rows)))[[c.split()[0] for c in LOCAL.split(", ")]]

    def _text(self, ends: int) -> str | None:
        ids = []
        while ends:
            ids.append(str(self.ids[_lowest(ends)]))
            ends &= ends - 1
        return ",".join(ids) or None


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def build_shards(conversations: int, turns: int):
    """Nodes of shards that end with the conversation in which either limit is reached."""

    def build(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, seen = Shard(), 0
        for batch in batches:
            for conv_id, place, turn, size in zip(batch["conv_id"], batch["place"], batch["turn"], batch["bytes"]):
                if shard.ids and conv_id != shard.ids[-1] and (len(shard.ids) >= conversations or seen >= turns):
                    yield shard.nodes()
                    shard, seen = Shard(), 0
                shard.add(conv_id, None if pd.isna(place) else place, turn, size)
                seen += 1
        if shard.ids:
            yield shard.nodes()

    return build


def meet_nodes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the whole trie knows of each node, added to every shard's row of it.

    Rows come sorted by path and first conversation, so the checksum of a long list of ends grows piece by piece.
    The shard with the smallest conversation owns the node.
    """

    def known() -> dict:
        text = digest.hexdigest()
        n_convs, inner = sum(r.members for r in rows), any(r.inner for r in rows)
        return [(*r[:9], inner, i == 0, rows[0].first, n_convs, text if i == 0 else None) for i, r in enumerate(rows)]

    columns = [c.split()[0] for c in KNOWN.split(", ")]
    rows, digest, any_end = [], hashlib.sha256(), False
    for batch in batches:
        found = []
        for row in batch.itertuples(index=False, name="Node"):
            if rows and row.path != rows[0].path:
                found += known()
                rows, digest, any_end = [], hashlib.sha256(), False
            if row.ends is not None:
                digest.update(f"{',' if any_end else ''}{row.ends}".encode())
                any_end = True
            rows.append(row._replace(ends=None))
        yield pd.DataFrame(found, columns=columns)
    if rows:
        yield pd.DataFrame(known(), columns=columns)


def add_up(nodes: pd.DataFrame) -> pd.DataFrame:
    """A shard's part in the sums of its nodes, and all that is known of the nodes it owns."""
    nodes = nodes.sort_values("at", ignore_index=True)
    owned, at, end = nodes["owned"].to_numpy(), nodes["at"].to_numpy(), (nodes["at"] + nodes["size"]).to_numpy()

    def below(own: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(np.where(owned, own, 0))))
        return sums[end] - sums[at]

    parent = nodes["parent"].to_numpy()
    child = owned & (parent >= 0)
    return pd.DataFrame(
        {
            "path": nodes["path"],
            "conv_id": nodes["conv_id"],
            "depth": nodes["depth"],
            "parent_conv_id": nodes["conv_id"].astype("Int64").iloc[parent].where(parent >= 0).to_numpy(),
            "n_convs": nodes["n_convs"],
            "n_children": np.bincount(parent[child], minlength=len(nodes)),
            "n_leaves": below(~nodes["inner"].to_numpy()),
            "saved_tokens": below(((nodes["n_convs"] - 1) * nodes["bytes"]).to_numpy()),
            "ends_sha256": nodes["ends_sha256"],
        }
    )


def prefix_trie(turns: DataFrame, conversations: int = 4096, shard_turns: int = 100_000) -> DataFrame:
    """Nodes of the trie of all conversations' beginnings, one row for each distinct sequence of first turns.

    ``turns`` has conv_id, place (0, 1, ... within a conversation; NULL in the only row of one without turns), role and
    text; ``in_order`` makes it from numbered turns. Further columns are ignored. Two turns are equal if role and text are.

    Returns conv_id (the smallest that begins so), depth (number of turns), parent_conv_id (the parent's conv_id; NULL
    for the root), n_convs, n_children, n_leaves (nodes without children in the subtree), saved_tokens (for the subtree's
    nodes, bytes of the last text times the conversations beyond the first: what a cache of common beginnings saves) and
    ends_sha256 (of the comma-joined ids of the conversations that end here). An empty table gives no rows.

    A shard closes at ``conversations`` conversations or ``shard_turns`` turns, whichever comes first.
    """
    spelled = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    turn = F.unhex(F.substring(F.sha2(spelled, 256), 1, 32))
    indexed = store(turns.select("conv_id", "place", turn.alias("turn"), F.octet_length("text").cast("long").alias("bytes")), "turns")
    parts = max(1, indexed.count() // shard_turns, int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    local = (
        indexed.repartitionByRange(parts, "conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInPandas(build_shards(conversations, shard_turns), LOCAL)
    )
    known = local.repartition("path").sortWithinPartitions("path", "first").mapInPandas(meet_nodes, KNOWN)
    sums = known.groupBy("shard").applyInPandas(add_up, PART)
    first = [F.first(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")]
    added = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    return sums.groupBy("path").agg(*first, *added, F.max("ends_sha256").alias("ends_sha256")).drop("path")
