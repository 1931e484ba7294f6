"""N-gram Jaccard join: documents whose word shingle sets are nearly equal.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.75. The join runs in narrowing steps:

1. Hash every whole text's shingles and keep, per document, the set's size, a
   128-bit signature and the lowest third of its hashes. Linked documents share
   at least a sixteenth of their shingles within those thirds, so documents that
   share less than that with anybody can have no link.
2. For the few that remain, order each set globally, rarest shingle first. Linked
   sets have a shingle in common within the first quarter; joining on those
   prefix shingles gives families that no link leaves.
3. Store each family's ordered sets in a prefix tree and search it with one set at
   a time. Sets with a common beginning share the overlap counted there, and a
   subtree is skipped when what remains below it cannot reach the similarity.

Sets found leave the tree at once, so a family of thousands of near copies costs
about one comparison a member, and only one link a member is ever written. A
family larger than ``block_sets`` is split into blocks and every pair of blocks is
searched. Equal sets are one entry throughout, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.graphs import connected_components
from basketry.llm.selection import pick, text_hash
from basketry.session import cut_lineage

WORDS = 5
#: Links need a similarity of PERCENT / 100.
PERCENT = 75
#: Documents looked at to find shingles so common that they are counted apart.
SAMPLED_DOCUMENTS = 20_000
BLOCK_SETS = 5_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xBF58476D1CE4E5B9)


def shingle_hashes(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``words`` words.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with
    fewer words is one shingle; no text or no word gives an empty array.
    """
    found = text.lower().split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    span = min(words, len(found))
    last = len(found) - span + 1
    out = np.full(last, np.uint64(span))
    for k in range(span):
        out = (out ^ (out >> np.uint64(31))) * _MIX + hashes[k : k + last]
    out = (out ^ (out >> np.uint64(29))) * _FOLD
    return np.unique(out ^ (out >> np.uint64(32)))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """An Arrow column of bigint arrays."""
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _sets(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    return [shingle_hashes(t.as_py(), words) for t in batch.column("text").cast(pa.binary())]


def _chunks(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, which bounds what a task holds."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _head_reader(words: int, percent: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            sets = _sets(batch, words)
            # A third (for 75 %) of the lowest hashes: a little more than two linked sets can differ in.
            heads = [s[: len(s) * (100 - percent) * 4 // 300 + 1] for s in sets]
            # Least number of common tokens in two heads: (head share - differing share) * similarity.
            least = [max(1, -(-len(s) * (100 - percent) * percent // 30_000)) for s in sets]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "text_hash": batch.column("text_hash"),
                    "least": pa.array(least, pa.int32()),
                    "tokens": _lists(heads),
                }
            )

    return read


def _sketcher(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            sets = _sets(batch, words)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "text_hash": batch.column("text_hash"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "signature": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                }
            )

    return sketch


def _set_reader(words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            sets = _sets(batch, words)
            yield pa.RecordBatch.from_pydict(
                {
                    "signature": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    "tokens": _lists(sets),
                }
            )

    return read


def _with_frequency(sets: DataFrame, sample: DataFrame, *keep: str) -> DataFrame:
    """One row for each of a set's tokens, with ``frequency``: how many sets have it.

    Tokens that more than one in 200 sets of ``sample``, of bounded size, have are not
    gathered for counting, which would send a large share of all rows to one task;
    they get the highest frequency. All rows of a token get the same.
    """
    common = (
        sample.select(F.explode("tokens").alias("token")).groupBy("token").count()
        .where(F.col("count") > SAMPLED_DOCUMENTS // 200).select("token", F.lit(True).alias("common"))
    )
    rows = sets.select(*keep, F.explode("tokens").alias("token")).join(F.broadcast(cut_lineage(common)), "token", "left")
    rows = rows.withColumn("part", F.when(F.col("common"), F.xxhash64(*keep)).otherwise(F.lit(0)))
    counted = rows.withColumn("frequency", F.expr("count(*) OVER (PARTITION BY token, part)"))
    return counted.select(
        *keep, "token", F.when(F.col("common"), F.lit(2**62)).otherwise(F.col("frequency")).alias("frequency")
    )


class PrefixTree:
    """Ordered token sets that share what they have in common at their beginning."""

    class Node:
        __slots__ = ("tokens", "held", "children", "members", "parent", "alive", "least", "rest")

        def __init__(self, tokens: list[int], parent: PrefixTree.Node | None):
            self.tokens, self.held, self.parent = tokens, frozenset(tokens), parent
            self.children: dict[int, PrefixTree.Node] = {}
            self.members: list[int] = []
            self.alive, self.least, self.rest = 0, 1 << 62, 0

    def __init__(self, sets: list[list[int]], sizes: list[int], percent: int = PERCENT):
        """``sets``: ascending tokens; ``sizes``: whole set sizes, tokens left out of the tree included."""
        self.sets, self.sizes, self.percent = sets, sizes, percent
        self.root = self.Node([], None)
        self.leaf = [self._add(i) for i in range(len(sets))]

    def _add(self, member: int) -> PrefixTree.Node:
        node, tokens, at = self.root, self.sets[member], 0
        while True:
            node.alive += 1
            node.least = min(node.least, self.sizes[member])
            node.rest = max(node.rest, len(tokens) - at)
            if at == len(tokens):
                break
            child = node.children.get(tokens[at])
            if child is None:
                child = node.children[tokens[at]] = self.Node(tokens[at:], node)
                child.alive, child.least, node, at = 1, self.sizes[member], child, len(tokens)
                break
            same, own = 0, child.tokens
            while same < len(own) and at + same < len(tokens) and own[same] == tokens[at + same]:
                same += 1
            if same < len(own):  # the path parts here
                upper = self.Node(own[:same], node)
                upper.alive, upper.least, upper.rest = child.alive, child.least, child.rest + len(own) - same
                child.tokens, child.parent = own[same:], upper
                child.held = frozenset(child.tokens)
                upper.children[own[same]] = child
                node.children[tokens[at]] = child = upper
            node, at = child, at + same
        node.members.append(member)
        return node

    def remove(self, member: int) -> None:
        node = self.leaf[member]
        node.members.remove(member)
        while node is not None:
            node.alive -= 1
            node = node.parent

    def similar(self, member: int) -> list[int]:
        """Members still in the tree that are similar enough to the set of ``member``."""
        size, probe, out = self.sizes[member], frozenset(self.sets[member]), []
        total = 100 + self.percent
        stack = [(self.root, 0)]
        while stack:
            node, before = stack.pop()
            overlap = before + len(probe & node.held)
            if total * min(overlap + node.rest, size) < self.percent * (size + node.least):
                continue  # too little remains below
            out += [m for m in node.members if total * overlap >= self.percent * (size + self.sizes[m])]
            stack += [(child, overlap) for child in node.children.values() if child.alive]
        return out


def linked_groups(sets: list[np.ndarray], sizes: list[int], percent: int = PERCENT) -> list[int]:
    """For each set the index of the first set of its connected group."""
    tokens, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(tokens), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(tokens))  # rarest first
    ranked, shared = rank[where], counts[where] > 1
    ends = np.cumsum([0, *map(len, sets)])
    ordered = [np.sort(ranked[a:b][shared[a:b]]).tolist() for a, b in zip(ends, ends[1:])]
    tree, groups = PrefixTree(ordered, sizes, percent), [-1] * len(sets)
    for first in range(len(sets)):
        if groups[first] >= 0:
            continue
        groups[first] = first
        tree.remove(first)
        waiting = [first]
        while waiting:
            for found in tree.similar(waiting.pop()):
                groups[found] = first
                tree.remove(found)
                waiting.append(found)
    return groups


def _linker(percent: int):
    def link(family: pa.Table) -> pa.Table:
        ids = family.column("id").to_numpy()
        lists = family.column("tokens").combine_chunks()
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        sets = [values[a:b] for a, b in zip(ends, ends[1:])]
        groups = linked_groups(sets, family.column("n").to_pylist(), percent)
        return pa.table({"a": ids, "b": ids[groups]})

    return link


def _families(ordered: DataFrame, percent: int) -> DataFrame:
    """``id, family``: sets that share one of their first, rarest tokens, directly or in steps."""
    first = ordered.select(
        "id", F.expr(f"slice(tokens, 1, greatest(0, int(n - ceil(n * {percent} / 100) + 1 - (n - size(tokens)))))").alias("t")
    ).select("id", F.explode("t").alias("token"))
    first = cut_lineage(first)
    hubs = first.groupBy("token").agg(F.min("id").alias("hub"))
    edges = first.join(hubs, "token").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges).select(F.col("node").alias("id"), F.col("component").alias("family"))


def ngram_components(
    docs: DataFrame,
    words: int = WORDS,
    percent: int = PERCENT,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Group documents that are linked, directly or in steps, by similar shingle sets.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id, n_shingles, component_id`` (the
    smallest ``doc_id`` of the group), ``text_hash`` (Spark's xxhash64 of the text) and
    ``first``, true for the group's member with the smallest id, then text hash.
    Null and wordless texts have no shingles and are linked with nothing: each is
    its own group. Rows with a null id take part; repeated ids are separate
    documents, except that a row repeated whole is ``first`` as often as it occurs.
    ``percent`` is at least 50.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), text_hash().alias("text_hash")
    )
    sketches = cut_lineage(
        texts.mapInArrow(_sketcher(words), "doc_id bigint, text_hash bigint, n_shingles bigint, signature binary")
    )
    # Equal sets first, then the groups of similar ones. Null ids come last.
    row = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    equal = cut_lineage(sketches.where("n_shingles > 0").groupBy("signature").agg(F.min(row).alias("own")))
    sets = _near_sets(texts, equal, min(1.0, SAMPLED_DOCUMENTS / max(1, sketches.count())), words, percent)
    groups = _linked_sets(sets, percent, block_sets).withColumnRenamed("node", "id")
    members = sets.select("id", "signature").join(groups, "id").groupBy("signature").agg(F.min("component").alias("component"))
    equal = cut_lineage(equal.join(members, "signature", "left").select("signature", "own", "component"))
    # Most sets are in no component; a join would send them all to one task.
    linked = equal.where("component IS NOT NULL")
    firsts = linked.groupBy("component").agg(F.min("own").alias("group"))
    named = linked.join(firsts, "component").select("signature", "group")
    named = cut_lineage(named.union(equal.where("component IS NULL").select("signature", "own")))
    out = sketches.join(named, "signature", "left")
    alone = F.col("group").isNull()
    return out.select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("group.doc_id")).alias("component_id"),
        "text_hash", (alone | row.eqNullSafe(F.col("group"))).alias("first"),
    )


def _near_sets(texts: DataFrame, equal: DataFrame, share: float, words: int, percent: int) -> DataFrame:
    """``id, signature, n, tokens``: the distinct sets that can have a similar one.

    ``equal`` names one document for each distinct set; ``share`` of the documents are sampled.
    """
    key = ["doc_id", "text_hash"]
    read, columns = _head_reader(words, percent), "doc_id bigint, text_hash bigint, least int, tokens array<bigint>"
    sample = texts.sample(share, seed=1).mapInArrow(read, columns)
    counted = _with_frequency(texts.mapInArrow(read, columns), sample, *key, "least")
    near = counted.where("frequency > 1").groupBy(*key, "least").count().where("count >= least")
    own = equal.select(F.col("own.doc_id").alias("own_id"), F.col("own.text_hash").alias("own_hash"))
    near = near.join(own, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash")), "left_semi")
    sets = pick(texts, near, "left_semi").mapInArrow(_set_reader(words), "signature binary, tokens array<bigint>")
    return cut_lineage(sets.select(F.monotonically_increasing_id().alias("id"), "signature", F.size("tokens").alias("n"), "tokens"))


def _linked_sets(sets: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """``node, component`` of the sets that are linked with others or could be."""
    sample = sets.sample(min(1.0, SAMPLED_DOCUMENTS / max(1, sets.count())), seed=1)
    ordered = cut_lineage(
        _with_frequency(sets, sample, "id", "n").where("frequency > 1")
        .groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("frequency", "token")))["token"].alias("tokens"))
        .where(f"size(tokens) * 100 >= n * {percent}")
    )
    families = _families(ordered, percent)
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / block_sets).alias("blocks"))
    # Every pair of a family's blocks meets in one task; a family of one block is one task.
    dealt = (
        ordered.join(families, "id").join(blocks, "family")
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("id", "n", "tokens", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    return connected_components(dealt.groupBy("family", "i", "j").applyInArrow(_linker(percent), "a bigint, b bigint"))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with all columns, one document of each group of ``ngram_components``.

    The member with the smallest id stays; of rows repeated whole, one. Documents
    without words all stay.
    """
    rows = cut_lineage(ngram_components(docs, **options))
    kept = pick(docs, rows.where("NOT first"), "left_anti")
    repeats = rows.where("first AND n_shingles > 0").groupBy("doc_id", "text_hash").count().where("count > 1")
    if repeats.isEmpty():
        return kept
    once = pick(kept, repeats, "left_semi").withColumn("_hash", text_hash()).dropDuplicates(["doc_id", "_hash"])
    return pick(kept, repeats, "left_anti").union(once.drop("_hash"))
