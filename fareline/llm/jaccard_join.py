"""Link documents whose sets of word shingles are similar, and name the groups that links connect.

Two documents link when 100 * |A and B| >= percent * |A or B|.  Each set is ordered by how many
distinct sets hold a shingle, rarest first; two similar sets then share a shingle within their
first n - ceil(percent * n / 100) + 1 (the prefix).  Shingles that no other set holds take up places
in a prefix but need not travel, so most documents send nothing.

Documents with equal sets are one node.  Nodes with the same size and prefix form one group, and only
groups are paired.  A first round pairs every group with one leader per shingle, the group with the
smallest share of shingles of its own; a second pairs what those links have left unconnected, so no
link that joins two components is lost.  Each set also has a parity map: bit i tells whether an odd number
of its shingles hash to i.  Two maps differ in at most as many bits as their sets differ in
shingles, so most pairs that are not similar enough end there, and whole sets travel for the others only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm import recurrence
from fareline.llm.components import components
from fareline.llm.tables import stored
from fareline.llm.words import mix, shingles, split_words

WORDS = 5
PERCENT = 80
COUNTED = 0.4
PARITY_WORDS = 4
LOOK_BACK = 32
NOT_COUNTED = np.iinfo(np.int64).max


def _sets(table: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a batch: each distinct shingle with its row, the set sizes, and one hash per whole set."""
    hashes, first = shingles(split_words(table["text"].combine_chunks(), lower=True), k)
    row = np.repeat(np.arange(len(table)), np.diff(first))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    hashes, row = hashes[new], row[new]
    sizes = np.bincount(row, minlength=len(table))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)))
    ends = np.cumsum(sizes)
    return hashes, row, sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))


def _parity(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """One parity map of 64 * PARITY_WORDS bits per row."""
    place = mix(hashes) >> np.uint64(40)
    bit = np.uint64(1) << (place & np.uint64(63))
    maps = np.zeros((rows, PARITY_WORDS), dtype=np.uint64)
    np.bitwise_xor.at(maps, (row, ((place >> np.uint64(6)) % np.uint64(PARITY_WORDS)).astype(np.int64)), bit)
    return maps.view(np.int64)


def _first_of_copies(ids: np.ndarray, whole: np.ndarray, answer: pa.Table) -> np.ndarray:
    """For each row the smallest id that has the same set, here or in another batch."""
    keys, least = np.unique(whole, return_inverse=True)
    here = np.full(len(keys), NOT_COUNTED)
    np.minimum.at(here, least, ids)
    elsewhere, earliest = recurrence.unpacked(answer, np.int64)
    shared, at = recurrence.member(keys, elsewhere)
    here[shared] = np.minimum(here[shared], earliest[at[shared]])
    return here[least]


def shingle_sets(docs: DataFrame, k: int = WORDS, percent: int = PERCENT, batch_bytes: int = recurrence.BATCH_BYTES) -> DataFrame:
    """Per document: doc_id, n_shingles, node (the smallest id with an equal set), and for nodes that
    may have links their prefix and their whole set, as 64-bit hashes, and its parity map."""
    batches, n = recurrence.with_batches(docs.select(F.col("doc_id").cast("long"), "text"), F.col("doc_id"), batch_bytes=batch_bytes)
    buckets = n // 2 + 1
    limit = np.uint64(int(COUNTED * 2**64))

    def hand_in_sets(key: tuple, table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        _, _, sizes, whole = _sets(table, k)
        order = np.argsort(ids, kind="stable")
        keys, at = np.unique(whole[order], return_index=True)
        return recurrence.packed(key[0].as_py(), keys, ids[order][at], buckets)

    def hand_in_shingles(key: tuple, table: pa.Table, answer: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        hashes, row, _, whole = _sets(table, k)
        keys, counts = np.unique(hashes[(_first_of_copies(ids, whole, answer) == ids)[row] & (hashes < limit)], return_counts=True)
        return recurrence.packed(key[0].as_py(), keys, counts.astype(np.int32), buckets)

    def prefixes(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        hashes, row, sizes, whole = _sets(table, k)
        about = answers["about"].to_numpy()
        node = _first_of_copies(ids, whole, answers.filter(pa.array(about == 0)))
        known, totals = recurrence.unpacked(answers.filter(pa.array(about == 1)), np.int32)
        shared, at = recurrence.member(hashes, known)
        held_by = np.where(hashes < limit, 1, NOT_COUNTED)
        held_by[shared] = totals[at[shared]]
        order = np.lexsort((hashes, held_by, row))
        ends = np.cumsum(sizes)
        place = np.arange(len(row)) - (ends - sizes)[row]
        length = sizes + 1 + (-percent * sizes) // 100
        chosen = order[(place < length[row]) & (held_by[order] > 1) & (node == ids)[row]]
        sent = np.bincount(row[chosen], minlength=len(ids))
        cut = np.concatenate(([0], np.cumsum(sent)))
        tokens, values = hashes[chosen].view(np.int64), hashes.view(np.int64)
        rows = range(len(ids))
        parity = _parity(hashes, row, len(ids))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "node": pa.array(np.where(sizes > 0, node, ids), pa.int64()),
                "prefix": pa.array([np.sort(tokens[cut[i] : cut[i + 1]]) if sent[i] else None for i in rows], pa.list_(pa.int64())),
                "shingles": pa.array([values[ends[i] - sizes[i] : ends[i]] if sent[i] else None for i in rows], pa.list_(pa.int64())),
                "parity": pa.array([parity[i] if sent[i] else None for i in rows], pa.list_(pa.int64())),
            }
        )

    grouped = batches.where("doc_id IS NOT NULL").groupBy("batch")
    copies = recurrence.shared_keys(grouped.applyInArrow(hand_in_sets, recurrence.PACKED), np.minimum)
    counts = recurrence.shared_keys(grouped.cogroup(copies.groupBy("batch")).applyInArrow(hand_in_shingles, recurrence.PACKED), np.add, np.int32, lambda batches, total: total > 1)
    answers = copies.withColumn("about", F.lit(0)).union(counts.withColumn("about", F.lit(1)))
    return grouped.cogroup(answers.groupBy("batch")).applyInArrow(prefixes, "doc_id long, n_shingles long, node long, prefix array<long>, shingles array<long>, parity array<long>")


def _may_link(percent: int) -> Column:
    """Whether sets of n and m shingles with the maps parity and other_parity can be similar enough."""
    apart = " + ".join(f"bit_count(parity[{i}] ^ other_parity[{i}])" for i in range(PARITY_WORDS))
    return F.expr(f"100 * least(n, m) >= {percent} * greatest(n, m) AND {100 + percent} * (n + m - ({apart})) >= {2 * percent} * (n + m)")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def link_similar(docs: DataFrame, k: int = WORDS, percent: int = PERCENT, batch_bytes: int = recurrence.BATCH_BYTES) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest id that links reach.

    Null and empty texts, and texts without words, have no shingles and link with nothing.  Rows
    that repeat an id are one document that has the links of all of them.  Rows without an id
    come back with null in both other columns.  Other columns are not read.
    """
    sets = stored(shingle_sets(docs, k, percent, batch_bytes), "shingle-sets")
    nodes = sets.where("prefix IS NOT NULL").select("node", F.col("n_shingles").alias("n"), "prefix", "shingles", "parity")
    alike = nodes.select("node", "n", "prefix", "parity", F.sha2(F.array_join("prefix", ","), 256).alias("same"))
    groups = alike.groupBy("n", "same").agg(F.min("node").alias("grp"))
    members = stored(alike.join(groups, ["n", "same"]).select("node", "n", "prefix", "parity", "grp"), "prefix-groups")
    keys = members.where("node = grp").select("grp", "n", "parity", (F.size("prefix") / F.col("n")).alias("common"), F.explode("prefix").alias("shingle"))

    lead = F.struct(F.col("grp").alias("a"), F.col("n").alias("m"), F.col("parity").alias("other_parity"))
    leaders = keys.groupBy("shingle").agg(F.min_by(lead, F.struct(-F.col("common"), "grp")).alias("lead")).select("shingle", "lead.*")
    pairs = keys.join(leaders, "shingle").where(_may_link(percent) & (F.col("a") != F.col("grp"))).select("a", F.col("grp").alias("b"))
    links = stored(_similar(pairs.union(members.where("node != grp").select("grp", "node")).distinct(), nodes, percent), "links")

    found = components(links)
    placed = members.join(found, "node", "left").select("node", "n", "prefix", "parity", F.coalesce("component", "node").alias("part"))
    spread = placed.select("part", "node", "n", "parity", "prefix", F.posexplode("prefix").alias("at", "shingle"))
    before = F.expr(f"slice(prefix, greatest(at - {LOOK_BACK}, 0) + 1, least(at, {LOOK_BACK}))")
    spread = spread.select("part", "node", "n", "parity", "shingle", before.alias("before"))
    mixed = spread.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("shingle")
    rest = stored(spread.join(mixed, "shingle"), "unconnected")
    other = rest.select("shingle", F.col("part").alias("other"), F.col("node").alias("b"), F.col("n").alias("m"), F.col("parity").alias("other_parity"), F.col("before").alias("other_before"))
    met_before = F.arrays_overlap("before", "other_before")  # then an earlier shingle of both prefixes yields this pair
    open_pairs = rest.join(other, (rest["shingle"] == other["shingle"]) & (F.col("part") < F.col("other")) & _may_link(percent) & ~met_before).select(F.col("node").alias("a"), "b")
    more = stored(_similar(open_pairs.distinct(), nodes, percent), "links")
    if not more.isEmpty():
        found = components(links.union(more))
    joined = sets.select("doc_id", "n_shingles", "node").join(found, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    missing = docs.where("doc_id IS NULL").select(F.col("doc_id").cast("long"), F.lit(None).cast("long"), F.lit(None).cast("long"))
    return joined.union(missing)
