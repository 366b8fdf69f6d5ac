"""Near duplicates by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints are sorted by Gray rank, so neighbours in the order differ in few
bits and share long prefixes. Each prefix is a node of the index that stores
its bits once for the whole group. The search descends pairs of nodes, adds up
the differing bits on the way and drops both groups as soon as the sum exceeds
the limit.

The index is partitioned by masks: two fingerprints that differ in at most
``max_bits`` places agree on one of ``max_bits + 1`` parts of the bits. A
partition with too many members is cut again by the bits its mask leaves free.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.documents import read_documents, without
from tablelearn.session import stage

SHINGLE_WORDS, MAX_BITS, HASH_SEED = 3, 2, 42
#: Distinct fingerprints in one index partition; larger ones are divided.
PARTITION_SIZE = 2048
NODE_BITS = 8
#: Node pairs that the search expands at once.
PAIR_BLOCK = 2_000_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, lower-casing A-Z; 0 without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    k = min(shingle_words, len(words))
    starts = [0, *ends[:len(words) - k].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[k - 1:] - 1).tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 255):
        bits = np.unpackbits(hashes[block:block + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``tag`` (hash of the text) and ``bits`` (the fingerprint as a signed 64-bit integer) of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tag"), pa.array(bits.view(np.int64))],
                                             ["doc_id", "tag", "bits"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.hash("text").alias("tag")).mapInArrow(
        hashed, "doc_id bigint, tag int, bits bigint")


def gray_rank(bits: Column) -> Column:
    """Position of a code in the reflected Gray sequence (as a signed integer)."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def divide(mask: int, parts: int) -> list[int]:
    """``mask`` extended by each of ``parts`` runs of the bits it leaves free."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[i * len(free) // parts:(i + 1) * len(free) // parts]) for i in range(parts)]


def index_partitions(codes: DataFrame, max_bits: int, size: int) -> DataFrame:
    """Copies of each distinct code (``bits``), one per partition (``mask``, ``shared``) that holds others too."""
    masks, done = divide(0, max_bits + 1), []
    rows = codes.select("bits", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    while True:
        rows = rows.withColumn("shared", F.col("bits").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "shared").agg(F.count("*").alias("n")).where("n > 1")
        if all(bin(m).count("1") >= 64 - size.bit_length() + 1 for m in masks):
            done.append(rows.join(sizes, ["mask", "shared"]).select("mask", "shared", "bits"))
            break
        sizes = stage(sizes, "index-sizes")
        done.append(rows.join(sizes.where(F.col("n") <= size), ["mask", "shared"]).select("mask", "shared", "bits"))
        large = sizes.where(F.col("n") > size)
        if large.isEmpty():
            break
        finer = F.create_map(*[F.lit(x) if isinstance(x, int) else x for m in masks for x in (
            _signed(m), F.array(*[F.lit(_signed(f)) for f in divide(m, max_bits + 1)]))])
        rows = stage(rows.join(large, ["mask", "shared"]).select("bits", F.explode(finer[F.col("mask")]).alias("mask")).distinct(),
                     "index-rows")
        masks = sorted({f for m in masks for f in divide(m, max_bits + 1)})
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def close_pairs(group: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in the same group that differ in at most ``max_bits`` bits.

    ``codes`` are in Gray order within each ``group``; both arrays list groups together.
    """
    n = len(codes)
    levels = [np.arange(n)]
    prefixes = [codes]
    for level in range(64 // NODE_BITS - 1, -1, -1):
        prefix = codes >> np.uint64(64 - NODE_BITS * level) if level else np.zeros(n, np.uint64)
        first = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (prefix[1:] != prefix[:-1])])
        levels.append(first)
        prefixes.append(prefix[first])
    levels, prefixes = levels[::-1], prefixes[::-1]
    roots = np.arange(len(levels[0]))
    work, found = [(0, roots, roots, np.zeros(len(roots), np.int64))], []
    while work:
        level, a, b, apart = work.pop()
        if level == len(levels) - 1:
            found.append((a[a != b], b[a != b]))
            continue
        cuts = np.r_[np.searchsorted(levels[level + 1], levels[level]), len(levels[level + 1])]
        width_a, width_b = cuts[a + 1] - cuts[a], cuts[b + 1] - cuts[b]
        made = width_a * width_b
        if len(a) > 1 and made.sum() > PAIR_BLOCK:
            half = len(a) // 2
            work += [(level, a[:half], b[:half], apart[:half]), (level, a[half:], b[half:], apart[half:])]
            continue
        pair = np.repeat(np.arange(len(a)), made)
        within = np.arange(len(pair)) - np.repeat(np.cumsum(made) - made, made)
        left = cuts[a][pair] + within // width_b[pair]
        right = cuts[b][pair] + within % width_b[pair]
        total = apart[pair] + np.bitwise_count((prefixes[level + 1][left] ^ prefixes[level + 1][right]) & np.uint64(2**NODE_BITS - 1))
        keep = (total <= max_bits) & (left <= right)
        work.append((level + 1, left[keep], right[keep], total[keep]))
    return (np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])) if found else (roots[:0], roots[:0])


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[left] != root[right]
        left, right = left[open_], right[open_]
    return root


def near_links(codes: DataFrame, max_bits: int = MAX_BITS, size: int = PARTITION_SIZE) -> DataFrame:
    """Links (``u``, ``v``) that connect all distinct codes (``bits``) within ``max_bits`` of each other.

    Each task links what it finds connected to one member, not in all pairs.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(mask, shared, bits):
            group = np.cumsum(np.r_[0, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])])
            root = _roots(len(bits), *close_pairs(group, bits.view(np.uint64), max_bits))
            away = root != np.arange(len(bits))
            return pa.RecordBatch.from_arrays([pa.array(bits[away]), pa.array(bits[root[away]])], ["u", "v"])

        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, batch.column(i).to_numpy()]) for i, h in enumerate(held)]
            mask, shared, _ = held
            last = np.flatnonzero((mask != mask[-1]) | (shared != shared[-1]))
            if len(last):
                cut = last[-1] + 1
                yield links(*[h[:cut] for h in held])
                held = [h[cut:] for h in held]
        if len(held[0]):
            yield links(*held)

    placed = index_partitions(codes, max_bits, size).withColumn("rank", gray_rank(F.col("bits")))
    return (placed.repartition("mask", "shared").sortWithinPartitions("mask", "shared", F.col("rank") < 0, "rank")
            .select("mask", "shared", "bits").mapInArrow(search, "u bigint, v bigint"))


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``tag``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links. Texts
    without words (null ones too) have fingerprint zero. Equal fingerprints meet
    once in the index, so exact copies cost nothing. A null ``doc_id`` never names
    a group that has another.
    """
    hashed = stage(fingerprints(docs, shingle_words), "fingerprints")
    codes = hashed.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(codes.select("bits"), max_bits))
    placed = codes.join(roots, codes["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    placed = stage(placed, "rooted-codes")
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = placed.join(named, "root").select("bits", "component_id")
    return hashed.join(component, "bits").select(
        "doc_id", "tag", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their near-copy group, all columns unchanged."""
    return without(docs, near_copy_groups(docs).where(~F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of the corpus with its fingerprint and near-copy group."""
    return near_copy_groups(read_documents(spark, base_dir)).drop("tag")
