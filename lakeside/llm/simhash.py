"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are matched by the pigeonring principle (Qin and Xiao, "Pigeonring: a principle for
faster thresholded similarity search"). The 64 bits form a ring of segments. If two fingerprints
differ in at most ``t`` bits, then on some start of the ring every chain of ``l`` consecutive
segments has at most ``l * t / m`` differences, where ``m`` is the number of segments. With
``m = 2 * t`` the first segment of that chain is equal, and so are at least ``t`` segments in all:
those are the join key, and a chain is required of each candidate before its bits are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeside.llm.components import connected_components
from lakeside.llm.identity import with_key, without
from lakeside.session import scratch_root

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints under one key that a task links at once; more are dealt out by a longer key first.
BUCKET_ROWS = 20_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's shingles of ``words`` words; 0 without words.

    A-Z count as a-z. Repeated shingles count each time, and a text with fewer words is one
    shingle. A bit is set if more than half of the shingles' XXH64 hashes (seed 42) have it.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(b" ".join(tokens), 42)
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in
                          zip(starts[:len(tokens) - words + 1].tolist(), ends[words - 1:].tolist())),
                         np.uint64, len(tokens) - words + 1)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    # Sums of up to 255 rows fit in a byte, which keeps them fast.
    ones = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (``doc``, ``bits``): the fingerprint of each document as a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc", "bits"])

    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, f"doc {dict(texts.dtypes)['doc']}, bits long")


def segments(count: int) -> list[tuple[int, int]]:
    """First bit and width of each of ``count`` segments of 64 bits."""
    edges = [64 * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def chain_within_budget(differences: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether some start of the ring keeps every chain of segments within its share of the bits."""
    ring = segments(2 * max_bits)
    counts = [np.bitwise_count((differences >> np.uint64(a)) & np.uint64((1 << n) - 1)) for a, n in ring]
    passed = np.zeros(len(differences), bool)
    for start in range(len(ring)):
        total, fits = np.zeros(len(differences), np.int64), np.ones(len(differences), bool)
        for length in range(1, len(ring) + 1):
            total += counts[(start + length - 1) % len(ring)]
            fits &= total * len(ring) <= length * max_bits
        passed |= fits
    return passed


def near(bits: int, others: np.ndarray, max_bits: int) -> np.ndarray:
    differences = others ^ bits
    found = np.zeros(len(others), bool)
    candidates = np.flatnonzero(chain_within_budget(differences, max_bits))
    found[candidates] = np.bitwise_count(differences[candidates]) <= max_bits
    return found


def link_bucket(bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions (from, to) of links that connect what lies within ``max_bits`` in one bucket.

    A fingerprint that is reached is not compared again as a target, so copies of copies give one
    link each and not one for every pair.
    """
    links, rest = [], np.arange(len(bits))
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            hit = near(bits[at], bits[rest], max_bits)
            links += [(at, int(to)) for to in rest[hit]]
            reached += rest[hit].tolist()
            rest = rest[~hit]
    return links


def _link(keyed: DataFrame, max_bits: int, limit: float) -> DataFrame:
    """Links within each key. A key with more than ``limit`` rows gives its rows back, ``b`` null."""
    def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of rows; a key that may go on in the next batch waits for it."""
        keys, bits = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, np.asarray(batch["key"])])
            bits = np.concatenate([bits, np.asarray(batch["bits"])])
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield keys[:cut], bits[:cut].view(np.uint64)
            keys, bits = keys[cut:], bits[cut:]
        yield keys, bits.view(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, bits in whole_keys(batches):
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
            sizes = np.diff(np.append(first, len(keys)))
            pairs = first[sizes == 2]  # most keys; no need to take them one by one
            differences = bits[pairs] ^ bits[pairs + 1]
            candidates = chain_within_budget(differences, max_bits)
            pairs = pairs[candidates & (np.bitwise_count(differences) <= max_bits)]
            sources, targets, crowded = [pairs], [pairs + 1], [np.zeros(0, int)]
            for at, size in zip(first[sizes > 2], sizes[sizes > 2]):
                if size > limit:
                    crowded.append(np.arange(at, at + size))
                elif links := link_bucket(bits[at:at + size], max_bits):
                    links = np.array(links) + at
                    sources.append(links[:, 0])
                    targets.append(links[:, 1])
            crowded = np.concatenate(crowded)
            a = np.concatenate([*sources, crowded])
            b = np.concatenate([*targets, crowded])
            yield pa.RecordBatch.from_arrays(
                [pa.array(bits[a].view(np.int64)),
                 pa.array(bits[b].view(np.int64), mask=np.arange(len(b)) >= len(b) - len(crowded)),
                 pa.array(keys[a])], ["a", "b", "key"])

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long, key long")


def _part(first: int, width: int) -> Column:
    return F.shiftrightunsigned("bits", first).bitwiseAND(F.lit((1 << width) - 1))


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has one column ``bits`` without repeats.
    """
    keys = []
    for number, chosen in enumerate(combinations(segments(2 * max_bits), max_bits)):
        key = F.lit(number).cast("long")
        for first, width in chosen:
            key = F.shiftleft(key, width).bitwiseOR(_part(first, width))
        keys.append(key)
    links = _link(distinct.select("bits", F.explode(F.array(*keys)).alias("key")), max_bits,
                  BUCKET_ROWS).checkpoint()
    # Of max_bits + 1 parts of two such fingerprints one is equal: a longer key for crowded ones.
    longer = [F.xxhash64("key", F.lit(number), _part(first, width))
              for number, (first, width) in enumerate(segments(max_bits + 1))]
    crowded = links.where("b IS NULL").select(F.col("a").alias("bits"), "key").select(
        "bits", F.explode(F.array(*longer)).alias("key"))
    return (links.where("b IS NOT NULL").select("a", "b")
            .unionByName(_link(crowded, max_bits, float("inf")).select("a", "b")))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows (``doc``, ``bits``, ``component``): each document with the smallest id it is linked to.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, directly or
    over other documents. Equal fingerprints are matched once, however many documents share them.
    Null and empty texts have fingerprint 0, which links like any other.
    """
    scratch_root(docs.sparkSession)
    marked = fingerprints(docs, id_column, text_column, words).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc").alias("least"))
    groups = connected_components(link_fingerprints(distinct.select("bits"), max_bits))
    labels = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("label"))
    smallest = labels.groupBy("label").agg(F.min("least").alias("component"))
    return (marked.join(labels.select("bits", "label").join(smallest, "label"), "bits")
            .select("doc", "bits", "component"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without those that are linked to one with a smaller id. Columns stay as they are.

    Different texts under one id are documents of their own. Of rows with equal id and text one stays.
    A document without an id stays if all that it is linked to have none either, and is the first of them.
    """
    keyed = with_key(docs, id_column, text_column)
    linked = near_duplicates(keyed, "key", "text", words, max_bits).where("doc != component")
    kept = without(keyed, linked.select(F.col("doc").alias("gone")))
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return kept.withColumn("copy", copy).where("copy = 1").select("row.*")
