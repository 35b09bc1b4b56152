"""Find every window of a fixed number of symbols that occurs more than once in a corpus.

A symbol is a word or a byte. Comparing all windows would shuffle many times the corpus, so the
texts are dealt into shards and four passes narrow the search:

1. Anchors. Each window has an anchor, its short gram with the smallest hash, and of equal ones the
   leftmost. Equal windows have equal anchors at different places, also where they overlap, so a
   window whose anchor occurs once in the corpus can't repeat. Neighbouring windows share their
   anchor, which leaves one row for many windows.
2. Contexts. For a repeated anchor, the text under all of its windows together is hashed. If
   that occurs twice, all of its windows repeat.
3. Windows. What is left are the edges of repeated passages. Only where an anchor has several
   different contexts are windows compared one by one, from one copy of each context.
4. Cover. Each shard marks the symbols under its repeated windows.

A shard sends each hash once, however often it holds it, so a passage that a third of all
documents share costs one row per shard and not one per copy. The texts are shuffled once and
that exchange is reused by all passes. Hashes have 64 bits and a window is compared only with
those whose anchor also repeats, so a false match is expected in fewer than one of 10**8 windows
even with 10**11 windows to compare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeside.llm.text_arrays import BYTE_SYMBOLS, SpanHashes, among, blocks, expand, find_words, text_bytes

SHARD_BYTES = 12_000_000
BLOCK_BYTES = 1_000_000
#: A task works through its shards one after another, so there can be fewer partitions than shards.
MOST_PARTITIONS = 20_000


@dataclass(frozen=True)
class Scheme:
    """What a symbol is, how many make a window, and how many of them an anchor has."""

    kind: str  # "word" or "byte"
    window: int
    anchor: int

    @property
    def reach(self) -> int:
        return self.window - self.anchor + 1


class Block:
    """The symbols of some texts and the runs of windows that share an anchor."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, scheme: Scheme):
        self.data, self.offsets, self.scheme = data, offsets, scheme
        if scheme.kind == "byte":
            symbols, self.bounds = BYTE_SYMBOLS[data], offsets
        else:
            self.starts, self.ends, self.bounds = find_words(data, offsets)
            symbols = SpanHashes(BYTE_SYMBOLS[data]).spans(self.starts, self.ends)
        self.count = len(symbols)
        self.hashes = SpanHashes(symbols)
        self._find_runs()

    def _find_runs(self) -> None:
        window, reach = self.scheme.window, self.scheme.reach
        least = grams = self.hashes.windows(self.scheme.anchor)
        span = 1
        while span < reach:
            step = min(span, reach - span)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            span += step
        valid = np.ones(len(least), bool)
        # Windows that would run over the end of their text.
        late = np.zeros(len(least) + 1, np.int64)
        tails = self.bounds[1:]
        np.add.at(late, np.clip(np.maximum(tails - window + 1, self.bounds[:-1]), 0, len(least)), 1)
        np.add.at(late, np.clip(tails, 0, len(least)), -1)
        valid &= np.cumsum(late[:-1]) == 0
        change = np.ones(len(least), bool)
        # The anchor moves on where a smaller gram comes in, and behind a window that begins with it.
        change[1:] = (least[1:] != least[:-1]) | (grams[:len(least)][:-1] == least[:-1]) | (valid[1:] != valid[:-1])
        heads = self.bounds[:-1]
        change[heads[heads < len(least)]] = True
        first = np.flatnonzero(change)
        stop = np.append(first[1:], len(least))
        kept = valid[first] if len(first) else np.zeros(0, bool)
        self.first, self.last = first[kept], stop[kept] - 1
        self.anchors = least[self.first]

    def contexts(self) -> np.ndarray:
        """One hash for the text under all windows of a run."""
        return self.hashes.spans(self.first, self.last + self.scheme.window)

    def windows(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each window of the given runs."""
        starts = expand(self.first[runs], self.last[runs] + 1)
        return starts, self.hashes.spans(starts, starts + self.scheme.window)


def text_blocks(texts: pa.Table, scheme: Scheme) -> Iterator[tuple[int, int, Block]]:
    data, offsets = text_bytes(texts["text"])
    for start, stop in blocks(offsets, BLOCK_BYTES):
        low, high = offsets[start], offsets[stop]
        yield start, stop, Block(data[low:high], offsets[start:stop + 1] - low, scheme)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def repeated(values: np.ndarray) -> np.ndarray:
    """The distinct values that occur more than once, ascending."""
    values = np.sort(values)
    again = values[1:][values[1:] == values[:-1]]
    return again[np.insert(again[1:] != again[:-1], 0, True)] if len(again) else again


def _twice_at_most(ordered: np.ndarray) -> np.ndarray:
    """Marks two of each value: a shard tells so that it holds something more than once."""
    kept = np.ones(len(ordered), bool)
    kept[2:] = ordered[2:] != ordered[:-2]
    return kept


def _received(table: pa.Table, column: str, chosen: np.ndarray | None = None) -> np.ndarray:
    values = table[column].to_numpy().astype(np.int64, copy=False).view(np.uint64)
    return np.unique(values if chosen is None else values[chosen])


def _rows(shard: int, **columns: np.ndarray) -> pa.Table:
    size = len(next(iter(columns.values())))
    return pa.table({"shard": pa.array(np.full(size, shard, np.int32)),
                     **{name: pa.array(values.view(np.int64)) for name, values in columns.items()}})


def _shard(texts: pa.Table) -> int:
    return texts["shard"][0].as_py() if len(texts) else 0


class Passes:
    """The four passes over one shard, as functions of Arrow tables."""

    def __init__(self, scheme: Scheme, report: Callable[[Block, np.ndarray], dict]):
        self.scheme, self.report = scheme, report

    def anchors(self, texts: pa.Table) -> pa.Table:
        found = _joined([block.anchors for _, _, block in text_blocks(texts, self.scheme)])
        return _rows(_shard(texts), hash=np.unique(found))

    def contexts(self, texts: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(texts):
            return _rows(0, anchor=np.zeros(0, np.uint64), context=np.zeros(0, np.uint64))
        anchors, contexts = [], []
        for _, _, block in text_blocks(texts, self.scheme):
            anchors.append(block.anchors)
            contexts.append(block.contexts())
        anchors, contexts = _joined(anchors), _joined(contexts)
        live = among(anchors, np.union1d(repeated(anchors), _received(shared, "hash")))
        anchors, contexts = anchors[live], contexts[live]
        order = np.argsort(contexts)
        told = order[_twice_at_most(contexts[order])]
        return _rows(_shard(texts), anchor=anchors[told], context=contexts[told])

    def windows(self, texts: pa.Table, known: pa.Table) -> pa.Table:
        """The windows of one run for each context that this shard speaks for."""
        compare = _received(known, "context", known["compare"].to_numpy(zero_copy_only=False))
        found = []
        if len(texts) and len(compare):
            for _, _, block in text_blocks(texts, self.scheme):
                contexts = block.contexts()
                runs = np.flatnonzero(among(contexts, compare))
                seen, first = np.unique(contexts[runs], return_index=True)
                found.append(block.windows(runs[first])[1])
                compare = np.setdiff1d(compare, seen, assume_unique=True)
        found = np.sort(_joined(found))
        return _rows(_shard(texts), hash=found[_twice_at_most(found)])

    def cover(self, texts: pa.Table, known: pa.Table) -> pa.Table:
        """Mark what the repeated contexts and windows in ``known`` cover, and report it."""
        kind = known["kind"].to_numpy()
        whole, open_, windows = (_received(known, "hash", kind == k) for k in (WHOLE, OPEN, WINDOW))
        out = []
        for start, stop, block in text_blocks(texts, self.scheme):
            contexts = block.contexts()
            full = among(contexts, whole)
            starts, hashes = block.windows(np.flatnonzero(among(contexts, open_)))
            starts = starts[among(hashes, windows)]
            edges = (np.bincount(np.append(block.first[full], starts), minlength=block.count + 1)
                     - np.bincount(np.append(block.last[full], starts) + np.append(
                         np.full(int(full.sum()), self.scheme.window),
                         np.full(len(starts), self.scheme.window)), minlength=block.count + 1))
            covered = np.cumsum(edges[:block.count]) > 0
            out.append(pa.table({"doc": texts["doc"].slice(start, stop - start),
                                 **self.report(block, covered)}))
        return pa.concat_tables(out)


#: What a shard is told: all windows of a context repeat; they have to be looked up; a window repeats.
WHOLE, OPEN, WINDOW = 0, 1, 2


def repeats(docs: DataFrame, id_column: str, text_column: str, scheme: Scheme,
            report: Callable[[Block, np.ndarray], dict], schema: str) -> DataFrame:
    """One row per document: its id as ``doc`` and what ``report`` makes of its repeated symbols.

    ``report`` gets a block of texts and a flag for each symbol, true where a window covers it
    that also starts anywhere else, and returns the columns named in ``schema``.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    dealt = (texts.withColumn("shard", F.pmod(F.xxhash64("doc", "text"), F.lit(shards)).cast("int"))
             .repartition(int(min(shards, MOST_PARTITIONS)), "shard"))
    passes = Passes(scheme, report)

    def with_texts(told: DataFrame, step: Callable, out: str) -> DataFrame:
        return (dealt.groupBy("shard").cogroup(told.groupBy("shard"))
                .applyInArrow(lambda texts, rows: step(texts, rows), out))

    def seen(*columns: str) -> WindowSpec:
        return Window.partitionBy(*columns)

    # At most two rows of a shard have one hash, so no window below grows with the copies of a text.
    anchors = dealt.groupBy("shard").applyInArrow(lambda texts: passes.anchors(texts), "shard int, hash long")
    shared = anchors.withColumn("n", F.count("*").over(seen("hash"))).where("n > 1").select("shard", "hash")
    contexts = (with_texts(shared, passes.contexts, "shard int, anchor long, context long")
                .withColumns({"repeats": F.count("*").over(seen("context")) > 1,
                              "speaker": F.min("shard").over(seen("context"))}))
    varied = (contexts.where("shard = speaker").groupBy("anchor")
              .agg((F.min("context") != F.max("context")).alias("varied")).where("varied"))
    status = contexts.join(varied, "anchor", "left").select(
        "shard", "context", "repeats", (F.col("varied").isNotNull() & (F.col("shard") == F.col("speaker"))).alias("compare"))
    windows = with_texts(status.where("compare").select("shard", "context", "compare"),
                         passes.windows, "shard int, hash long")
    again = windows.withColumn("n", F.count("*").over(seen("hash"))).where("n > 1")
    told = (status.where("repeats OR compare")
            .select("shard", F.col("context").alias("hash"),
                    F.when(F.col("repeats"), WHOLE).otherwise(OPEN).alias("kind"))
            .unionByName(again.select("shard", "hash", F.lit(WINDOW).alias("kind"))))
    return with_texts(told, passes.cover, f"doc {dict(texts.dtypes)['doc']}, {schema}")
