"""Token ids of a corpus as compressed files that can be read from any position.

Texts are encoded in ascending id order, and each document ends with an end id. About a million
ids form a shard, which is one row of a Parquet file and is compressed with a grammar (Re-Pair):
the most frequent pairs of neighbouring symbols are replaced by new symbols, again and again. A
shard holds its rules and how many ids each symbol stands for, so a reader finds the symbols that
cover a range by adding up lengths, and writes out only those.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeside.llm.text_arrays import BYTE_SYMBOLS, SPACES, SpanHashes, among, blocks, expand, mix, text_bytes

SHARD_IDS = 1_000_000
END_ID = 0
#: All symbols, ids and new ones, fit in 16 bits.
SYMBOLS = 1 << 16
#: Pairs replaced in one step, the least count of each, and the least share of symbols saved by it.
STEP_PAIRS, LEAST_COUNT, LEAST_GAIN = 3000, 8, 0.02


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint32(0x9E3779B1)) >> np.uint32(12)


def compress(ids: np.ndarray, first_new: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols for ``ids`` and the rules: new symbol ``first_new + i`` stands for the pair ``rules[i]``.

    Pairs are counted in 2**20 slots by hash. Each of the fullest slots replaces one of its pairs;
    another frequent pair in the same slot has its turn in a later step.
    """
    symbols, rules = ids.astype(np.uint32), np.zeros(0, np.uint32)
    while len(symbols) > 1 and (room := SYMBOLS - first_new - len(rules)) > 0:
        pairs = (symbols[:-1] << np.uint32(16)) | symbols[1:]
        slots = _slots(pairs)
        counts = np.bincount(slots, minlength=1 << 20)
        often = np.flatnonzero(counts >= LEAST_COUNT)
        often = often[np.argsort(-counts[often], kind="stable")[:min(STEP_PAIRS, room)]]
        number = np.full(1 << 20, -1, np.int16)
        number[often] = np.arange(len(often))
        rule = number[slots]
        at = np.flatnonzero(rule >= 0)
        rule, found = rule[at], pairs[at]
        chosen = np.zeros(len(often), np.uint32)
        chosen[rule] = found
        hit = chosen[rule] == found
        used = np.bincount(rule[hit], minlength=len(often)) >= LEAST_COUNT
        hit &= used[rule]
        at, rule = at[hit], (np.cumsum(used) - 1)[rule[hit]]
        if not len(at):
            break
        # Of pairs that overlap in a row, every other one is replaced.
        begins = np.append(True, np.diff(at) > 1)
        order = np.arange(len(at))
        even = (order - np.maximum.accumulate(np.where(begins, order, 0))) % 2 == 0
        at, rule = at[even], rule[even]
        symbols[at] = rule + (first_new + len(rules))
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, rules = symbols[kept], np.concatenate([rules, chosen[used]])
        if len(at) < LEAST_GAIN * len(symbols):
            break
    return symbols.astype(np.uint16), rules


def _steps(rules: np.ndarray, first_new: int) -> Iterator[tuple[int, int]]:
    """Runs of rules that only use symbols from before the run."""
    latest, start = np.maximum(rules >> 16, rules & 0xFFFF).astype(np.int64) - first_new, 0
    while start < len(rules):
        later = np.flatnonzero(latest[start:] >= start)
        stop = start + int(later[0]) if len(later) else len(rules)
        yield start, stop
        start = stop


def expansion_lengths(rules: np.ndarray, first_new: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    lengths = np.ones(first_new + len(rules), np.int64)
    for start, stop in _steps(rules, first_new):
        pairs = rules[start:stop]
        lengths[first_new + start:first_new + stop] = lengths[pairs >> 16] + lengths[pairs & 0xFFFF]
    return lengths


def read_range(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_new: int,
               start: int = 0, count: int | None = None) -> np.ndarray:
    """The ids from place ``start`` on, writing out only the symbols that cover them."""
    ends = np.cumsum(lengths[symbols])
    stop = int(ends[-1]) if len(ends) else 0
    stop = stop if count is None else min(stop, start + count)
    if stop <= start:
        return np.zeros(0, np.uint16)
    low, high = int(np.searchsorted(ends, start, "right")), int(np.searchsorted(ends, stop)) + 1
    skipped = start - (int(ends[low - 1]) if low else 0)
    # The text of every symbol in a row; a rule's text is written from those before it.
    places = np.concatenate([[0], np.cumsum(lengths)])
    written = np.zeros(int(places[-1]), np.uint16)
    written[:first_new] = np.arange(first_new)
    for first, last in _steps(rules, first_new):
        parts = np.stack([rules[first:last] >> 16, rules[first:last] & 0xFFFF], axis=1).ravel().astype(np.int64)
        written[places[first_new + first]:places[first_new + last]] = written[expand(places[parts], places[parts + 1])]
    used = symbols[low:high].astype(np.int64)
    return written[expand(places[used], places[used + 1])][skipped:skipped + stop - start]


#: Last bytes of white space beyond ASCII, which a longer piece must keep with what follows it.
_WIDE_ENDS = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_MARKS = ~_LETTERS & (np.arange(256) < 128)
_CHECK_SYMBOLS = mix(np.arange(1001, 1257, dtype=np.uint64))


class SpaceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word or run of marks once.

    Such a tokenizer keeps letters apart from all else, and a space only goes with what follows. So
    a text may be cut before a space that follows other text, and where an ASCII letter meets a
    mark, but never within an added token; runs of white space stay whole. Pieces are told apart by
    two 64-bit hashes. What was learned is forgotten when it has grown large.
    """

    MOST_PIECES, MOST_IDS, LINE_BYTES = 4_000_000, 40_000_000, 100_000

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self.size = self._tokenizer.get_vocab_size()
        self._bytes = np.zeros(self.size, np.int64)
        for token, number in self._tokenizer.get_vocab(with_added_tokens=False).items():
            self._bytes[number] = len(token)  # the vocabulary writes each byte as one character
        for number, token in self._tokenizer.get_added_tokens_decoder().items():
            self._bytes[number] = len(token.content.encode())
        added = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile(b"|".join(map(re.escape, sorted(added, key=len, reverse=True))) or b"(?!)")
        self._forget()

    def _forget(self) -> None:
        self._keys, self._checks = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self._places, self._lengths, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint16)

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False)
        return [np.array(f.ids, np.uint16) for f in found]

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Start of every piece; it ends where the next one starts."""
        spaces = np.flatnonzero(data == 32)
        spaces = spaces[spaces > 0]
        last, second, third = (data[np.maximum(spaces - k, 0)] for k in (1, 2, 3))
        wide = _WIDE_ENDS[last] & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
        starts = np.zeros(len(data), bool)
        starts[1:] = _LETTERS[data[:-1]] & _MARKS[data[1:]]
        starts[spaces[~SPACES[last] & ~wide]] = True
        for added in self._added.finditer(data):
            starts[added.start() + 1:added.end()] = False
        starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        return np.flatnonzero(starts)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in a row, and how many each has.

        Pieces are written into long lines, which cost less than many short texts, and the tokens'
        lengths in bytes tell them apart. A mark has to follow a letter there, so " a" leads it.
        Only the first and last pieces of texts may not fit in a line.
        """
        out: list[np.ndarray] = [np.zeros(0, np.uint16)] * len(starts)
        last = data[ends - 1]
        begin, last = data[starts], data[ends - 1]
        plain = _MARKS[begin] & ~SPACES[last] & ~_WIDE_ENDS[last]
        alone = np.flatnonzero(~plain)
        for number, ids in zip(alone.tolist(), self._encode([data[a:b].tobytes() for a, b in zip(starts[alone], ends[alone])])):
            out[number] = ids
        plain = np.flatnonzero(plain)
        line = np.cumsum(ends[plain] - starts[plain]) // self.LINE_BYTES
        groups = np.split(plain, np.flatnonzero(np.diff(line)) + 1) if len(plain) else []
        led = np.concatenate([np.frombuffer(b" a", np.uint8), data])
        spans = [(np.stack([np.zeros_like(group), starts[group] + 2], 1).ravel(),
                  np.stack([np.where(begin[group] == 32, 0, 2), ends[group] + 2], 1).ravel()) for group in groups]
        found = self._encode([led[expand(low, high)].tobytes() for low, high in spans])
        for group, (low, high), ids in zip(groups, spans, found):
            stops = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum(high - low), "right").tolist()
            for number, first, stop in zip(group.tolist(), stops[::2], stops[1::2]):
                out[number] = ids[first:stop]
        return np.concatenate([np.zeros(0, np.uint16), *out]), np.fromiter(map(len, out), np.int64, len(out))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has. The texts are given as UTF-8 bytes."""
        if len(self._keys) > self.MOST_PIECES or len(self._ids) > self.MOST_IDS:
            self._forget()
        starts = self._cut(data, offsets)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys = SpanHashes(BYTE_SYMBOLS[data]).spans(starts, ends)
        checks = SpanHashes(_CHECK_SYMBOLS[data]).spans(starts, ends)
        own, first, piece = np.unique(keys, return_index=True, return_inverse=True)
        new = np.flatnonzero(~among(own, self._keys))
        ids, lengths = self._learn(data, starts[first[new]], ends[first[new]])
        at = np.searchsorted(self._keys, own[new])
        places = np.cumsum(lengths) - lengths + len(self._ids)
        self._keys, self._checks = np.insert(self._keys, at, own[new]), np.insert(self._checks, at, checks[first[new]])
        self._places, self._lengths = np.insert(self._places, at, places), np.insert(self._lengths, at, lengths)
        self._ids = np.concatenate([self._ids, ids])
        at = np.searchsorted(self._keys, own)[piece]
        bounds = np.searchsorted(starts, offsets)
        if (self._checks[at] != checks).any():  # two pieces share a hash
            whole = self._encode([data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])])
            return np.concatenate([np.zeros(0, np.uint16), *whole]), np.fromiter(map(len, whole), np.int64, len(whole))
        places, lengths = self._places[at], self._lengths[at]
        return (self._ids[expand(places, places + lengths)],
                np.diff(np.concatenate([[0], np.cumsum(lengths)])[bounds]))


@lru_cache(1)
def _encoder(definition: str) -> SpaceEncoder:
    """One per process: tasks that follow each other there know each other's pieces."""
    return SpaceEncoder(definition)


def read_definition(path: str | None = None) -> str:
    """A tokenizer file's text; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def write_tokens(docs: DataFrame, path: str, definition: str, id_column: str = "doc_id",
                 text_column: str = "text", end_id: int = END_ID, shard_ids: int = SHARD_IDS) -> None:
    """Encode all texts and write them to a new folder, in ascending id order over its files.

    ``definition`` is a tokenizer file's text; its vocabulary must be under 65,536. A null or empty
    text has the end id only. Each row of the files is a shard: its documents (``docs``, with
    ``counts`` ids each), the file's number and the ids before it there (``part``, ``before``), the number
    of its ids (``n``), and its ``symbols``, ``rules``, first new symbol and the ids that each new one
    stands for (``lengths``).
    """
    size = Tokenizer.from_str(definition).get_vocab_size()
    if size >= SYMBOLS:
        raise ValueError("the vocabulary doesn't fit in 16 bits")
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    kind = dict(texts.dtypes)["doc"]
    rules = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, part = _encoder(rules.value), 0, TaskContext.get().partitionId()
        names, held, counts, total = [], [], [], 0

        def shard() -> pa.RecordBatch:
            symbols, pairs = compress(np.concatenate(held), size)
            lengths = expansion_lengths(pairs, size)[size:].astype("<u4")
            values = {"part": part, "before": before, "n": total, "counts": np.concatenate(counts), "first_new": size,
                      "symbols": symbols.tobytes(), "rules": pairs.tobytes(), "lengths": lengths.tobytes()}
            docs = pa.concat_arrays(names)
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
                 *[pa.array([values[name]], kind) for name, kind in
                   (("part", pa.int32()), ("before", pa.int64()), ("n", pa.int64()), ("counts", pa.list_(pa.int32())),
                    ("first_new", pa.int32()), ("symbols", pa.binary()), ("rules", pa.binary()), ("lengths", pa.binary()))]],
                ["docs", *values])

        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for start, stop in blocks(offsets, 2_000_000):
                ids, lengths = encoder.encode(data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start])
                names.append(batch["doc"].slice(start, stop - start))
                held.append(np.insert(ids, np.cumsum(lengths), end_id))
                counts.append(lengths + 1)
                total += len(held[-1])
                if total >= shard_ids:
                    yield shard()
                    before, total, names, held, counts = before + total, 0, [], [], []
        if held:
            yield shard()

    (texts.repartitionByRange("doc").sortWithinPartitions("doc")
     .mapInArrow(run, f"docs array<{kind}>, part int, before long, n long, counts array<int>, first_new int, "
                      "symbols binary, rules binary, lengths binary").write.parquet(path))


def _with_first(shards: DataFrame) -> DataFrame:
    """Add ``first``, the number of ids in all shards before."""
    # One row per file: few enough to number in one task and to send everywhere.
    starts = shards.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("skipped"))
    return shards.join(F.broadcast(starts), "part").withColumn("first", F.col("before") + F.col("skipped")).drop("skipped")


def _decoded(shard: dict[str, pa.Scalar], start: int = 0, count: int | None = None) -> np.ndarray:
    """Ids of a shard from place ``start`` on, as little-endian unsigned 32-bit integers."""
    symbols, first_new = np.frombuffer(shard["symbols"].as_py(), np.uint16), shard["first_new"].as_py()
    lengths = np.append(np.ones(first_new, np.int64), np.frombuffer(shard["lengths"].as_py(), "<u4"))
    return read_range(symbols, np.frombuffer(shard["rules"].as_py(), np.uint32), lengths, first_new, start, count).astype("<u4")


def read_span(spark: SparkSession, path: str, start: int, count: int) -> DataFrame:
    """The ids from place ``start`` of the corpus on, at most ``count``: rows (``start``, ``ids``), one for each shard
    that holds some of them. Other shards aren't decoded, and of files without such shards only their sizes are read.
    """
    shards = spark.read.parquet(path)
    wanted = _with_first(shards.select("part", "before", "n")).where(
        (F.col("first") < start + count) & (F.col("first") + F.col("n") > start)).drop("n")
    low, high = wanted.agg(F.min("part"), F.max("part")).first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch[name][row] for name in batch.schema.names}
                first = shard["first"].as_py()
                from_, to = max(start, first), start + count
                yield pa.RecordBatch.from_arrays(
                    [pa.array([from_]), pa.array([_decoded(shard, from_ - first, to - from_).tobytes()])], ["start", "ids"])

    return (shards.where(F.col("part").between(F.lit(low), F.lit(high))).join(wanted, ["part", "before"])
            .select("first", "first_new", "symbols", "rules", "lengths").mapInArrow(run, "start long, ids binary"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Rows (``doc``, ``start``, ``ids``) from such a folder.

    ``start`` is the number of ids of all documents before, and ``ids`` are little-endian unsigned
    32-bit integers.
    """
    shards = spark.read.parquet(path)
    kind = shards.schema["docs"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = {name: batch[name][row] for name in batch.schema.names}
                ids = _decoded(get)
                places = np.concatenate([[0], np.cumsum(get["counts"].values.to_numpy())])
                yield pa.RecordBatch.from_arrays(
                    [get["docs"].values, pa.array(places[:-1] + get["first"].as_py()),
                     pa.Array.from_buffers(pa.binary(), len(places) - 1, [
                         None, pa.py_buffer((places * 4).astype(np.int32)), pa.py_buffer(ids)])],
                    ["doc", "start", "ids"])

    return _with_first(shards).mapInArrow(run, f"doc {kind}, start long, ids binary")
