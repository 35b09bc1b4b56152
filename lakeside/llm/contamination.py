"""Find test passages in training documents, also with some words replaced.

Spaced seeds: a mask picks six of eight neighbouring words and ignores the others, so a hash of
the picked words survives a replaced word in between. Any run of 13 words with two replaced, or
of 8 to 12 words with one replaced, agrees with the original under one of the three masks. Every
position of the documents is looked up among the seeds of the test passages, and around each hit
the words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeside.llm.identity import with_key, without
from lakeside.llm.text_arrays import Wording, blocks, matches, mix, text_bytes

MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 4, 6, 7), (0, 1, 3, 5, 6, 7))
#: Words that are compared at once, and how many of them may differ. Shorter passages are compared
#: whole with one replaced word; those under SHORTEST are too common to tell anything.
RUN, REPLACED, SHORTEST = 13, 2, 8
#: Test passages are searched for in blocks of this many characters, which bounds what is broadcast.
BLOCK_CHARS = 20_000_000

_FACTORS = mix(np.arange(301, 309, dtype=np.uint64)) | np.uint64(1)


def seeds(words: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask the hashes of the words it picks, by the first word's place."""
    for number, mask in enumerate(MASKS):
        count = max(0, len(words) - mask[-1])
        total = np.full(count, number, np.uint64)
        for factor, place in zip(_FACTORS, mask):
            total += words[place:place + count] * factor
        yield mix(total)


class Passages:
    """Test passages with the seeds of all their places, in order of hash."""

    def __init__(self, texts: list[str]):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        self.wording = Wording(data, offsets)
        hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for mask, found in zip(MASKS, seeds(self.wording.words)):
            first = np.arange(len(found))
            inside = self.wording.text[first] == self.wording.text[first + mask[-1]] if len(found) else []
            hashes.append(found[inside])
            places.append(first[inside])
        order = np.argsort(np.concatenate(hashes), kind="stable")
        self.hashes, self.places = np.concatenate(hashes)[order], np.concatenate(places)[order]

    def overlaps(self, texts: Wording) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, passage, first word, words, equal words) for each passage found in a text."""
        at, to = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for found in seeds(texts.words):
            places, seed = matches(found, self.hashes)
            at.append(places)
            to.append(self.places[seed])
        at, to = np.concatenate(at), np.concatenate(to)
        item = self.wording.text[to]
        # A hit says on which diagonal the passage would lie; many hits say the same.
        lines = np.unique(np.stack([texts.text[at], item, at - (to - self.wording.bounds[item])]), axis=1)
        for text, item, start in lines.T.tolist():
            own = self.wording.words[self.wording.bounds[item]:self.wording.bounds[item + 1]]
            low, high = max(start, texts.bounds[text]), min(start + len(own), texts.bounds[text + 1])
            same = texts.words[low:high] == own[low - start:high - start]
            run = min(RUN, len(own))
            if len(own) < SHORTEST or len(same) < run:
                continue
            sums = np.concatenate([[0], np.cumsum(same)])
            good = np.flatnonzero(sums[run:] - sums[:-run] >= run - (REPLACED if run == RUN else 1))
            if len(good):
                first, last = int(good[0]), int(good[-1]) + run
                yield text, item, low + first - int(texts.bounds[text]), last - first, int(sums[last] - sums[first])


def find_passages(docs: DataFrame, tests: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Rows (``doc``, ``item``, ``first_word``, ``n_words``, ``n_equal``): which document holds which passage.

    Case and punctuation don't count. A run of 13 words with up to two replaced is an overlap; the
    row gives the stretch from the first to the last such run. A document that holds a passage
    twice has two rows. Null and empty texts on either side match nothing, and neither do tests of
    fewer than ``SHORTEST`` words, which also turn up in clean texts. The documents are read
    once for each block of tests, and never shuffled.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    items = tests.select(F.col(item_column).alias("item"), F.col(item_text_column).cast("string").alias("text"))
    items = items.where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = size // BLOCK_CHARS + 1
    kinds = dict(texts.dtypes)["doc"], dict(items.dtypes)["item"]
    out = None
    for number in range(count):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == number).toArrow()
        found = texts.mapInArrow(_searcher(docs, block), "doc {}, item {}, first_word int, n_words int, n_equal int"
                                 .format(*kinds))
        out = found if out is None else out.unionByName(found)
    return out


def _searcher(docs: DataFrame, block: pa.Table):
    shared = docs.sparkSession.sparkContext.broadcast(
        (Passages(block["text"].to_pylist()), block["item"].combine_chunks()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, names = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for start, stop in blocks(offsets, 2_000_000):
                low, high = offsets[start], offsets[stop]
                found = list(passages.overlaps(Wording(data[low:high], offsets[start:stop + 1] - low)))
                if found:
                    text, item, *rest = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc"].slice(start).take(pa.array(text)), names.take(pa.array(item)),
                         *[pa.array(x, pa.int32()) for x in rest]],
                        ["doc", "item", "first_word", "n_words", "n_equal"])

    return run


def drop_contaminated(docs: DataFrame, tests: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The documents that hold none of the test passages. Columns stay as they are.

    Different texts under one id are documents of their own.
    """
    keyed = with_key(docs, id_column, text_column)
    found = find_passages(keyed, tests, "key", "text").select(F.col("doc").alias("gone")).distinct()
    return without(keyed, found).select("row.*")
