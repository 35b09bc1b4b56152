"""Find license texts and notices in documents, also reworded ones, with coverage and place.

Templates are indexed by winnowed fingerprints: of every few neighbouring hashes of three words,
the smallest. A document's own winnowed fingerprints are looked up there, and each hit says which
template may lie where. The words are then aligned in a band around that place, so inserted, left
out and replaced words cost only themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeside.llm.license_texts import TEMPLATES
from lakeside.llm.text_arrays import SpanHashes, Wording, blocks, matches, text_bytes

#: A run of GRAM + WINNOW - 1 equal words always shares a fingerprint.
GRAM, WINNOW = 3, 3
#: Least share of a template's words that must be found in order.
COVERAGE = 0.8
#: How many words an alignment may drift from the hit, for each word of the template, and at least.
BAND_SHARE, BAND = 0.1, 4


def winnow(texts: Wording) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the winnowed fingerprints of some texts."""
    grams = SpanHashes(texts.words).windows(GRAM)
    if not len(grams):
        return np.zeros(0, np.int64), grams
    first = np.arange(len(grams))
    own = texts.text[first] == texts.text[first + GRAM - 1]
    grams = np.where(own, grams, np.uint64(2**64 - 1))  # never the smallest
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(grams, np.full(WINNOW - 1, 2**64 - 1, np.uint64)), WINNOW)
    places = np.unique(first + windows.argmin(1))
    places = places[places < len(grams)]
    return places[own[places]], grams[places[own[places]]]


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Equal words of the best alignment, and the first and last such word of ``words`` (end exclusive).

    Word ``i`` of the template may meet words ``i + shift - band`` to ``i + shift + band``. Row by
    row, each cell holds the most equal words so far and where that alignment began.
    """
    width = 2 * band + 1
    best = np.zeros(width + 1, np.int64)  # count * 2**32 - start, so that the later start wins a tie
    top, end = 0, 0
    for i, word in enumerate(template):
        place = np.arange(i + shift - band, i + shift + band + 1)
        inside = (place >= 0) & (place < len(words))
        same = inside & (words[np.clip(place, 0, len(words) - 1)] == word)
        begun = np.where(best[:-1] > 0, best[:-1], (1 << 31) - place)
        taken = np.where(same, begun + 2**32, 0)
        row = np.maximum(taken, best[1:])  # leave out the template's word
        row = np.maximum.accumulate(row)  # leave out words of the text
        if len(taken) and taken.max() > top:
            top = int(taken.max())
            end = int(place[taken.argmax()]) + 1
        best = np.append(row, 0)
    count = top >> 32
    return count, (1 << 31) - (top & (2**32 - 1)) if count else 0, end


@lru_cache(1)
def _index() -> tuple[Wording, np.ndarray, np.ndarray]:
    texts = Wording(*text_bytes(pa.array([text for _, text in TEMPLATES])))
    places, hashes = winnow(texts)
    order = np.argsort(hashes, kind="stable")
    return texts, places[order], hashes[order]


def scan(texts: Wording) -> Iterator[tuple[int, str, float, int, int]]:
    """(text, license, coverage, first byte, end) of every license found, one for each place."""
    index, template_places, template_hashes = _index()
    places, hashes = winnow(texts)
    at, to = matches(hashes, template_hashes)
    places = places[at]
    item = index.text[template_places[to]]
    start = places - (template_places[to] - index.bounds[item])
    found: dict[int, list[tuple[int, float, int, int, str]]] = {}
    near: dict[tuple[int, int], int] = {}
    for text, which, begin in np.unique(np.stack([texts.text[places], item, start]), axis=1).T.tolist():
        words = index.words[index.bounds[which]:index.bounds[which + 1]]
        band = max(BAND, int(BAND_SHARE * len(words))) if len(words) > 12 else 1
        if near.get((text, which), -10**9) >= begin - band:
            continue  # the alignment around the last hit covers this one
        low = max(int(texts.bounds[text]), begin - band)
        high = min(int(texts.bounds[text + 1]), begin + len(words) + band)
        count, first, end = align(words, texts.words[low:high], begin - low, band)
        if count >= COVERAGE * len(words):
            near[text, which] = begin
            found.setdefault(text, []).append((count, count / len(words), low + first, low + end, TEMPLATES[which][0]))
    for text, spans in found.items():
        taken: list[tuple[int, int]] = []
        for count, share, first, end, name in sorted(spans, key=lambda s: (-s[0], -s[1], s[2], s[4])):
            if all(end <= a or first >= b for a, b in taken):  # a notice inside a longer text is part of it
                taken.append((first, end))
                yield text, name, share, int(texts.starts[first]), int(texts.ends[end - 1])


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (``doc``, ``license``, ``coverage``, ``start``, ``end``) for every license in a document.

    ``coverage`` is the share of the template's words found in order, at least 0.8; ``start`` and
    ``end`` are character offsets. Case and punctuation don't count. Where several templates fit
    one place, the one with most equal words is reported. Null and empty texts have none.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for begin, stop in blocks(offsets, 2_000_000):
                own, places = data[offsets[begin]:offsets[stop]], offsets[begin:stop + 1] - offsets[begin]
                rows = list(scan(Wording(own, places)))
                if rows:
                    text, name, share, first, end = zip(*rows)
                    # Characters are the bytes that don't continue one.
                    chars = [[int(np.count_nonzero((own[places[t]:x] & 0xC0) != 0x80)) for t, x in zip(text, side)]
                             for side in (first, end)]
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc"].slice(begin).take(pa.array(text)), pa.array(name), pa.array(share),
                         *[pa.array(side, pa.int32()) for side in chars]],
                        ["doc", "license", "coverage", "start", "end"])

    return texts.mapInArrow(run, f"doc {dict(texts.dtypes)['doc']}, license string, coverage double, "
                                 "start int, end int")
