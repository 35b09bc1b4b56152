"""Byte-pair encoding of whole texts by speculation: propose the longest tokens, then verify.

A merge list cuts a word into tokens one merge at a time. Most words need no merging at all: the
longest vocabulary entries that fit from the left are proposed, and the proposal is right exactly
if no two neighbouring tokens would have been joined across their border. That test is made for
all pairs of a batch at once. Only words that fail it are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeside.llm.text_arrays import blocks, text_bytes

NEVER = 1 << 40
BATCH_CHARS = 2_000_000


class Merges:
    """A vocabulary with its merges, and what can be told about two tokens side by side."""

    def __init__(self, model: dict):
        self.ids, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left = np.array([self.ids[a] for a, _ in pairs], np.int64)
        right = np.array([self.ids[b] for _, b in pairs], np.int64)
        # The suffix marks the last part only, so joined parts are simply written together.
        made = np.array([self.ids[a + b] for a, b in pairs], np.int64)
        size = max(self.ids.values()) + 1
        self.size = size
        self.ranks = {(a, b): (rank, c) for rank, (a, b, c) in
                      enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}
        self.rank = np.full(size, -1, np.int64)  # -1: a single character, there from the start
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.rank[made], self.left[made], self.right[made] = np.arange(len(pairs)), left, right
        keys = left * size + right
        order = np.argsort(keys)
        self._keys, self._key_ranks = keys[order], order
        #: The test needs one way to make each token, from parts that are made before it.
        self.regular = len(np.unique(made)) == len(made) and bool(
            np.all(np.maximum(self.rank[left], self.rank[right]) < np.arange(len(pairs))))
        sound = np.ones(size, bool)
        sound[made] = ~self.clash(left, right, np.arange(len(pairs)))
        for token, a, b in zip(made.tolist(), left.tolist(), right.tolist()):
            sound[token] &= sound[a] and sound[b]
        #: Tokens that their own text is cut into; only these are proposed.
        self.proposed = {text: number for text, number in self.ids.items() if sound[number]}
        #: The length of the longest token that begins with two given characters.
        self.longest: dict[str, int] = {}
        for text in self.proposed:
            self.longest[text[:2]] = max(self.longest.get(text[:2], 0), len(text))

    def _pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.full(len(a), NEVER)
        keys = a * self.size + b
        places = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[places] == keys, self._key_ranks[places], NEVER)

    def clash(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merging would join something across the border of tokens ``a`` and ``b``.

        Goes back in time from the finished tokens. Of the parts at the border the one made later
        is taken apart, until both are characters. Parts are joined if their merge comes before
        either is used up; a merge of equal rank to the right comes later than one at the border.
        ``until`` ends the time that is looked at.
        """
        a, b = a.copy(), b.copy()
        a_used = np.broadcast_to(np.asarray(until, np.int64), a.shape).copy()
        b_used = np.where(a_used == NEVER, NEVER, a_used - 1)
        clashes, live = np.zeros(len(a), bool), np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            rank = self._pair_ranks(x, y)
            clashes[live] = (rank < a_used[live]) & (rank <= b_used[live])
            x_rank, y_rank = self.rank[x], self.rank[y]
            open_ = ~clashes[live] & (np.maximum(x_rank, y_rank) >= 0)
            first = x_rank >= y_rank
            split = live[open_ & first]
            a_used[split], a[split] = self.rank[a[split]], self.right[a[split]]
            split = live[open_ & ~first]
            b_used[split], b[split] = self.rank[b[split]], self.left[b[split]]
            live = live[open_]
        return clashes

    def propose(self, word: str) -> list[int] | None:
        """The longest tokens that fit, from left to right; None if there is no such cut."""
        whole = self.proposed.get(word + self.suffix)
        if whole is not None:
            return [whole]
        out, at, end, known, longest = [], 0, len(word), self.proposed, self.longest
        while at < end:
            reach = at + longest.get(word[at:at + 2], 1)
            if end <= reach and (last := known.get(word[at:] + self.suffix)) is not None:
                out.append(last)
                return out
            for stop in range(min(end - bool(self.suffix), reach), at, -1):
                if (token := known.get(word[at:stop])) is not None:
                    out.append(token)
                    at = stop
                    break
            else:
                last = known.get(word[at:] + self.suffix)
                return None if last is None else [*out, last]
        return out

    def merge(self, word: str) -> list[int]:
        """The exact result, merge by merge, the first in the list always next."""
        parts = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.suffix]]
        if len(parts) > 64:
            return self._merge_long(parts)
        get, none = self.ranks.get, (NEVER, 0)
        next_ = [get(pair, none) for pair in zip(parts, parts[1:])]
        while next_ and (best := min(next_))[0] < NEVER:
            i = next_.index(best)
            parts[i:i + 2] = [best[1]]
            del next_[i]
            if i:
                next_[i - 1] = get((parts[i - 1], best[1]), none)
            if i < len(next_):
                next_[i] = get((best[1], parts[i + 1]), none)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same with a queue, in time of n log n."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        ranks, end = self.ranks, len(parts)
        queue = [(*found, i, parts[i], parts[i + 1]) for i in range(end - 1)
                 if (found := ranks.get((parts[i], parts[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, made, i, a, b = heapq.heappop(queue)
            j = after[i]
            if parts[i] != a or j == end or parts[j] != b:
                continue  # one of the two was used up before
            parts[i], parts[j] = made, -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
                if found := ranks.get((made, parts[after[i]])):
                    heapq.heappush(queue, (*found, i, made, parts[after[i]]))
            if before[i] >= 0 and (found := ranks.get((parts[before[i]], made))):
                heapq.heappush(queue, (*found, before[i], parts[before[i]], made))
        return [p for p in parts if p >= 0]

    def encode(self, words: list[str]) -> list[list[int]]:
        """The tokens of many words: all proposals are tested together, and what fails is merged."""
        found = [self.propose(word) if self.regular else None for word in words]
        lengths = np.array([len(f or ()) for f in found], np.int64)
        flat = np.array([t for f in found if f for t in f], np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        border = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(flat[border] * self.size + flat[border + 1], return_inverse=True)
        wrong = set(owner[border[self.clash(pairs // self.size, pairs % self.size)[where]]].tolist())
        return [self.merge(word) if f is None or i in wrong else f for i, (word, f) in enumerate(zip(words, found))]


class WordEncoder:
    """Encodes texts with the rules of a tokenizer file, remembering every piece between spaces.

    White space ends a word whatever stands around it, so texts are cut at ASCII white space first,
    and each distinct piece is normalized, split and encoded once. The memory is emptied when it
    has grown large.
    """

    MOST_PIECES, MOST_WORDS = 500_000, 700_000

    def __init__(self, definition: str):
        rules = json.loads(definition)
        self.merges = Merges(rules["model"])
        tokenizer = Tokenizer.from_str(definition)
        self._normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self._marks = re.compile("|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) or "(?!)")
        size = max(self.merges.size, *self._special.values()) + 1
        self._bytes = [number.to_bytes(4, "little") for number in range(size)]
        self._pieces: dict[bytes, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _words_of(self, pieces: list[str]) -> list[list[str]]:
        """The words of each piece. All pieces are normalized and split together."""
        line = self._normalize(" ".join(pieces))
        parts = line.split(" ")
        if len(parts) != len(pieces):  # other white space in a piece
            return [[word for word, _ in self._split(self._normalize(piece))] for piece in pieces]
        out: list[list[str]] = [[] for _ in pieces]
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
        found = self._split(line)
        owners = np.searchsorted(ends, np.fromiter((at for _, (at, _) in found), np.int64, len(found)), "right")
        for owner, (word, _) in zip(owners.tolist(), found):
            out[owner].append(word)
        return out

    def _learn(self, pieces: list[bytes]) -> None:
        parts: list[tuple[bytes, list[str | int]]] = []
        plain, odd = [], []
        for piece in pieces:
            text = piece.decode()
            (odd if self._marks.search(text) or not text.isascii() and re.search(r"\s", text) else plain).append(
                (piece, text))
        for start in range(0, len(plain), 1000):
            some = plain[start:start + 1000]
            parts += zip((piece for piece, _ in some), self._words_of([text for _, text in some]))
        for piece, text in odd:
            own: list[str | int] = []
            at = 0
            for mark in [*self._marks.finditer(text), None]:
                own += [word for word, _ in self._split(self._normalize(text[at:mark and mark.start()]))]
                if mark:
                    own.append(self._special[mark[0]])
                    at = mark.end()
            parts.append((piece, own))
        new = list({word for _, part in parts for word in part if isinstance(word, str)} - self._words.keys())
        known, single = self._words, self._bytes.__getitem__
        for word, ids in zip(new, self.merges.encode(new)):
            known[word] = b"".join(map(single, ids))
        for piece, part in parts:
            self._pieces[piece] = b"".join([known[w] if isinstance(w, str) else single(w) for w in part])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        cut = [text.split() for text in texts]
        if len(self._pieces) > self.MOST_PIECES:
            self._pieces.clear()
        if len(self._words) > self.MOST_WORDS:
            self._words.clear()
        new: set[bytes] = set()
        new.update(*cut)
        self._learn(list(new - self._pieces.keys()))
        return [b"".join(map(self._pieces.__getitem__, pieces)) for pieces in cut]


@lru_cache(1)
def _encoder(definition: str) -> WordEncoder:
    """One per process: tasks that follow each other there know each other's pieces."""
    return WordEncoder(definition)


def read_definition(path: str | None = None) -> str:
    """A tokenizer file's text; by default word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _in_parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about BATCH_CHARS bytes, so that long texts don't pile up."""
    _, offsets = text_bytes(batch[column])
    for start, stop in blocks(offsets, BATCH_CHARS):
        yield batch.slice(start, stop - start)


def encode(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (``doc``, ``ids``): each text's token ids as little-endian unsigned 32-bit integers.

    ``definition`` is the text of a tokenizer file with a BPE model. Ids are those of the
    tokenizers library without added special tokens; ones written in the text count. A null or
    empty text has no ids.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    rules = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rules.value)
        for batch in batches:
            for part in _in_parts(batch, "text"):
                ids = encoder.encode([text or b"" for text in part["text"].cast(pa.binary()).to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc"], pa.array(ids, pa.binary())], ["doc", "ids"])

    return texts.mapInArrow(run, f"doc {dict(texts.dtypes)['doc']}, ids binary")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``text`` to rows (``doc``, ``ids``): the tokens' own text with a space between them.

    That is how the library decodes for a tokenizer file that names no decoder.
    """
    if json.loads(definition).get("decoder"):
        raise ValueError("only tokenizer files without a decoder are supported")
    rules = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = json.loads(rules.value)
        known = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts["added_tokens"]}
        tokens = [""] * (max(known.values()) + 1)
        for token, number in known.items():
            tokens[number] = token
        for batch in batches:
            for part in _in_parts(batch, "ids"):
                texts = [" ".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
                         for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc"], part["ids"], pa.array(texts, pa.string())],
                                                 ["doc", "ids", "text"])

    return encoded.select("doc", "ids").mapInArrow(run, f"doc {dict(encoded.dtypes)['doc']}, ids binary, text string")
