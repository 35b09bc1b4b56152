"""Cut passages of many words that also stand elsewhere in the corpus."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeside.llm.repeats import Block, Scheme, repeats

MIN_WORDS = 35


def _kept_words(block: Block, covered: np.ndarray) -> dict:
    content, bounds, texts = block.data.tobytes(), block.bounds, []
    removed = np.concatenate([[0], np.cumsum(covered)])[bounds]
    removed = removed[1:] - removed[:-1]
    for doc in range(len(bounds) - 1):
        words = content[block.offsets[doc]:block.offsets[doc + 1]].split()
        if removed[doc]:
            words = compress(words, ~covered[bounds[doc]:bounds[doc + 1]])
        texts.append(b" ".join(words))
    return {"text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_words": pa.array(np.diff(bounds).astype(np.int64)), "n_removed": pa.array(removed.astype(np.int64))}


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every word that lies in a run of ``min_words`` words found anywhere else too.

    Returns one row per document: ``doc``, ``text`` (the kept words, one space between them),
    ``n_words`` and ``n_removed``. All copies of a passage go, also two in one document. Runs are
    judged on the input, not on what is left. A null text has no words; equal ids stay apart.
    """
    scheme = Scheme("word", min_words, max(1, min_words // 3))
    return repeats(docs, id_column, text_column, scheme, _kept_words,
                   "text string, n_words long, n_removed long")
