"""Cut byte strings that also stand elsewhere in the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeside.llm.repeats import Block, Scheme, repeats

MIN_BYTES = 200


def _kept_bytes(block: Block, covered: np.ndarray) -> dict:
    bounds = block.bounds
    before = np.concatenate([[0], np.cumsum(covered)])[bounds]
    first = covered.copy()
    first[1:] &= ~covered[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[heads] = covered[heads]  # a run ends with its document
    spans = np.concatenate([[0], np.cumsum(first)])[bounds]
    kept = (bounds - before).astype(np.int32)
    texts = pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                  [None, pa.py_buffer(kept), pa.py_buffer(block.data[~covered])])
    return {"content": texts, "n_bytes": pa.array(np.diff(bounds).astype(np.int64)),
            "n_removed": pa.array(np.diff(before).astype(np.int64)),
            "n_spans": pa.array(np.diff(spans).astype(np.int64))}


def drop_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte that lies in a string of ``min_bytes`` bytes found anywhere else too.

    Returns one row per document: ``doc``, ``content`` (the kept UTF-8 bytes; a cut may fall
    inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of runs removed.
    Overlapping repeats count, also within one document. A null text has no bytes.
    """
    scheme = Scheme("byte", min_bytes, max(1, min_bytes // 5))
    return repeats(docs, id_column, text_column, scheme, _kept_bytes,
                   "content binary, n_bytes long, n_removed long, n_spans long")
