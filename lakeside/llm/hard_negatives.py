"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products. All rows are compared with a set of anchors in the way of LEMP (Teflioudi et al.,
"LEMP: Fast retrieval of large entries in a matrix product"): rows come by falling length, a few thousand
at a time. For an anchor, the length of such a bucket and the score it still needs give the least cosine,
and that gives a feasible range for the value of each coordinate. The ranges of the anchor's largest
coordinates are looked up in sorted lists of the bucket; only rows that lie in all of them are scored.
Where the ranges hold most of a bucket, all of it is scored at once.

Rows and anchors are dealt into slots. Every slot streams its rows past one block of anchors, so memory holds
a block of anchors with their best rows so far, and one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeside.session import scratch_root

#: Rows that one slot streams, and at least so many slots; anchors that a slot holds.
SLOT_ROWS, LEAST_SLOTS, BLOCK_ANCHORS = 500_000, 12, 20_000
#: Coordinates of an anchor whose ranges are looked up, and the share of a bucket above which they don't pay.
FOCUS, USEFUL = 4, 0.3
#: Anchors that are scored at once.
TOGETHER = 512
#: Up to here doubles hold every integer.
EXACT = 2.0**53


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and end of each run of equal values."""
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return first, np.append(first[1:], len(values))


def _vectors(column: pa.Array, scale: int, width: int = 0) -> np.ndarray:
    """Rows of scaled whole numbers; shorter vectors are filled with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(width, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(scale * column.flatten().to_numpy().astype(np.float64))
    return out


def feasible(focus: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Between which values a coordinate of a unit vector must lie for it to reach a cosine with an anchor.

    ``focus`` is the anchor's own value there: the two vectors' angles to the axis differ at most by the angle
    between them.
    """
    own, reach = np.arccos(np.clip(focus, -1, 1)), np.arccos(np.clip(cosine, -1, 1))
    return (np.cos(np.minimum(own + reach, np.pi)) - 1e-9, np.cos(np.maximum(own - reach, 0)) + 1e-9)


class Bucket:
    """Rows of similar length with a sorted list of values for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max(initial=0)
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.lists = np.take_along_axis(self.unit, self.order, axis=0)

    def candidates(self, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of anchors and rows that may reach each anchor's ``least`` score: (some anchors, some rows)."""
        lengths = np.linalg.norm(anchors, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            # A score below zero is reached by any row, whatever its length.
            cosine = np.where(least > 0, least / (lengths * self.longest), -1.0)
        able = np.flatnonzero(cosine <= 1 + 1e-9)
        unit = anchors[able] / np.maximum(lengths[able], 1e-300)[:, None]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        low, high = feasible(np.take_along_axis(unit, focus, axis=1), cosine[able][:, None])
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for coordinate in np.unique(focus):
            at = focus == coordinate
            first[at] = np.searchsorted(self.lists[:, coordinate], low[at], "left")
            last[at] = np.searchsorted(self.lists[:, coordinate], high[at], "right")
        held = last - first
        narrow = held.min(axis=1, initial=len(self.ids)) < USEFUL * len(self.ids)
        if not narrow.all():
            yield able[~narrow], np.arange(len(self.ids))
        for at in np.flatnonzero(narrow):
            shortest = held[at].argmin()
            rows = self.order[first[at, shortest]:last[at, shortest], focus[at, shortest]]
            values = self.unit[rows][:, focus[at]]
            yield able[at:at + 1], rows[((values >= low[at]) & (values <= high[at])).all(axis=1)]


class Best:
    """For each range of scores of each anchor, the first ``count`` rows found so far."""

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int):
        self.low, self.high, self.count = low, high, count  # anchors x ranges
        self.least = low.copy()  # what a row must reach to get into the list
        self.range, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores (anchors x rows) of some rows; NaN stands for rows that don't count."""
        found = [(self.range, self.score, self.id)]
        for k in range(self.low.shape[1]):
            at, row = np.nonzero((scores >= self.least[anchors, k, None]) & (scores <= self.high[anchors, k, None]))
            found.append((anchors[at] * self.low.shape[1] + k, scores[at, row], ids[row]))
        if not sum(len(part[0]) for part in found[1:]):
            return
        which, score, row = (np.concatenate(parts) for parts in zip(*found))
        order = np.lexsort((row, -score, which))
        which, score, row = which[order], score[order], row[order]
        first, end = runs(which)
        rank = np.arange(len(which)) - np.repeat(first, end - first)
        full = rank == self.count - 1
        self.least.reshape(-1)[which[full]] = score[full]
        kept = rank < self.count
        self.range, self.score, self.id = which[kept], score[kept], row[kept]


def _search(rows: DataFrame, anchors: DataFrame, slots: int, blocks: int, scale: int, count: int,
            same_label: bool) -> DataFrame:
    """Rows (``anchor``, ``range``, ``id``, ``score``): the first ``count`` rows for each range of an anchor.

    ``anchors`` has the columns of ``rows`` (``id``, ``label``, ``vector``) and ``ranges``, the least and
    greatest score of each range. Equal scores go by id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, held, best = None, [], None
        for batch in batches:
            slot_of = batch["slot"].to_numpy()
            for begin, end in zip(*runs(slot_of)):
                part = batch.slice(begin, end - begin)
                if slot_of[begin] != slot:
                    yield from _results(best, held)
                    slot, held, best = slot_of[begin], [], None
                split = int(pc.sum(pc.is_valid(part["ranges"])).as_py() or 0)  # anchors come first
                if split:
                    held.append(part.slice(0, split))
                part = part.slice(split)
                if not held or not len(part):
                    continue
                if best is None:
                    held = [pa.Table.from_batches(held).combine_chunks()]
                    table = held[0]
                    labels, vectors = table["label"].combine_chunks(), _vectors(table["vector"].combine_chunks(), scale)
                    limits = table["ranges"].combine_chunks()
                    widest = int(limits.value_lengths().to_numpy().max())
                    low, high = np.full((2, len(table), widest), np.inf)  # ranges that hold nothing
                    filled = np.arange(widest) < limits.value_lengths().to_numpy()[:, None]
                    low[filled], high[filled] = (limits.flatten().field(side).to_numpy() for side in ("low", "high"))
                    best, names = Best(low, high, count), pc.unique(labels)
                    own, codes = table["id"].to_numpy(), pc.index_in(labels, names).to_numpy()
                found = _vectors(part["vector"], scale, vectors.shape[1])
                if found.shape[1] > vectors.shape[1]:
                    vectors = np.pad(vectors, ((0, 0), (0, found.shape[1] - vectors.shape[1])))
                bucket = Bucket(part["id"].to_numpy(), pc.fill_null(pc.index_in(part["label"], names), -1).to_numpy(), found)
                if bucket.longest * np.linalg.norm(vectors, axis=1).max() >= EXACT:
                    raise ValueError("vectors are too long: scores must stay below 2**53")
                for start in range(0, len(vectors), TOGETHER):
                    for some, at in bucket.candidates(vectors[start:start + TOGETHER],
                                                      best.least[start:start + TOGETHER].min(axis=1)):
                        some = some + start
                        scores = vectors[some] @ bucket.vectors[at].T
                        alike = codes[some][:, None] == bucket.labels[at]
                        wanted = alike & (own[some][:, None] != bucket.ids[at]) if same_label else ~alike
                        best.add(some, np.where(wanted, scores, np.nan), bucket.ids[at])
        yield from _results(best, held)

    def _results(best: Best | None, held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        if best is not None and len(best.id):
            anchor, number = np.divmod(best.range, best.low.shape[1])
            yield pa.RecordBatch.from_arrays(
                [held[0]["id"].combine_chunks().take(pa.array(anchor)), pa.array(number.astype(np.int32)),
                 pa.array(best.id), pa.array(best.score.astype(np.int64))], ["anchor", "range", "id", "score"])

    # A slot is one share of the rows with one block of the anchors.
    share, block = F.pmod(F.xxhash64("id"), F.lit(slots)), F.pmod(F.xxhash64("id"), F.lit(blocks))
    dealt = rows.select("id", "label", "vector", F.lit(None).cast(dict(anchors.dtypes)["ranges"]).alias("ranges"),
                        F.explode(F.sequence(share, share + slots * (blocks - 1), F.lit(slots).cast("long"))).alias("slot"))
    dealt = dealt.unionByName(anchors.select(
        "id", "label", "vector", "ranges", F.explode(F.sequence(slots * block, slots * block + slots - 1)).alias("slot")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    found = (dealt.repartition(slots * blocks, "slot")
             .sortWithinPartitions("slot", F.col("ranges").isNull(), length.desc())
             .mapInArrow(run, "anchor long, range int, id long, score long"))
    first = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)


def mine(rows: DataFrame, anchors: Column, id_column: str = "vec_id", vector_column: str = "embedding",
         label_column: str = "label", positives: int = 5, negatives: int = 10,
         band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives for the rows where ``anchors`` holds, searched among all rows.

    A row's score is its inner product with the anchor, both with components ``floor(scale * x)``. An anchor's
    positives are the ``positives`` other rows of its label with the highest scores. Its hard negatives for a
    positive are the ``negatives`` highest-scoring rows of other labels whose score is between ``band`` percent
    of the positive's. Equal scores go by id. Returned are ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a vector take no part, nor do vectors with null, NaN or infinite components.
    Shorter vectors count as filled with zeros. Repeated rows count once; of different rows under one id, the one
    with the smallest label and vector counts. An anchor without positives or negatives gives no rows.
    Scores must stay below 2**53, otherwise the job fails. Other columns don't matter.
    """
    scratch_root(rows.sparkSession)
    label, vector = F.col(f"`{label_column}`"), F.col(f"`{vector_column}`")
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    chosen = (rows.select(F.col(f"`{id_column}`").cast("long").alias("id"), anchors.alias("anchor"),
                          label.alias("label"), vector.alias("vector"))
              .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
              .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
              .select("id", "row.*").checkpoint())
    counts = chosen.agg(F.count("*"), F.count_if("anchor")).first()
    slots, blocks = max(LEAST_SLOTS, -(-counts[0] // SLOT_ROWS)), max(1, -(-counts[1] // BLOCK_ANCHORS))
    asked = chosen.where("anchor").select("id", "label", "vector")

    def span(low: Column, high: Column) -> Column:
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))

    anywhere = F.array(span(F.lit(-EXACT), F.lit(EXACT)))
    best = _search(chosen, asked.withColumn("ranges", anywhere), slots, blocks, scale, positives, True)
    # A score below zero leaves no room between its shares.
    best = (best.where("score >= 0").groupBy("anchor")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")).checkpoint())
    low, high = (lambda p: p["score"] * band[0]), (lambda p: p["score"] * band[1])
    bands = F.transform("positives", lambda p: span((low(p) + F.pmod(-low(p), F.lit(100))) / 100,
                                                    (high(p) - F.pmod(high(p), F.lit(100))) / 100))
    ranged = asked.join(best, asked["id"] == best["anchor"]).select("id", "label", "vector", bands.alias("ranges"))
    found = _search(chosen, ranged, slots, blocks, scale, negatives, False)
    return (found.join(best, "anchor").withColumn("positive", F.get("positives", F.col("range")))
            .select(F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"), "rank",
                    F.col("id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
                    F.col("score").alias("negative_score")))
