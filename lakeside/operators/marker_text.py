"""Text with marker words: write a marker after every run of words, delete markers on read.

A marker is ``g``, then ``e`` repeated, then ``k``. On write, each line's tokens are cut into
consecutive runs of 2 to 255 tokens; after each complete run comes a marker with one ``e`` per
token of the run that is not itself a marker (so ``gk`` and ``gek`` can occur). An incomplete
final run gets none. On read, every substring ``g``, 2 to 256 ``e``, ``k`` is deleted, case-
sensitively and without touching the text around it, so the pair is lossy by design.

Run lengths are pseudo-random but derived from ``(seed, line id, run number)`` with a stable
hash, so a retried task writes the same text. The encoder is sequential only over run
boundaries (a fold over at most ``tokens / 2`` steps per line), not over the output string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.sources.tables import read_text_lines, write_lines

# Pattern of a marker inside text (deleted on read) and of a whole-token marker (on write).
MARKER_IN_TEXT = "ge{2,256}k"
MARKER_TOKEN = r"^ge{2,256}k\z"
MIN_RUN = 2
MAX_RUN = 255


def decode(lines: DataFrame, column: str = "value") -> DataFrame:
    """Delete every marker from ``column``; other characters, spaces included, stay."""
    return lines.withColumn(column, F.regexp_replace(F.col(column), MARKER_IN_TEXT, ""))


def read_decoded_text(spark: SparkSession, path: str) -> DataFrame:
    """Read marker text files line by line and delete the markers."""
    return decode(read_text_lines(spark, path))


def tokens(text: Column) -> Column:
    """Drop trailing white space, split on runs of white space; leading white space gives an
    empty first token."""
    return F.split(F.regexp_replace(text, r"\s+\z", ""), r"\s+", -1)


def run_length(seed: Column, line_id: Column, run: Column) -> Column:
    """Length of run ``run`` of a line: 2..255 from a stable hash of (seed, line id, run)."""
    return F.lit(MIN_RUN) + F.pmod(F.xxhash64(seed, line_id, run), F.lit(MAX_RUN - MIN_RUN + 1))


def _check_run(fixed_run: int | None) -> None:
    if fixed_run is not None and not MIN_RUN <= fixed_run <= MAX_RUN:
        raise ValueError(f"run length must be in {MIN_RUN}..{MAX_RUN}")


def _complete_runs(toks: Column, n: Column, line_id: Column, seed: int,
                   fixed_run: int | None) -> Column:
    """``array<struct<start, len>>`` of the complete runs of a line's ``n`` tokens."""
    seed_col = F.lit(seed).cast("bigint")
    init = F.struct(F.lit(0).alias("pos"),
                    F.array().cast("array<struct<start:int,len:int>>").alias("runs"))

    def step(acc, j):
        length = (F.lit(fixed_run) if fixed_run is not None
                  else run_length(seed_col, line_id, j)).cast("int")
        grown = F.struct((acc["pos"] + length).alias("pos"),
                         F.concat(acc["runs"], F.array(F.struct(acc["pos"].alias("start"),
                                                                length.alias("len")))).alias("runs"))
        # Once a run does not fit, the line is done: park pos past the end.
        return (F.when(acc["pos"] + F.lit(MIN_RUN) > n, acc)
                .when(acc["pos"] + length <= n, grown)
                .otherwise(F.struct((n + F.lit(1)).alias("pos"), acc["runs"].alias("runs"))))

    steps = F.sequence(F.lit(0), F.greatest(F.floor(n / 2), F.lit(0)).cast("int"))
    return F.aggregate(steps, init, step)["runs"]


def _assemble(toks: Column, n: Column, runs: Column) -> Column:
    """Tokens of each complete run followed by its marker, then the tokens of the tail."""
    def emit(run):
        part = F.slice(toks, run["start"] + 1, run["len"])
        words = F.size(F.filter(part, lambda t: ~t.rlike(MARKER_TOKEN)))
        marker = F.concat(F.lit("g"), F.repeat(F.lit("e"), words), F.lit("k"))
        return F.concat(part, F.array(marker))

    covered = F.aggregate(runs, F.lit(0), lambda acc, r: acc + r["len"])
    tail = F.slice(toks, covered + 1, F.greatest(n - covered, F.lit(0)))
    return F.array_join(F.concat(F.flatten(F.transform(runs, emit)), tail), " ")


def encode(lines: DataFrame, id_column: str = "line_id", column: str = "value",
           seed: int = 0, fixed_run: int | None = None) -> DataFrame:
    """Insert markers into ``column``; run lengths depend only on (seed, id, run number).

    Tokens, their count and the run boundaries are computed as columns one after another, so
    the folds work on ready arrays instead of re-splitting the line at every step.
    """
    _check_run(fixed_run)
    staged = (lines.withColumn("_toks", tokens(F.col(column)))
              .withColumn("_n", F.size("_toks"))
              .withColumn("_runs", _complete_runs(F.col("_toks"), F.col("_n"),
                                                  F.col(id_column), seed, fixed_run)))
    return (staged.withColumn(column, _assemble(F.col("_toks"), F.col("_n"), F.col("_runs")))
            .drop("_toks", "_n", "_runs"))


def write_encoded_text(lines: DataFrame, path: str, id_column: str = "line_id",
                       column: str = "value", seed: int = 0,
                       fixed_run: int | None = None) -> None:
    """Encode and write the lines as text files, one line per row."""
    write_lines(encode(lines, id_column, column, seed, fixed_run), path, column)
