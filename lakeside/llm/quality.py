"""Reject documents whose text statistics are outliers for their language and source.

Everything is built-in column functions: statistics per text, then a robust mean and covariance
per group (minimum covariance determinant), then each document's Mahalanobis distance from them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeside.session import scratch_root

SPACE = " \t\n\x0b\f\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Share of a group's documents that the estimates rest on, and how often they are refined.
CORE, STEPS = 0.75, 5
#: A covariance over the nearest 75% is too small; this corrects it for five normal statistics.
CORE_SCALE = 1.41
#: Squared distance from which a document is an outlier: for five normal statistics one in 10**9
#: is farther away. Text statistics have heavier tails, hence a cut far beyond the usual one.
MAX_DISTANCE = 50.0
#: A group with fewer documents is judged with all of its language, and that only from so many on.
MIN_GROUP = 200
#: Least standard deviation of a statistic. Where most texts have no repeated line and no symbol at
#: all, one of either must not make a document an outlier.
LEAST_SPREAD = 0.25
#: Up to so many groups, their sizes and estimates are sent to every task.
MOST_SENT = 100_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more in the array."""
    runs = let(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - window + 1, F.lit(0))),
        lambda _, i: F.xxhash64(*[F.get(w, i + k) for k in range(window)])))

    def starts(keys: Column) -> Column:
        """First words of the runs that occur again, ascending."""
        ordered = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("i"))))
        return let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: (x["key"] == F.get(s, i - 1)["key"]).eqNullSafe(True)
                     | (x["key"] == F.get(s, i + 1)["key"]).eqNullSafe(True)), lambda x: x["i"])))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(
            F.lit(window), F.coalesce(F.get(places, i + 1) - p, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return let(runs, lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0))
               .otherwise(let(starts(keys), covered))).cast("long")


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are runs of characters other than space and 0x09-0x0D; a null text has none. Lines
    without a word don't count. A duplicate line equals an earlier line.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    bare = F.trim(text, F.lit(SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACE)) != "")
    return docs.select(
        "*",
        let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"))).alias("_words"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("_lines"),
    ).select("*", "_words.*", "_lines.*").drop("_words", "_lines")


def _vector() -> list[Column]:
    """Statistics on scales on which most texts of one kind lie close to a normal distribution.

    The length comes last, see ``robust_distances``. The others are rates, which a long text does
    not raise.
    """
    words, lines = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))
    return [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
            F.log1p(10 * F.col("n_symbols") / words), F.log1p(10 * F.col("n_dup_lines") / lines),
            F.sqrt(F.col("n_repeat_words") / words), F.log(words)]


def _known(table: DataFrame) -> DataFrame:
    """A stored table with a row for each group; sent to all tasks unless there are very many groups.

    So a large group stays spread over the tasks that read it.
    """
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= MOST_SENT else table


def _estimate(sums: DataFrame, size: int) -> DataFrame:
    """Mean and Cholesky factor of the covariance from a group's count, sums and products."""
    mean = [F.col(f"s{i}") / F.col("n") for i in range(size)]
    out = sums.select("grp", *[m.alias(f"m{i}") for i, m in enumerate(mean)],
                      *[(CORE_SCALE * (F.col(f"p{i}_{j}") / F.col("n") - mean[i] * mean[j])
                         + (LEAST_SPREAD**2 if i == j else 0)).alias(f"c{i}_{j}")
                        for i in range(size) for j in range(i + 1)])
    for j in range(size):
        rest = F.col(f"c{j}_{j}") - sum((F.col(f"l{j}_{k}") ** 2 for k in range(j)), F.lit(0.0))
        out = out.withColumn(f"l{j}_{j}", F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD**2 / 10))))
        out = out.withColumns({f"l{i}_{j}": (F.col(f"c{i}_{j}") - sum(
            (F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)), F.lit(0.0))) / F.col(f"l{j}_{j}")
            for i in range(j + 1, size)})
    return out.drop(*[f"c{i}_{j}" for i in range(size) for j in range(i + 1)])


def _with_distance(vectors: DataFrame, estimates: DataFrame, size: int, excess: bool = True) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the group's estimate.

    Without ``excess``, the last value adds nothing where it is higher than the others let expect.
    """
    out = vectors.join(estimates, "grp", "left")
    for i in range(size):
        done = sum((F.col(f"l{i}_{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z{i}", (F.col(f"x{i}") - F.col(f"m{i}") - done) / F.col(f"l{i}_{i}"))
    if not excess:
        out = out.withColumn(f"z{size - 1}", F.least(F.col(f"z{size - 1}"), F.lit(0.0)))
    distance = sum((F.col(f"z{i}") ** 2 for i in range(size)), F.lit(0.0))
    return out.select(*vectors.columns, distance.alias("distance"))


def robust_distances(rows: DataFrame, group: Column, vector: list[Column], basis: Column) -> DataFrame:
    """Add ``distance``: how far a row's vector lies from the bulk of its group, squared.

    Starts from medians and quartiles. Each step then takes the nearest three quarters of every
    group and estimates mean and covariance anew from them, which never raises the determinant.
    A group is only ever summed up: its rows fall into bins of distance, each with its count, sums
    and products, and the bins up to the quota are added. A null group has no distance.
    ``basis`` is an array of the groups whose estimates a row takes part in.

    The last value of the vector makes a row distant only by being low: a text may be of any length.
    """
    size = len(vector)
    keyed = rows.select("*", group.alias("grp"), *[v.alias(f"x{i}") for i, v in enumerate(vector)])
    vectors = keyed.select(F.explode(basis).alias("grp"), *[f"x{i}" for i in range(size)]).checkpoint()
    quartiles = vectors.groupBy("grp").agg(*[
        F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(size)])
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(LEAST_SPREAD)) for i in range(size)]
    estimates = _known(quartiles.select("grp", *[F.col(f"q{i}")[1].alias(f"m{i}") for i in range(size)], *[
        (spread[i] if i == j else F.lit(0.0)).alias(f"l{i}_{j}") for i in range(size) for j in range(i + 1)]))
    moments = {"n": F.lit(1)} | {f"s{i}": F.col(f"x{i}") for i in range(size)} | {
        f"p{i}_{j}": F.col(f"x{i}") * F.col(f"x{j}") for i in range(size) for j in range(i + 1)}
    for _ in range(STEPS):
        bins = (_with_distance(vectors, estimates, size)
                .groupBy("grp", F.floor(8 * F.log(F.col("distance") + 1e-6)).alias("bin"))
                .agg(*[F.sum(value).alias(name) for name, value in moments.items()]))
        nearer = Window.partitionBy("grp").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
        core = (bins.withColumns({"before": F.coalesce(F.sum("n").over(nearer), F.lit(0)),
                                  "all": F.sum("n").over(Window.partitionBy("grp"))})
                .where(F.col("before") < CORE * F.col("all")).groupBy("grp")
                .agg(*[F.sum(name).alias(name) for name in moments]))
        estimates = _known(_estimate(core, size))
    return _with_distance(keyed, estimates, size, excess=False).drop("grp", *[f"x{i}" for i in range(size)])


def _judged(docs: DataFrame, carried: Column, text_column: str, lang_column: str, source_column: str) -> DataFrame:
    """The statistics and verdict of every document, with one more column of its own."""
    scratch_root(docs.sparkSession)
    texts = docs.select(carried, F.coalesce(F.col(lang_column).cast("string"), F.lit("")).alias("lang"),
                        F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
                        F.col(text_column).cast("string").alias("text"))
    rows = text_statistics(texts).drop("text").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).checkpoint()
    sizes = rows.where("NOT base_failed").groupBy("lang", "source").agg(F.count("*").alias("here"))
    sizes = _known(sizes.withColumns({"in_lang": F.sum("here").over(Window.partitionBy("lang")),
                                      "least": F.min("here").over(Window.partitionBy("lang"))}))
    passed = ~F.col("base_failed")
    own = F.when(passed & (F.col("here") >= MIN_GROUP), F.to_json(F.array("lang", "source")))
    # Only a language with a small source needs an estimate, which then rests on all of its sources.
    whole = F.when(passed & (F.col("least") < MIN_GROUP) & (F.col("in_lang") >= MIN_GROUP), F.to_json(F.array("lang")))
    judged = robust_distances(rows.join(sizes, ["lang", "source"], "left"), F.coalesce(own, whole), _vector(),
                              F.array_compact(F.array(own, whole)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """One row per document: ``doc``, the statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` holds for texts under 50 words, and for those with over half of their words in
    repeated runs of three. The others are judged by distance; those that failed take no part in
    the estimates. Null languages and sources are groups of their own. The documents of a small
    source are compared with all of their language; a language too small for that keeps its
    documents, with a null distance.
    """
    judged = _judged(docs, F.col(id_column).alias("doc"), text_column, lang_column, source_column)
    return judged.select("doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "distance", "kept")


def keep_usual(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
               source_column: str = "source") -> DataFrame:
    """The documents that ``judge`` keeps. Columns stay as they are.

    Each row is judged by itself, whatever its id: the documents are stored once beside their statistics.
    """
    judged = _judged(docs, F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
                     text_column, lang_column, source_column)
    return judged.where("kept").select("row.*")
