"""Stages that keep or drop whole documents: odd ids, repeated rows and clashing names. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from lakeside.llm import contamination, quality, simhash, site_lines

# Names that the operators use themselves.
NAMES = ["row", "key", "gone", "copy", "doc", "bits", "drop", "site", "kept", "grp", "x0", "n_words", "n_dropped", "component", "c0"]
LEAK = "which of these seven rivers runs through the old capital of the northern province in spring"
SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed, words=90):
    picked = random.Random(seed)
    return " ".join("".join(picked.choice("abcdefghij") for _ in range(picked.randint(2, 8))) for _ in range(words))


def documents(spark, rows):
    docs = spark.createDataFrame([(i, text, "en", "site") for i, text in rows], SCHEMA)
    return docs.select("*", *[F.lit(7).alias(name) for name in NAMES])


def contents(docs):
    assert docs.columns == ["doc_id", "text", "lang", "source", *NAMES]
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_one_of_each_near_duplicate(spark):
    a, b, c, d = map(prose, range(4))
    rows = [(5, a), (5, a), (5, b), (7, a), (3, b), (None, a), (None, c), (None, c), (None, d), (9, d), (1, None), (2, "")]
    assert contents(simhash.keep_one_of_each(documents(spark, rows))) == sorted(
        [(5, a), (3, b), (None, c), (9, d), (1, None)], key=str)


def test_only_the_text_with_the_passage_goes(spark):
    a, b = prose(1), prose(2)
    rows = [(5, f"{a} {LEAK}"), (5, b), (6, b), (6, b), (None, f"{LEAK} {a}"), (None, a), (7, None), (8, "")]
    tests = spark.createDataFrame([(1, LEAK)], "item_id long, text string")
    assert contents(contamination.drop_contaminated(documents(spark, rows), tests)) == sorted(
        [(5, b), (6, b), (6, b), (None, a), (7, None), (8, "")], key=str)


def test_each_row_is_judged_by_itself(spark):
    texts = [prose(i) for i in range(300)]
    rows = list(enumerate(texts)) + [(None, texts[0]), (1, "short"), (2, None), (3, texts[3]), (4, "same words " * 50)]
    assert contents(quality.keep_usual(documents(spark, rows))) == sorted(
        [*enumerate(texts), (None, texts[0]), (3, texts[3])], key=str)


def test_site_lines_with_any_names(spark):
    rows = [(i, f"menu\n{prose(i)}") for i in range(30)] * 2
    docs = documents(spark, rows)
    assert contents(site_lines.drop_boilerplate(docs, count_column=None)) == sorted(((i, prose(i)) for i, _ in rows), key=str)
    assert {r.n_dropped for r in site_lines.drop_boilerplate(docs).collect()} == {1}


@pytest.mark.parametrize("job", [
    quality.keep_usual, simhash.keep_one_of_each, site_lines.drop_boilerplate,
    lambda docs: contamination.drop_contaminated(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_tables(spark, job):
    assert job(documents(spark, [(1, "x")]).limit(0)).count() == 0
