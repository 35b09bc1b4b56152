"""Which documents count as outliers. All texts are made up."""

import random

from lakeside.llm import quality

WORDS = ["".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=3 + i % 7)) for i in range(5000)]


def prose(seed, count, line=10):
    words = random.Random(seed).choices(WORDS, k=count)
    return "\n".join(" ".join(words[i:i + line]) for i in range(0, count, line))


def kept(spark, rows):
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, source string, lang string")
    return [row.kept for row in quality.judge(docs).orderBy("doc").collect()]


def test_a_very_long_clean_text_is_kept(spark):
    usual = [(prose(i, 80 + i % 40), "site", "en") for i in range(300)]
    chapters = "\n* * *\n".join(prose(1000 + i, 1000) for i in range(80))
    assert all(kept(spark, [*usual, (chapters, "site", "en")]))


def with_symbols(seed, percent):
    return prose(seed, 100) + " " + "#" * percent


def test_a_small_source_is_compared_with_all_of_its_language(spark):
    usual = [(with_symbols(i, i % 100), "large", "en") for i in range(300)]
    plain = [(with_symbols(1000 + i, 0), "large", "de") for i in range(300)]
    rare = [*[(with_symbols(2000 + i, 0), "rare", "en") for i in range(3)], (with_symbols(2003, 90), "rare", "en")]
    alone = [(with_symbols(3000, 400), "rare", "de")]
    assert kept(spark, usual + plain + rare + alone) == [True] * 604 + [False]
