"""Repeats that overlap themselves. All texts are made up."""

from lakeside.llm import byte_repeats, passages


def test_one_word_repeated_is_found_at_every_place_of_a_block(spark):
    # 41 words each, so that the texts of a block begin at all places modulo 32.
    docs = spark.createDataFrame([(i, f"w{i} " * 40 + f"end{i}") for i in range(64)], "doc_id long, text string")
    assert {r.n_removed for r in passages.drop_repeated_passages(docs).collect()} == {40}


def test_short_periods_of_bytes_are_found_at_every_place_of_a_block(spark):
    # An odd number of bytes each, so that the texts of a block begin at all places modulo 256.
    docs = spark.createDataFrame([(i, chr(0x400 + i) * 60 + ".") for i in range(256)], "doc_id long, text string")
    assert {r.n_removed for r in byte_repeats.drop_repeated_bytes(docs, min_bytes=100).collect()} == {120}
