"""Which lines count as boilerplate of a site. All texts are made up."""

from lakeside.llm import site_lines


def test_copies_of_one_text_count_as_one_page(spark):
    own = [(i, f"menu\nown line {i}", "site") for i in range(44)]
    copies = [(100 + i, "menu\nan article\nthat was stored five times", "site") for i in range(5)]
    only = [(200 + i, "all that\nthis site has", "mirror") for i in range(30)]
    docs = spark.createDataFrame(own + copies + only, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in site_lines.drop_boilerplate(docs).collect()}
    assert found == ({i: f"own line {i}" for i in range(44)}
                     | {100 + i: "an article\nthat was stored five times" for i in range(5)}
                     | {200 + i: "all that\nthis site has" for i in range(30)})


def test_copies_do_not_hide_boilerplate(spark):
    own = [(i, f"menu\nown line {i}", "site") for i in range(6)]
    copies = [(100 + i, "an article", "site") for i in range(100)]
    docs = spark.createDataFrame(own + copies, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in site_lines.drop_boilerplate(docs).collect()}
    assert found == {i: f"own line {i}" for i in range(6)} | {100 + i: "an article" for i in range(100)}
