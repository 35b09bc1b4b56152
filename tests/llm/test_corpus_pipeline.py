"""Every stage of the corpus pipeline on planted cases. All texts are made up."""

import random

import corpus_pipeline
from lakeside.session import new_folder

PASSAGE = "which of these seven rivers runs through the old capital of the northern province in spring"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=90):
    picked = random.Random(seed)
    return " ".join("".join(picked.choice("abcdefghij") for _ in range(picked.randint(2, 8))) for _ in range(words))


def test_each_stage_keeps_what_it_should(spark):
    clean = {i: prose(i) for i in range(300)}
    texts = [(i, f"menu of the site\n{text}") for i, text in clean.items()]
    texts += [(400, clean[7]), (401, clean[8] + "\nmenu of the site"), (None, clean[9]), (5, prose(1005)), (6, texts[6][1])]
    texts += [(500, f"{prose(1500)} {PASSAGE} {prose(1501)}"), (600, "too short"), (601, "the same words again " * 60), (602, None)]
    folder = new_folder(spark, "corpus-test")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(i, text, "en", "site", len(text or "")) for i, text in texts], SCHEMA)

    def bare(text):
        return text.replace("menu of the site\n", "").replace("\nmenu of the site", "")

    judged = [(i, text) for i, text in texts if i not in (600, 601, 602)]
    trimmed = [(i, bare(text)) for i, text in judged]
    single = [*clean.items(), (5, prose(1005)), trimmed[-1]]
    expected = [judged, trimmed, single, single[:-1]]
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected):
        path = new_folder(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(rows, key=str), name
    assert docs.where("n_chars != length(text)").count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(tokens) == len(expected[-1]) and all(r.n_tokens * 4 == len(r.ids) > 0 for r in tokens)
