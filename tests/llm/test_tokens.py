"""Encoders and token files against the tokenizers library and exact round trips."""

import random

import numpy as np
from tokenizers import Tokenizer

from lakeside.llm import token_store, word_bpe

ODD = ["", " ", "\n", "a  b", "a \n b", " a", "a ", "x\x1c y", "a　 b", "don't we'll 'S", "İstanbul ΑΣ ﬁ ſ K", "é ̸ x",
       "<|endoftext|> foo<|startoftext|>bar", "日本語 \U0001f600\U0001f600", "a" * 300, "123 4५६"]


def texts():
    r = random.Random(2)
    letters = "etaoinshr" * 3 + "ABC é'.-12ß\n ñ"
    return ODD + ["".join(r.choices(letters, k=r.randint(1, 200))) for _ in range(500)]


def test_word_encoder_equals_library():
    definition = word_bpe.read_definition()
    library, own = Tokenizer.from_str(definition), word_bpe.WordEncoder(definition)
    for text, ids in zip(texts(), own.encode([t.encode() for t in texts()])):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_byte_encoder_equals_library():
    """Made-up texts of marks, added tokens and white space of all kinds, with what was learned before."""
    r = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "\r", "\x1c", "\u0085", "\u00a0", "\u2003", "\u2029", "\u3000", "a", "the", "don't", "'s",
             "é", "”", "中", "🙂", "Рах", "12", "#", "_", "...", "b.", "<|endoftext|>", "<|endof", "text|>"]
    definition = token_store.read_definition()
    library, own = Tokenizer.from_str(definition), token_store.SpaceEncoder(definition)
    for _ in range(40):
        some = ["".join(r.choices(parts, k=r.randint(0, 25))) for _ in range(60)]
        content = [text.encode() for text in some]
        ids, counts = own.encode(np.frombuffer(b"".join(content), np.uint8), np.cumsum([0, *map(len, content)]))
        for text, found in zip(some, np.split(ids, np.cumsum(counts)[:-1])):
            assert found.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_encode_and_decode(spark):
    definition = word_bpe.read_definition()
    docs = spark.createDataFrame([*enumerate(ODD), (99, None)], "doc_id long, text string")
    library = Tokenizer.from_str(definition)
    rows = {r.doc: r for r in word_bpe.decode(word_bpe.encode(docs, definition), definition).collect()}
    for number, text in [*enumerate(ODD), (99, "")]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(rows[number].ids, "<u4").tolist() == ids
        assert rows[number].text == library.decode(ids, skip_special_tokens=False)


def test_grammar_round_trip():
    r = random.Random(1)
    for size, kinds in ((0, 1), (1, 1), (3000, 1), (30000, 3), (50000, 300)):
        ids = np.array([min(r.randrange(kinds), r.randrange(kinds)) for _ in range(size)], np.uint16)
        symbols, rules = token_store.compress(ids, 50257)
        lengths = token_store.expansion_lengths(rules, 50257)
        assert len(symbols) <= len(ids)
        for _ in range(10):
            start, count = r.randrange(size + 1), r.randrange(size + 1)
            got = token_store.read_range(symbols, rules, lengths, 50257, start, count)
            assert got.tolist() == ids[start:start + count].tolist()


def test_token_files(spark, tmp_path):
    definition = token_store.read_definition()
    rows = [*enumerate(texts()), (10_000, None)]
    random.Random(7).shuffle(rows)
    path = str(tmp_path / "tokens")
    token_store.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), path, definition,
                             shard_ids=3000)
    found = {r.doc: r for r in token_store.read_tokens(spark, path).collect()}
    library, start = Tokenizer.from_str(definition), 0
    for number, text in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert found[number].start == start and np.frombuffer(found[number].ids, "<u4").tolist() == ids, text
        start += len(ids)
    whole = np.concatenate([np.frombuffer(found[number].ids, "<u4") for number, _ in sorted(rows)]).tolist()
    for first, count in ((0, len(whole)), (5, 1), (len(whole) // 3, len(whole) // 2), (len(whole) - 2, 99), (len(whole), 5), (3, 0)):
        parts = token_store.read_span(spark, path, first, count).orderBy("start").collect()
        assert [r.start for r in parts[:1]] == [first][:len(parts)]
        assert [i for r in parts for i in np.frombuffer(r.ids, "<u4").tolist()] == whole[first:first + count]
