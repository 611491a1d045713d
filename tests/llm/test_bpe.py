"""Encoding and decoding against the tokenizers library."""

import os

import numpy as np
from tokenizers import Tokenizer

from ordertrail.llm.bpe import encode_texts, read_vocabulary

from .corpus import DOCS, rows, words

# Invented texts: specials inside words, overlapping pairs, case rules, marks, other scripts and white space.
TEXTS = ["Hello  WORLD, don't we'll", "aaaaaaaaaaaa aaaaaab baaaaa", "ΑΣ Σ ΣΑ É e\u0301 İ ẞ", "<|endoftext|>a<|startoftext|>",
         "日本語 \u0085y 😀😀 ﬁ\u00a0x\u2003\u3000", "", None, " \n\t ", "1234 !!??…… 's'Ll", "\u00a0", "<|x", " ".join(words(20000, 1)), "z" * 5000]


def test_matches_the_library(spark, sf0001):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.createDataFrame(rows(list(enumerate(TEXTS))), DOCS)
    docs = docs.unionByName(spark.read.parquet(f"{sf0001}/documents.parquet").select(docs.columns))
    encoded = encode_texts(docs, read_vocabulary(), decode=True)
    assert encoded.columns == [*docs.columns, "token_ids", "decoded"]
    for row in encoded.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], DOCS), read_vocabulary()).count() == 0
