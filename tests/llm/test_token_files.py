import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mediaflow.llm.token_files import (ESCAPE, TokenFileWriter, pack, read_token_file, read_token_files, tokenizer_file,
                                       unpack, write_token_files)
from mediaflow.llm.tokens import WordTokenizer

TOKENIZER = "word_bpe_49k.json"
WORDS, PLAIN = WordTokenizer(tokenizer_file(TOKENIZER)), Tokenizer.from_file(tokenizer_file(TOKENIZER))


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(ESCAPE - 2, 2**32 - 1)), max_size=400))
@settings(max_examples=200, deadline=None)
def test_codec_round_trip(ids):
    array = np.array(ids, "<u4")
    words, escaped = pack(array)
    assert unpack(words, escaped, len(array)).tolist() == ids


def test_small_ids_share_words():
    words, escaped = pack(np.ones(600, "<u4"))
    assert len(words) == 10 and not len(escaped)


def test_file_round_trip_over_blocks():
    ids = np.random.default_rng(0).integers(0, 50_000, 400_000).astype("<u4")
    parts = {0: ids[:0], 1: ids[:300_000], 2: ids[300_000:300_001], 3: ids[300_001:]}
    out = io.BytesIO()
    close, out.close = out.close, lambda: None
    writer = TokenFileWriter(out)
    for k, part in parts.items():
        writer.add(k or None, part)
    writer.close()
    found = list(read_token_file(pa.BufferReader(out.getvalue())))
    close()
    assert [k for k, _ in found] == [None, 1, 2, 3]
    assert all(np.array_equal(a, b) for (_, a), b in zip(found, parts.values()))


def test_words_encode_like_whole_texts():
    texts = ["It's a Test,\twith\n\nlines 123 and ÉÀ straße", "", "  ", "a\u00a0b\x1cc\u2028d", "<|endoftext|> x", "e\u0301 \u0301x 中文字",
             "señ!! É?? a×! ÿ%%% don't. x's' foo_bar__ ß? Σ. 1a!! a\u0308!! \u0301!"]
    for text in texts:
        assert np.frombuffer(WORDS.encode(text.encode()), "<u4").tolist() == PLAIN.encode(text, add_special_tokens=False).ids


@given(st.text("aBz.,'s<|>é» \n1\u0301İ", max_size=60))
@settings(max_examples=500, deadline=None)
def test_any_text_encodes_like_whole(text):
    assert np.frombuffer(WORDS.encode(text.encode()), "<u4").tolist() == PLAIN.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("rows", [[], [(5, "one two"), (1, None), (None, "three"), (3, "word " * 50_000), (5, "one two"), (2, "")]])
def test_files_hold_all_documents_in_order(spark, docs, rows):
    files = write_token_files(docs(rows), tokenizer_file(TOKENIZER), end_id=1)
    found = [tuple(r) for r in read_token_files(files).orderBy("start").collect()]
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*PLAIN.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected
