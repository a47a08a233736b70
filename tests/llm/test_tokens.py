import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from epistle.llm import packing, token_files, tokens
from epistle.llm.entropy_coding import Decoder, Table, encode_block
from epistle.llm.shared import stored

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")


def ids_of(rows):
    coder = Tokenizer.from_file(tokens.tokenizer_path())
    return [(i, [*coder.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in sorted(rows, key=lambda r: r[0])]


@pytest.mark.parametrize("size", [0, 1, 2047, 2048, 50_000])
def test_blocks_decode_to_what_was_encoded(size):
    data = np.minimum(np.random.default_rng(size).geometric(0.01, size), 60_000).astype(np.uint32)
    table = Table.of(np.r_[data, np.uint32(7)])
    states, coded, checksum = encode_block(data, table)
    assert (Decoder(table).block(states, coded, size, checksum) == data).all()
    if size > 3000:
        with pytest.raises(ValueError):
            Decoder(table).block(states, coded[4:] + coded[:4], size, checksum)


def test_archive_round_trip(docs, rows):
    segments = stored(token_files.encode_corpus(docs, tokens.tokenizer_path()), "segments")
    found = sorted(map(tuple, token_files.read_documents(segments).collect()))
    wanted, start = [], 0
    for doc_id, ids in ids_of(rows):
        wanted.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == wanted


def test_no_documents_give_no_tokens(no_docs):
    segments = stored(token_files.encode_corpus(no_docs, tokens.tokenizer_path()), "segments")
    assert token_files.read_documents(segments).count() == 0
    assert packing.pack(packing.count_tokens(no_docs, tokens.tokenizer_path())).count() == 0


def test_special_tokens_inside_texts(spark):
    rows = [(1, "one <|endoftext|> two"), (2, "<|endoftext|>"), (3, "one <|endoftext| > two"), (4, "x<|endoftext|><|endoftext|>")]
    found = packing.count_tokens(spark.createDataFrame(rows, "doc_id bigint, text string"), tokens.tokenizer_path()).collect()
    assert sorted(map(tuple, found)) == [(i, len(ids)) for i, ids in ids_of(rows)] and dict(found)[1] == 5


def test_token_counts(docs, rows):
    found = packing.count_tokens(docs, tokens.tokenizer_path()).collect()
    assert sorted(map(tuple, found)) == [(i, len(ids)) for i, ids in ids_of(rows)]
