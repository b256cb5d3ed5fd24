"""Test byte-pair encoding against the tokenizers library and a naive pairwise merge."""

import hashlib
import json
import os
import struct
from itertools import pairwise, product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from growthflow.llm import queries
from growthflow.llm.bpe import Codec, Tokenizer
from growthflow.llm.bpe_trie import Merges, Trie
from tests.llm.corpus import read_column, make_docs, edge_case_rows
from tests.support.rows import sort_rows, collect_sorted_rows

EDGE_CASE_CHARS = [*"aab  \n\t'sSΣσ.!1e\u0301\u00a0\u3000\u2028\x1c\x85İ😀中\x00"]
EDGE_CASE_CHARS += ["<|endoftext|>", "'re", "</w>"]


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def file(request):
    return Path(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library(file):
    return tokenizers.Tokenizer.from_file(str(file))


@pytest.fixture(scope="module")
def codec(file):
    return Codec(json.loads(file.read_text(encoding="utf-8")))


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_trie_shares_nodes_for_common_prefixes():
    trie = Trie.of(pa.array(["tea", "to", "team", "ten"]), mark_ends=False)
    assert (trie.symbols, trie.depths.tolist()) == ("teamno", [1, 2, 3, 4, 3, 2])
    assert trie.ends.tolist() == [False, False, True, True, True, True]


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoding_matches_naive_pairwise_merge(seed):
    rng, vocab, merges = Random(seed), ["a", "b"], []
    while len(merges) < 12:
        pair = tuple(rng.choices(vocab[:7], k=2))
        if "".join(pair) not in vocab:
            vocab.append("".join(pair))
            merges.append(pair)

    def encode_naive(word):
        tokens = list(word)
        while candidates := [
            (merges.index(p), n) for n, p in enumerate(pairwise(tokens)) if p in merges
        ]:
            _, index = min(candidates)
            tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
        return list(map(vocab.index, tokens))

    words = [
        "".join(letters) for n in range(1, 10) for letters in product("ab", repeat=n)
    ]
    encoded = Merges({token: n for n, token in enumerate(vocab)}, merges).encode(
        pa.array(words)
    )
    assert encoded.to_pylist() == list(map(encode_naive, words))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join), min_size=1
    )
)
def test_round_trip_matches_library_for_arbitrary_text(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    actual = list(zip(ids.to_pylist(), codec.decode(ids).to_pylist()))
    assert actual == [round_trip(library, text) for text in texts]


def test_decode_matches_library_for_invalid_id_sequences(codec, library):
    id_sequences = [
        Random(n).choices([*range(100, 400), 10**6], k=n) for n in range(40)
    ] + [[10**6, 70]]
    expected = library.decode_batch(id_sequences, skip_special_tokens=False)
    assert (
        codec.decode(pa.array(id_sequences, pa.list_(pa.int32()))).to_pylist()
        == expected
    )


def test_edge_case_rows_round_trip_in_spark(spark, file, library):
    tokenizer = Tokenizer(spark, str(file))
    result = tokenizer.tokenize(make_docs(edge_case_rows())).select(
        "doc_id", "ids", tokenizer.decode()
    )
    assert collect_sorted_rows(result) == sort_rows(
        (i, *round_trip(library, t)) for i, t in edge_case_rows()
    )
    assert collect_sorted_rows(tokenizer.tokenize(make_docs([(1, None)]))) == [
        (1, [], 0)
    ]
    assert collect_sorted_rows(tokenizer.tokenize(make_docs([]))) == []


def test_rejects_pre_tokenizer_that_adds_prefix_space(file):
    modified_config = file.read_text(encoding="utf-8").replace(
        '"add_prefix_space"', '"x"'
    )
    with pytest.raises(ValueError, match="pre-tokenizer"):
        Codec(json.loads(modified_config))


def test_token_digests_match_library_on_sample_data(spark, folders):
    path = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(path))
    expected = []
    for doc_id, text in read_column(folders["small"], "documents", "text").items():
        ids, decoded = round_trip(reference_tokenizer, text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
    assert collect_sorted_rows(
        queries.token_digests(spark, folders["small"])
    ) == sorted(expected)
