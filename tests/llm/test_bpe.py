import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    sample_corpus,
    sample_database,
    with_conflicting_columns,
)
from tests.support import row_multiset, create_df
from tillhouse.llm import bpe, queries
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.merge_trees import MergeTable, merge_pieces

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|endoftext",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "12",
]
EDGE_CASE_FRAGMENTS += [
    "aaaa",
    " the",
    "é",
    "😀",
    "࢏",
    "\U00011db0",
    "﻿",
    "\x00",
    "\xad",
]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )


def reference_token_ids(
    reference_tokenizer: tokenizers.Tokenizer, texts: list[str]
) -> list[list[int]]:
    return [
        encoded.ids
        for encoded in reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("count", [5, 500])
def test_merge_pieces_merges_leftmost_lowest_rank_pair_first(count):
    rng = random.Random(count)
    pairs = rng.sample([(a, b) for a in range(6) for b in range(6)], 20)
    merges = {pair: (rank, rng.randrange(6)) for rank, pair in enumerate(pairs)}
    pieces = [rng.choices(range(3), k=rng.randrange(40)) for _ in range(count)]

    def naive_merge(piece: list[int]) -> list[int]:
        while candidates := [
            (merges[p], i) for i, p in enumerate(zip(piece, piece[1:])) if p in merges
        ]:
            (_, token), index = min(candidates)
            piece = [*piece[:index], token, *piece[index + 2 :]]
        return piece

    symbols, offsets = np.array(sum(pieces, [])), lengths_to_offsets(
        [*map(len, pieces)]
    )
    tokens, offsets = merge_pieces(symbols, offsets, MergeTable(merges))
    assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == [
        *map(naive_merge, pieces)
    ]


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=8)).map(
            "".join
        )
    )
)
def test_encoding_matches_reference_and_round_trips(tokenizer, library, texts):
    token_ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == reference_token_ids(library, texts)
    assert tokenizer.decode(token_ids).to_pylist() == texts


def test_encodes_long_words_and_texts_without_truncation(tokenizer, library):
    word = "".join(random.Random(1).choices("etaoinshr", k=60_000))
    texts = [
        "a" * 100_001,
        word,
        " " * 50_000 + "x",
        "one more word " * 200_000,
        "the end",
    ]
    encoded = bpe.round_trip(
        documents(*enumerate(texts)).coalesce(1), tokenizer
    ).toArrow()
    assert encoded["token_ids"].to_pylist() == reference_token_ids(library, texts)
    assert encoded["decoded"].to_pylist() == texts


def test_handles_null_empty_and_duplicate_rows(tokenizer):
    docs_df = with_conflicting_columns(
        documents((1, None), (2, ""), (None, "a"), (3, "a"), (3, "a"))
    )
    encoded = [
        (doc_id, *ids)
        for doc_id, ids in bpe.encode_documents(docs_df, tokenizer).collect()
    ]
    assert row_multiset(encoded) == row_multiset(
        [(1,), (2,), (None, 64), (3, 64), (3, 64)]
    )
    assert bpe.round_trip(documents(), tokenizer).isEmpty()


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(tokenizer, library):
    rng = random.Random(2)
    sequences = [
        rng.choices([*range(90, 256), 50_256, 70_000], k=12) for _ in range(50)
    ]
    tokens_df = create_df(
        "doc_id long, token_ids array<int>",
        *enumerate([*sequences, None, [None, -1, 64]]),
    )
    decoded = [
        text for _, text in sorted(bpe.decode_documents(tokens_df, tokenizer).collect())
    ]
    assert decoded == [
        *library.decode_batch(sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_digests_match_reference_on_sample_corpus(spark, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(
        *sample_database().sql("SELECT doc_id, text FROM documents").fetchall()
    )
    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(library.decode(ids, False)),
        )
        for doc_id, ids in zip(doc_ids, reference_token_ids(library, list(texts)))
    ]
    assert row_multiset(queries.token_digests(spark, sample_corpus())) == row_multiset(
        expected
    )
