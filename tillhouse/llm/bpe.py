"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Each transformation returns one row per input row, including duplicate rows and null ids, and passes
through only ``doc_id``. Null text is treated as empty. No tokens are truncated, padded or added.
"""

from __future__ import annotations

import json
import pickle
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import chunk_slices, lengths_to_offsets
from tillhouse.llm.merge_trees import MergeTable, merge_pieces
from tillhouse.llm.rows import limit_arrow_batch_size, valid_utf8_text

# Splits text into byte-level pre-tokens (pieces). Merges never cross a piece boundary.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vocabulary files store printable bytes as is and map the rest to code points from U+0100 up.
_PRINTABLE = [byte for byte in range(33, 256) if chr(byte).isprintable()]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CODE_POINT_TO_BYTE = dict(enumerate(_UNPRINTABLE, start=256))

# Bytes that can end a UTF-8 whitespace character. U+3000 is the highest whitespace code point.
_WHITESPACE_LAST_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_NON_WHITESPACE_END_MASK = bytes(
    byte not in _WHITESPACE_LAST_BYTES for byte in range(256)
)

_CHUNK_SIZE = 2**20
# A tokenizer clears its cache of encoded words once the cache exceeds this size.
_CACHE_BYTES = 2**25


class Tokenizer:
    """A byte-level BPE tokenizer that encodes and decodes Arrow arrays."""

    def __init__(
        self, description: dict, unknown_letters: frozenset[str] = frozenset()
    ) -> None:
        _require_plain_byte_level(description)
        vocab = description["model"]["vocab"]
        merges = description["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._merges = MergeTable(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            }
        )
        added_tokens = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._added_texts = pa.array(list(added_tokens), pa.string())
        self._added_ids = pa.array(
            [[id_] for id_ in added_tokens.values()], pa.list_(pa.int32())
        )

        base_vocab = {
            token: id_ for token, id_ in vocab.items() if token not in added_tokens
        }
        bytes_to_id = {
            token.translate(_CODE_POINT_TO_BYTE).encode("latin-1"): i
            for token, i in base_vocab.items()
        }
        self._id_of_byte = np.array([bytes_to_id[bytes([byte])] for byte in range(256)])
        id_to_bytes = {id_: token for token, id_ in bytes_to_id.items()}
        id_to_bytes |= {id_: token.encode() for token, id_ in added_tokens.items()}
        self._spelling = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )
        self._unknown_letters = unknown_letters
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word only once."""
        return _tokenize_and_concat(_split_before_spaces(texts), self._tokens_of_words)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each id list, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._spelling) - 1
        token_bytes = self._spelling.take(
            np.where((ids >= 0) & (ids < empty_id), ids, empty_id)
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes), b""
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _forget(self) -> None:
        self._words, self._word_tokens = pa.array([], pa.string()), self._added_ids[:0]

    def _tokens_of_words(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_tokens.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        pieces = pa.array(
            map(self._pieces, uncached_words.to_pylist()), pa.list_(pa.string())
        )
        tokens = _tokenize_and_concat(pieces, self._tokens_of_pieces)
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._word_tokens = pa.concat_arrays([self._word_tokens, tokens])
        return self._word_tokens.take(cache_indices)

    def _pieces(self, text: str) -> list[str]:
        pieces = []
        for index, part in enumerate(self._added.split(text)):
            if index % 2:
                pieces.append(part)
            elif part.isascii() or self._unknown_letters.isdisjoint(part):
                pieces += PRETOKENIZE_PATTERN.findall(part)
            else:
                masked = "".join(
                    "#" if char in self._unknown_letters else char for char in part
                )
                pieces += [
                    part[match.start() : match.end()]
                    for match in PRETOKENIZE_PATTERN.finditer(masked)
                ]
        return pieces

    def _tokens_of_pieces(self, pieces: pa.Array) -> pa.ListArray:
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), "")[
            0
        ]
        symbols = self._id_of_byte[np.frombuffer(joined.as_buffer(), np.uint8)]
        offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        tokens, offsets = merge_pieces(symbols, offsets, self._merges)
        merged = pa.ListArray.from_arrays(offsets, tokens.astype(np.int32))
        added_indices = pc.index_in(pieces, self._added_texts).fill_null(-1).to_numpy()
        indices = np.where(
            added_indices < 0, np.arange(len(pieces)), len(pieces) + added_indices
        )
        return pa.concat_arrays([merged, self._added_ids]).take(indices)


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a tokenizer from a ``tokenizers`` JSON file. Executors do not need the file."""
    return Tokenizer(
        json.loads(Path(path).read_text("utf-8")), _letters_unknown_to_tokenizers()
    )


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode each document's full ``text``, returning ``doc_id`` and ``token_ids``."""
    return _map_with_tokenizer(
        docs,
        valid_utf8_text(),
        tokenizer,
        "token_ids array<int>",
        lambda t, chunk: [t.encode(chunk)],
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``text``. A null list gives an empty string."""
    ids = col("token_ids").cast("array<int>")
    return _map_with_tokenizer(
        encoded, ids, tokenizer, "text string", lambda t, chunk: [t.decode(chunk)]
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``token_ids`` and ``decoded``."""

    def encode_and_decode(tokenizer: Tokenizer, texts: pa.Array) -> list[pa.Array]:
        token_ids = tokenizer.encode(texts)
        return [token_ids, tokenizer.decode(token_ids)]

    output_ddl = "token_ids array<int>, decoded string"
    return _map_with_tokenizer(
        docs, valid_utf8_text(), tokenizer, output_ddl, encode_and_decode
    )


def _split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text before spaces that follow a word. No pre-token spans these boundaries."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    joined = b"".join(encoded)
    text_starts = lengths_to_offsets([len(text) for text in encoded])
    is_space = np.frombuffer(joined, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[1:-1] = (
        is_space[1:]
        & np.frombuffer(joined.translate(_NON_WHITESPACE_END_MASK), bool)[:-1]
    )
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined)
    )
    return pa.ListArray.from_arrays(np.searchsorted(offsets, text_starts), parts)


def _tokenize_and_concat(
    parts: pa.ListArray, tokenize: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Concatenate the tokens of each list's parts, tokenizing each distinct part only once."""
    dict_encoded = parts.values.dictionary_encode()
    tokens = tokenize(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(tokens.offsets.take(parts.offsets), tokens.values)


class _PickleByValue:
    """A wrapper that unpickles as ``value``, even in a process that cannot import its class."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _map_with_tokenizer(
    df: DataFrame,
    column: Column,
    tokenizer: Tokenizer,
    output_ddl: str,
    transform: Callable[[Tokenizer, pa.Array], list[pa.Array]],
) -> DataFrame:
    limit_arrow_batch_size(df.sparkSession)
    # Safe to broadcast: the vocabulary size does not depend on the corpus.
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(
        _PickleByValue(tokenizer)
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, values = batch.columns
            for chunk in chunk_slices(values, _CHUNK_SIZE):
                results = transform(broadcast_tokenizer.value, values[chunk])
                yield pa.record_batch([doc_ids[chunk], *results], schema.names)

    inputs = df.select("doc_id", column.alias("value"))
    schema = StructType([inputs.schema[0], *StructType.fromDDL(output_ddl)])
    return inputs.mapInArrow(process_batches, schema)


def _require_plain_byte_level(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [description.get("normalizer"), pre_tokenizer.get("add_prefix_space")]
    unsupported += [
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, model_options),
    ]
    for token in description["added_tokens"]:
        unsupported += [
            " " in token["content"],
            *map(token.get, ("single_word", "lstrip", "rstrip")),
        ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ValueError(
            "Only byte-level BPE without normaliser or further options is supported."
        )


@cache
def _letters_unknown_to_tokenizers() -> frozenset[str]:
    """Return letters and digits too new for the ``tokenizers`` library's Unicode tables.

    The library pre-tokenizes these characters as symbols.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    characters = code_points.decode("utf-32-le", "surrogatepass")
    letters = (match[0] for match in regex.finditer(r"[\p{L}\p{N}]", characters))
    unassigned = (char for char in letters if unicodedata.category(char) == "Cn")
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    return frozenset(
        char
        for char in unassigned
        if len(pre_tokenizer.pre_tokenize_str(f"#{char}")) == 1
    )
