"""Tokenize documents and split them into chunks that fit in a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from paddock.llm.words import split_batches, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

# Caps the word cache at about 120 MB. No eviction is needed, since a worker sees all the frequent words early.
MAX_KNOWN_WORDS = 690_000
WORDS_PER_CALL = 1000

# Latin letters and at most one trailing punctuation mark: no normalization or special token can merge or alter these.
TRAILING_PUNCTUATION = ".,"
PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{TRAILING_PUNCTUATION}]?$"

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
CHUNK_ARROW_TYPE = pa.struct(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _Encoder:
    """Encodes texts as token ids, caching ids per word if the tokenizer splits on whitespace and discards it.

    If it is also case-insensitive and splits off trailing punctuation, variants of a plain word share a cache entry.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known = {}
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = " Of the\tsame,\n\n2 \x0b\x0c\r words "
        self.by_word = self._whole([probe])[0] == b"".join(self._whole(probe.split()))
        self.folds = self._whole(["Über. THE, end"]) == self._whole(
            ["über . the , end"]
        )

    def _whole(self, texts: list[str]) -> list[bytes]:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    def _each(self, words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * TOKEN_ID_DTYPE.itemsize
            )
            yield from (
                ids[byte_start:byte_end]
                for byte_start, byte_end in pairwise(offsets.tolist())
            )

    def _remembered(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.array(list(map(self.known.get, unique_words)), object)
        cache_misses = np.flatnonzero(np.equal(ids, None))
        ids[cache_misses] = np.fromiter(
            self._each(unique_words[cache_misses].tolist()), object, len(cache_misses)
        )
        self.known.update(
            islice(
                zip(unique_words[cache_misses], ids[cache_misses]),
                MAX_KNOWN_WORDS - len(self.known),
            )
        )
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)

    def _folded(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
        normalized = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, TRAILING_PUNCTUATION)), words
        )
        suffix_masks = pc.make_struct(
            *(
                pc.and_(is_plain, pc.ends_with(words, mark))
                for mark in TRAILING_PUNCTUATION
            )
        )
        suffix_ids = pc.case_when(
            suffix_masks, *self._whole(list(TRAILING_PUNCTUATION)), b""
        )
        return pc.binary_join_element_wise(
            self._remembered(normalized), suffix_ids, b""
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return self._whole(texts.fill_null("").to_pylist())
        words = split_words(texts)
        ids = (
            self._folded(words.vocabulary)
            if self.folds
            else self._remembered(words.vocabulary)
        )
        ids_by_text = pa.LargeListArray.from_arrays(words.bounds, ids.take(words.codes))
        return pc.binary_join(ids_by_text, b"").to_pylist()


def _tokenize_batches(
    shared: Broadcast, max_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _Encoder(shared.value["definition"])
    end_token = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    for batch in split_batches(batches):
        rows = []
        for doc_id, encoded in zip(
            batch["doc_id"].to_pylist(), shared.value["encoder"].encode(batch["text"])
        ):
            ids = np.frombuffer(encoded + end_token, TOKEN_ID_DTYPE)
            for chunk_index, start in enumerate(range(0, len(ids), max_tokens)):
                chunk = ids[start : start + max_tokens]
                rows.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
        yield pa.RecordBatch.from_struct_array(pa.array(rows, CHUNK_ARROW_TYPE))


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split into chunks only if it exceeds `max_tokens`.

    Returns `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document), `length`, and `ids` as
    little-endian unsigned 32-bit integers. A null or empty text yields only `end_id`. Duplicate rows and rows with
    a null id are processed like any other, and other columns are ignored. The tokenizer's JSON file is read on the
    driver and broadcast to the workers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        partial(_tokenize_batches, shared, max_tokens, end_id), CHUNK_SCHEMA
    )
