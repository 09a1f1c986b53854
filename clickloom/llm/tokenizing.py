"""Exact batch tokenization with a word-level cache, so each distinct word is tokenized only once."""

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clickloom.llm.arrays import (
    is_run_start,
    list_column,
    lengths_to_offsets,
    utf8_to_texts,
    texts_to_utf8,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Maximum bytes of words and token ids cached per Python worker.
MEMORY_BYTES = 48 << 20

# The cache is stored in pages. A page stops accepting words once it reaches this size.
_PAGE_BYTES = 1 << 20

# If the fast paths change the tokens of this text, the encoder falls back to tokenizing whole texts.
_PROBE_TEXT = "It's  a\ttest,\n\n of  \n the 12 345 CamelCase cuts...\r\nÉté,\xa0 é \u0301 'll ΟΔΟΣ 한국 !\nIn the end. \n"

# ASCII and Latin-1 letters, which no normalizer combines with adjacent characters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a `tokenizers` JSON file to the executors. Its size does not depend on the data."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "WordEncoder":
    """Return this process's encoder for a tokenizer's JSON. The encoder and its cache are reused across tasks."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(Tokenizer.from_str(definition))


class WordEncoder:
    """Caching encoder that matches the tokenizer's ids for whole texts, without special tokens, truncation or padding.

    There are two fast paths. First, most pre-tokenizers never merge a visible character with the
    whitespace after it, or a letter with a period or comma, so texts are split at those positions and
    only uncached words are encoded. Second, a word of plain letters is a single pre-token that can be
    mapped character by character, so it is passed directly to the tokenizer's model. Both fast paths
    are disabled for tokenizers that violate these assumptions.
    """

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = MEMORY_BYTES):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self._spelling = _spelling(tokenizer)
        fast_path_ids = self._encode_each(
            _split_words(pa.array([_PROBE_TEXT]))[0]
        ).flatten()
        if (
            fast_path_ids.to_pylist()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            self._spelling = {}
        empty = pa.array([], pa.string())
        self._known = pa.table({"word": empty, "ids": self._encode_each(empty)})

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return self._look_up(texts)[2]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        ids, word_indices, counts = self._look_up(texts)
        return ids.take(word_indices).flatten().to_numpy(), counts

    def _look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the token ids per distinct word, the dictionary index of each word, and the token count per text."""
        # Arrow's memory pool retains freed buffers from the previous batch, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        words, text_offsets = (
            _split_words(texts)
            if self._spelling
            else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = pc.dictionary_encode(words.cast(pa.string()))
        ids = self._ids_of(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()
        return (
            ids,
            word_indices,
            np.diff(
                lengths_to_offsets(ids.value_lengths().to_numpy()[word_indices])[
                    text_offsets
                ]
            ),
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._known["word"], value_set=words)
        cached_ids = self._known["ids"].filter(match_indices.is_valid())
        row_indices = np.full(len(words), -1)
        row_indices[match_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        uncached_words = words.filter(row_indices < 0)
        row_indices[row_indices < 0] = len(cached_ids) + np.arange(len(uncached_words))
        new_ids = self._encode_each(uncached_words)
        self._remember(pa.record_batch({"word": uncached_words, "ids": new_ids}))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(row_indices)

    def _remember(self, new_entries: pa.RecordBatch) -> None:
        """Append to the last cache page or start a new one. Full pages are never copied; evicted pages are freed."""
        pages = self._known.to_batches()
        partial_pages = (
            [pages.pop()] if pages and pages[-1].nbytes < _PAGE_BYTES else []
        )
        pages += (
            pa.Table.from_batches([*partial_pages, new_entries])
            .combine_chunks()
            .to_batches()
        )
        # Frequent words are cached early, so evict the newer half of the pages.
        if sum(page.nbytes for page in pages) > self._memory_bytes:
            pages = pages[: len(pages) // 2]
        self._known = pa.Table.from_batches(pages, new_entries.schema)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        ids = []
        offsets = [0]
        char_map = self._spelling
        model = self.tokenizer.model
        whitespace = "".join(char for char in " \n" if ord(char) in char_map)
        is_plain_word = pc.match_substring_regex(
            texts, rf"\A[{whitespace}{_LETTERS}][{_LETTERS}]+\z"
        ).to_numpy(False)
        for text, use_fast_path in zip(
            texts.to_numpy(False), is_plain_word & bool(char_map)
        ):
            if use_fast_path:
                ids += [token.id for token in model.tokenize(text.translate(char_map))]
            else:
                ids += self.tokenizer.encode(text, add_special_tokens=False).ids
            offsets.append(len(ids))
        return list_column(np.array(ids, np.uint32), np.diff(offsets))


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letters and leading whitespace to their pre-token form. Returns {} if the fast paths are unsupported."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.rstrip
        or token.content.strip().isalpha()
        or len(_split_words(pa.array([f"a{token.content}"]))[0]) > 1
        for token in added_tokens
    ):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
    mapped_letters = _LETTERS.translate(char_map)
    if pre_tokenize(_LETTERS) != [mapped_letters]:
        return {}
    for whitespace in " \n":
        if len(pre_tokens := pre_tokenize(whitespace + _LETTERS)) == 1 and pre_tokens[
            0
        ].endswith(mapped_letters):
            char_map[ord(whitespace)] = pre_tokens[0].removesuffix(mapped_letters)
    return char_map


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts as described in `WordEncoder`. Returns the words and each text's offset into them."""
    data, offsets = texts_to_utf8(texts)
    candidates = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord("."))
        | (data == ord(","))
    )
    delimiter, prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in range(4)
    )
    follows_letter = np.isin(
        np.where(prev2 == 0xC3, prev1 + 0x40, prev1),
        list(map(ord, _LETTERS)),
        kind="table",
    )
    # Match visible ASCII and the UTF-8 sequences for U+00C0 to U+07FF and U+4000 to U+FFFF, none of which is whitespace.
    follows_visible = (
        (prev1 > 0x20) & (prev1 < 0x7F)
        | (prev2 >= 0xC3) & (prev2 <= 0xDF)
        | (prev3 >= 0xE4) & (prev3 <= 0xEF)
    )
    split_offsets = np.sort(
        np.concatenate(
            [
                offsets,
                candidates[
                    np.where(delimiter > ord(" "), follows_letter, follows_visible)
                ],
            ]
        ),
        kind="stable",
    )
    split_offsets = split_offsets[is_run_start(split_offsets)]
    return utf8_to_texts(data, split_offsets), np.searchsorted(split_offsets, offsets)
