"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import string
from functools import lru_cache
from itertools import batched, chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import to_binary_array, lengths_to_bounds, flatten_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 600_000
MAX_REMEMBERED_BYTES = 32
WORDS_PER_CALL = 64
# Each distinct word is looked up once per slice, so the encoder benefits from larger slices than usual.
ENCODER_SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_OTHER_ASCII = (_BYTES < 128) & ~_IS_LETTER
# True for bytes that cannot start a whitespace character. All non-ASCII whitespace starts with one of the listed bytes.
_IS_VISIBLE = (_BYTES > ord(" ")) & ~np.isin(_BYTES, (0xC2, 0xE1, 0xE2, 0xE3))


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the contents of a tokenizer file. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


class Encoder:
    """Tokenizer wrapper with a per-word cache. Produces the same ids as the tokenizer, without adding special tokens.

    If ``plain_text`` is true, special tokens that appear in the input are encoded as ordinary text.
    """

    def __init__(self, definition: str, plain_text: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_text
        self._by_word = _is_plain_byte_level_bpe(json.loads(definition))
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's bounds within them. Null texts produce no ids."""
        data, bounds = flatten_bytes(texts)
        is_boundary = np.append(self._word_starts(texts, data, bounds), False)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(word_bounds, data).dictionary_encode()
        ids, id_bounds = flatten_bytes(
            self._looked_up(_to_bytes_list(words.dictionary)).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_bounds[np.searchsorted(word_bounds, bounds)] // ID_TYPE.itemsize,
        )

    def _word_starts(
        self, texts: pa.Array, data: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Mark boundaries that byte-level BPE never merges across: after a word's letters and at its leading space."""
        is_word_start = np.zeros(len(data), bool)
        if self._by_word:
            prev_bytes = data[:-1].astype(np.intp)
            next_bytes = data[1:].astype(np.intp)
            is_word_start[1:] = _IS_LETTER.take(prev_bytes) & _IS_OTHER_ASCII.take(
                next_bytes
            )
            is_word_start[:-1] |= (prev_bytes == ord(" ")) & _IS_VISIBLE.take(
                next_bytes
            )
            for token in self._added:
                for text_index in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_word_start[bounds[text_index] : bounds[text_index + 1]] = False
        return is_word_start

    def _looked_up(self, words: list[bytes]) -> pa.Array:
        if len(self._known) > MAX_REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half of the cache.
            self._known = dict(islice(self._known.items(), MAX_REMEMBERED_WORDS // 2))
        cached_ids = list(map(self._known.get, words))
        batchable, unbatchable = [], []
        for word in (word for word, ids in zip(words, cached_ids) if ids is None):
            is_batchable = (
                self._by_word
                and len(word) > 1
                and word[0] == ord(" ")
                and _IS_VISIBLE[word[1]]
            )
            (batchable if is_batchable else unbatchable).append(word)
        new_ids = dict(
            zip(
                batchable + unbatchable,
                self._encoded_together(batchable)
                + _ids_to_bytes(*self._encoded(unbatchable)),
            )
        )
        self._known.update(
            (word, ids)
            for word, ids in new_ids.items()
            if len(word) <= MAX_REMEMBERED_BYTES
        )
        return pa.array(
            [ids or new_ids.get(word) for word, ids in zip(words, cached_ids)],
            pa.large_binary(),
        )

    def _encoded_together(self, words: list[bytes]) -> list[bytes]:
        """Encode words in concatenated batches to amortize tokenizer overhead, then split the ids by word length."""
        ids, _ = self._encoded(
            [b"".join(batch) for batch in batched(words, WORDS_PER_CALL)]
        )
        return _ids_to_bytes(
            ids,
            np.searchsorted(
                lengths_to_bounds(self._token_bytes[ids]),
                lengths_to_bounds(list(map(len, words))),
            ),
        )

    def _encoded(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_bounds(
            list(map(len, ids))
        )


@lru_cache(maxsize=1)
def encoder(definition: str, plain_text: bool = False) -> Encoder:
    """Return the per-process encoder for a tokenizer definition, so later tasks reuse its word cache."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, plain_text)


def _ids_to_bytes(ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return _to_bytes_list(to_binary_array(bounds * ID_TYPE.itemsize, ids))


def _to_bytes_list(strings: pa.Array) -> list[bytes]:
    """Convert to a list like ``to_pylist``, but without creating an Arrow scalar per element."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE. Other tokenizers receive whole texts instead of words."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", ())
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii() and not token["lstrip"] and not token["rstrip"]
            for token in added_tokens
        )
    )
