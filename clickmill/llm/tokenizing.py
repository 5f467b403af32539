"""Encode Arrow batches of text into token ids, using a tokenizer file from the ``tokenizers`` library."""

import os
import re
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clickmill.arrays import lengths_to_offsets, ranges
from clickmill.llm.batches import flatten_text_bytes
from clickmill.llm.words import span_hashes

# Storage dtype of token ids in binary columns.
ID_TYPE = np.dtype("<u4")

# Bytes of text to encode at a time.
ENCODING_SLICE_BYTES = 2 << 20

_REMEMBERED_WORDS = 1_000_000
_SLOT_BITS = 22

# A tokenizer that encodes this text identically in full and word by word is taken to ignore ASCII whitespace.
_PROBE_TEXT = (
    " It's a  probe,\tof\nall\r\nsix\vkinds\fof Space. 12 34 . . ΟΔΟΣ Σ e \u0301 's\n\n"
)

# The Latin-1 letters, and a pattern for a word made of them with an optional trailing period or comma.
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([.,]?)")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _flatten(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("I"), [0]
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return np.array(ids, ID_TYPE), np.array(offsets)


class TokenEncoder:
    """Produces the same ids as the library, with two fast paths enabled when probing shows that they are safe.

    If tokens never include whitespace (``by_word``), each word is encoded once and cached. If normalization and
    pre-tokenization only map a plain word letter by letter (``by_letter``), it goes directly to the tokenizer's model.
    """

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._stops = self._tokenizer.model, {
            punct: self._ask(punct) for punct in ("", ".", ",")
        }
        self._spelling = [self._respelt(chr(code)) for code in range(256)]

        added_token_probes = (
            f"a{token.content}a"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, _LETTERS, _LETTERS[::-1], *added_token_probes])
        self.by_word = self._ask(probe) == [
            token_id for word in probe.split() for token_id in self._ask(word)
        ]
        self.by_letter = self.by_word and all(
            self._ask_model(word) == self._ask(word) for word in probe.split()
        )

        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = pa.array([""])
        self._ids = np.empty(0, ID_TYPE)
        self._offsets = lengths_to_offsets([0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts, without adding special tokens, and each text's offset."""
        if not self.by_word:
            return _flatten(map(self._ask, texts.to_pylist()))
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        indices = self._remember(dict_encoded.dictionary)
        starts = self._offsets[indices]
        lengths = self._offsets[indices + 1] - self._offsets[indices]
        starts = starts[dict_encoded.indices]
        lengths = lengths[dict_encoded.indices]
        return (
            self._ids[ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _ask(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ask_model(self, word: str) -> list[int]:
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return self._ask(word)
        letters, punct = match.groups()
        return [
            token.id
            for token in self._model.tokenize(letters.translate(self._spelling))
        ] + self._stops[punct]

    def _respelt(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct words, encoding and inserting any cache misses.

        The cache is direct-mapped: each word hashes to one slot. A word evicted by a collision is encoded again.
        """
        if len(self._words) > _REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            n_retained = _REMEMBERED_WORDS * 3 // 4
            self._words, self._offsets = (
                self._words[:n_retained],
                self._offsets[: n_retained + 1],
            )
            self._slots[self._slots >= n_retained] = 0
        data, bounds = flatten_text_bytes(words)
        slots = (
            span_hashes(
                data.tobytes() + b" ", bounds[:-1], np.maximum(np.diff(bounds), 1)
            )
            >> 64 - _SLOT_BITS
        )
        indices = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        self._slots[slots[is_miss]] = indices[is_miss] = len(self._words) + np.arange(
            is_miss.sum()
        )

        new_words = words.filter(is_miss)
        ids, offsets = _flatten(
            map(self._ask_model if self.by_letter else self._ask, new_words.to_pylist())
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = np.append(self._ids[: self._offsets[-1]], ids)
        self._offsets = np.append(self._offsets, self._offsets[-1] + offsets[1:])
        return indices


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcast tokenizer for use in tasks, with its end-of-document token id."""

    state: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "SharedTokenizer":
        """Read the tokenizer file on the driver and broadcast its contents to the executors."""
        return cls(
            spark.sparkContext.broadcast(
                {"definition": Path(path).read_text(encoding="utf-8")}
            ),
            end_id,
        )

    def narrowest_type(self) -> np.dtype:
        """Return little-endian uint16 if every token id fits, otherwise uint32."""
        max_id = max(
            self.end_id,
            *Tokenizer.from_str(self.state.value["definition"]).get_vocab().values(),
        )
        return np.dtype("<u2") if max_id < 1 << 16 else ID_TYPE

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts, each followed by the end id, and each text's offset."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        state = self.state.value
        if "encoder" not in state:
            state["encoder"] = TokenEncoder(state["definition"])
        ids, offsets = state["encoder"].encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )
