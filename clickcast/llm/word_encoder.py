"""A BPE tokenizer that caches the token ids of each distinct word."""

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clickcast.llm.batches import values

# A word starts at a space preceded by non-whitespace. Tokens never span this boundary.
WORD_START = re.compile(r"(?= )(?<=\S)")

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_WIDE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)

_LATIN_LETTERS = [*filter(str.isalpha, map(chr, range(0x250)))]
_DELIMITERS = '\n.,;:!?"()#*$%&'
_DELIMITER_PATTERN = re.compile(f"([{_DELIMITERS}]+)")
_MAX_CACHED_CHARS = 2**23
_PROBE_TEXT = " It's  a café,  naïve Ünï!? x́ ́y 12.5%\n\n ΟΔΟΣ 漢字 end.\nNew \tz  "


class WordEncoder(dict):
    """Encodes text to the same ids as ``tokenizers``, packed as ``typecode`` integers.

    No special tokens are added. The dictionary is a word-to-ids cache, which is cleared when it
    exceeds a fixed size.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self.typecode = "H" if n_ids <= 2**16 else "I"
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(n_ids)), pa.string()
        )
        self._merge = self._tokenizer.model.tokenize
        self._gap_ids = lru_cache(2**12)(self._encode_gap)
        self._remembered_chars = 0
        self._learn_plain_spelling()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, WORD_START.split(text)))

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """Encode a batch of texts, processing only their distinct words in Python."""
        utf8_texts = [text.encode() for text in texts]
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, utf8_texts)])
        spaces = np.flatnonzero(data == ord(" "))
        prev_bytes = data[spaces - 1]
        second_prev_bytes = data[np.maximum(spaces - 2, 0)]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            spaces[
                (prev_bytes > ord(" ")) & ~np.isin(second_prev_bytes, _WIDE_SPACE_BYTES)
            ]
        ] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)

        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
        )
        words = words.dictionary_encode()
        distinct_word_ids = pa.array(
            [self[word] for word in values(words.dictionary)], pa.large_binary()
        )
        _, offsets, ids = distinct_word_ids.take(words.indices).buffers()
        id_offsets = np.frombuffer(offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return [
            ids[start:end].to_pybytes() for start, end in pairwise(id_offsets.tolist())
        ]

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode id lists as ``tokenizers`` does, keeping special tokens. Nulls decode to ''."""
        ids = id_lists.flatten()
        in_range = (pc.max(ids).as_py() or 0) < len(
            self._tokens
        ) and not self._tokens.null_count
        if self._tokenizer.decoder is None and in_range:
            # Without a decoder, the library joins the tokens with spaces.
            offsets = np.cumsum(
                [0, *id_lists.value_lengths().fill_null(0).tolist()], dtype=np.int32
            )
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._tokens.take(ids)), " "
            )
        sequences = (
            [] if row_ids is None else row_ids.tolist() for row_ids in values(id_lists)
        )
        return pa.array(
            (self._tokenizer.decode(row_ids, False) for row_ids in sequences),
            pa.string(),
        )

    def check(self) -> None:
        """Raise ValueError if the tokenizer's ids for a word depend on the surrounding words."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        spans_words = any(
            " " in token.content or token.rstrip for token in added_tokens
        )
        if spans_words or self.encode(_PROBE_TEXT) != self._from_library(_PROBE_TEXT):
            raise ValueError(
                "The tokenizer must split text into words before it merges"
            )

    def __missing__(self, word: str) -> bytes:
        if self._is_plain(word):
            ids = self._merged(word.translate(self._spelling))
        else:
            ids = self._from_parts(word) or self._from_library(word)
        self._remembered_chars += len(word)
        if self._remembered_chars > _MAX_CACHED_CHARS:
            self.clear()
            self._remembered_chars = 0
        self[word] = ids
        return ids

    def _merged(self, piece: str) -> bytes:
        return array(
            self.typecode, [token.id for token in self._merge(piece)]
        ).tobytes()

    def _from_library(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array(self.typecode, ids).tobytes()

    def _from_parts(self, word: str) -> bytes | None:
        """Encode runs of Latin letters followed by delimiters. Return None for any other word."""
        first, *rest = _DELIMITER_PATTERN.split(word)
        if not self._is_plain(first):
            return None
        parts = [self[first]]
        for delimiters, letters in zip(rest[::2], rest[1::2]):
            delimiter_ids = self._gap_ids(delimiters, bool(letters))
            if (
                delimiter_ids is None
                or letters
                and not (letters.isalpha() and self._is_plain(letters))
            ):
                return None
            parts += [delimiter_ids, self[letters]]
        return b"".join(parts)

    def _encode_gap(self, delimiters: str, before_letter: bool) -> bytes | None:
        """Encode delimiters after a letter. Return None unless they pre-tokenize separately."""
        first, *rest = self._pieces(
            f"a{delimiters}a" if before_letter else f"a{delimiters}"
        )
        if first != "a" or before_letter and (not rest or rest.pop() != "a"):
            return None
        return b"".join(map(self._merged, rest))

    def _learn_plain_spelling(self) -> None:
        """Probe how the tokenizer preprocesses Latin letters and a leading space for its model.

        Words made of those letters can then skip the normalizer and pre-tokenizer, which account
        for three quarters of tokenization time.
        """
        pieces_by_letter = {
            letter: self._pieces(f"a{letter}a") for letter in _LATIN_LETTERS
        }
        letter_map = {
            letter: pieces[0][1:-1]
            for letter, pieces in pieces_by_letter.items()
            if len(pieces) == 1
        }
        space_pieces = self._pieces(" a")
        self._spelling = str.maketrans(letter_map | {" ": "".join(space_pieces)[:-1]})
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_token_conflict = any(
            {*letter_map, *_DELIMITERS}.issuperset(token.content)
            for token in added_tokens
        )
        use_fast_path = (
            letter_map
            and len(space_pieces) == 1
            and self._pieces("a") == ["a"]
            and not has_token_conflict
        )
        self._is_plain = re.compile(
            f" ?[{''.join(letter_map)}]+" if use_fast_path else "(?!)"
        ).fullmatch

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


class SharedTokenizer:
    """A ``tokenizers`` file broadcast to the executors. Its size is bounded by the vocabulary.

    Relative paths are resolved against ``TOKENIZER_DIR``, if that is set.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        encoder = WordEncoder(definition)
        encoder.check()
        self.id_type = np.dtype(encoder.typecode)
        self._shipped = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> WordEncoder:
        """Return this process's encoder, stored on the broadcast so later tasks reuse its cache."""
        state = self._shipped.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(state["definition"])
        return state["encoder"]
