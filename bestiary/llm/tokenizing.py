"""Encode batches of texts as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bestiary.llm.arrays import map_text_chunks, list_array, slice_by_bytes

# Bytes of text per chunk when encoding distinct words, and when assembling token ids.
_VOCABULARY_BYTES = 32 * 2**20
_CHUNK_BYTES = 2**18

# The overhead of a tokenizer call exceeds the cost of encoding a word, so words are batched into lines of this size.
_LINE_BYTES = 2**13

_CLOSING_PUNCTUATION = r"""([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?)"]+)$"""


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition that is shipped to the executors.

    ``word_by_word`` declares that the tokenizer drops whitespace, never merges across it, and never merges a letter
    with its word's trailing punctuation. Each distinct word in a batch is then encoded only once, which is several
    times faster and produces the same ids.
    """

    definition: str
    word_by_word: bool = False

    @classmethod
    def from_file(
        cls, name: str, folder: str | None = None, word_by_word: bool = False
    ) -> Vocabulary:
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), word_by_word)


class Encoder:
    """A per-task tokenizer instance."""

    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = vocabulary.word_by_word
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        token_to_id = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in token_to_id.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, without adding special tokens."""
        if self._word_by_word:
            for chunk in slice_by_bytes(texts, _VOCABULARY_BYTES):
                yield from self._encode_words(texts[chunk])
        else:
            for chunk in slice_by_bytes(texts, _CHUNK_BYTES):
                ids = self._encode_each(texts[chunk])
                yield from np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def _encode_words(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words, word_offsets = _split_words(texts)
        word_ids = self._encode_distinct(words.dictionary)
        for chunk in slice_by_bytes(texts, _CHUNK_BYTES):
            offsets = word_offsets[chunk.start : chunk.stop + 1]
            ids = word_ids.take(words.indices[offsets[0] : offsets[-1]])
            yield from np.split(
                ids.values.to_numpy(),
                ids.offsets.to_numpy()[offsets[1:-1] - offsets[0]],
            )

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        parts, part_offsets = _split_words(
            pc.replace_substring_regex(words, _CLOSING_PUNCTUATION, r"\1 \2")
        )
        is_alpha = pc.utf8_is_alpha(parts.dictionary).to_numpy(zero_copy_only=False)
        alpha_ids = map_text_chunks(
            self._encode_line, parts.dictionary.filter(is_alpha), _LINE_BYTES
        )
        other_ids = map_text_chunks(
            self._encode_each, parts.dictionary.filter(~is_alpha), _LINE_BYTES
        )
        positions = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_ids) + np.cumsum(~is_alpha)
            )
            - 1
        )
        ids = pa.concat_arrays([alpha_ids, other_ids]).take(
            positions[parts.indices.to_numpy()]
        )
        return list_array(ids.values, ids.offsets.to_numpy()[part_offsets])

    def _encode_line(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words as one line if each gets exactly one end-of-word marker, and separately otherwise."""
        ids = self._encode_each(
            pa.array([" ".join(words.to_numpy(zero_copy_only=False))])
        ).values
        word_ends = np.flatnonzero(self._ends_word[ids.to_numpy()])
        return (
            list_array(ids, np.append(0, word_ends + 1))
            if len(word_ends) == len(words)
            else self._encode_each(words)
        )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words = pc.ascii_split_whitespace(texts)
    return words.values.dictionary_encode(), words.offsets.to_numpy()
