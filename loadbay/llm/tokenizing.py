"""Token ids of batches of texts, inside a task."""

from __future__ import annotations

from functools import lru_cache
from itertools import batched
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_IDS = pa.list_(pa.uint32())
_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 200
_PROBE = " It's  two\twords, 12 3\n\nAnd émore . "


class TextEncoder:
    """Encodes texts exactly as its tokenizer does without special tokens around them.

    A tokenizer that drops white space gives a text the ids of its words, one after the other. Each distinct word is
    then encoded once and remembered, which is many times faster than encoding every text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._goes_by_word = self._ids_of(_PROBE) == [
            id_ for word in _PROBE.split() for id_ in self._ids_of(word)
        ]
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by `end_id`, and how many of them belong to each text."""
        if self._goes_by_word:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            ends = words.offsets.to_numpy()[1:]
            numbered = words.values.dictionary_encode()
            del words
            pieces = self._recall(numbered.dictionary)
            order = numbered.indices.to_numpy()
        else:
            pieces = pa.array((self._ids_of(text.as_py()) for text in texts), _IDS)
            order = np.arange(len(texts))
            ends = np.arange(len(texts)) + 1

        order = np.insert(order, ends, len(pieces))
        ids = pa.concat_arrays([pieces, pa.array([[end_id]], _IDS)]).take(order)
        id_ends = ids.offsets.to_numpy()[ends + np.arange(1, len(ends) + 1)]
        return ids.values.to_numpy(), np.diff(id_ends, prepend=0)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _recall(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. When memory is full its older half stays, which holds the frequent ones."""
        if len(self._words) > _REMEMBERED_WORDS:
            n_kept = _REMEMBERED_WORDS // 2
            self._words, self._word_ids = self._words[:n_kept], self._word_ids[:n_kept]
        place = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        remembered_at = np.full(len(words), -1)
        known = np.flatnonzero(place >= 0)
        remembered_at[place[known]] = known

        new_words = words.filter(remembered_at < 0)
        remembered_at[remembered_at < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = map(
            self._encode_words,
            batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL),
        )
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(remembered_at)

    def _encode_words(self, words: tuple[str, ...]) -> pa.Array:
        """One call for many words costs half as much as a call for each. The offsets tell which ids are whose."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64) + 1)
        bounds = np.append(0, np.searchsorted(token_starts, word_ends)).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, np.array(encoding.ids, np.uint32))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """The worker's encoder for the text of a tokenizer file. Its tasks use it one after another."""
    return TextEncoder(definition)
