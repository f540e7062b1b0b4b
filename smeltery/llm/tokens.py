"""Batch encoding of texts to token ids, using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from smeltery.llm.words import TokenizedTexts, counts_to_offsets

REMEMBERED_BYTES = 32 << 20

_ENCODE_CHUNK_SIZE = 2048
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"

# A tokenizer supports per-word encoding if this text and its separately encoded parts give the same ids.
_PROBE = " Été,\n\tTWO  words?! "
_PROBE_PARTS = ("été", ",", "two", "words", "?!")


class Encoder:
    """Produces exactly the ids of ``Tokenizer.encode`` without special tokens, followed by ``end_id``.

    Nearly all words in a corpus are repeats. If the tokenizer ignores whitespace and case, each word is encoded
    once and cached, which is several times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab_size(), end_id) < 2**16 else "<u4"
        )
        self._end = np.array([end_id], self.id_type).tobytes()
        self._forget()
        self._by_word = self._encode([_PROBE]) == [
            b"".join(self._encode(list(_PROBE_PARTS)))
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as the raw bytes of an ``id_type`` array."""
        ids = (
            self._word_by_word(texts)
            if self._by_word
            else pa.array(self._encode(texts.to_pylist()), pa.binary())
        )
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        vocab = words.vocabulary
        is_plain_word = pc.match_substring_regex(vocab, _PLAIN_WORD)
        stripped = pc.ascii_rtrim(vocab, _PUNCTUATION)
        normalized = pc.if_else(is_plain_word, pc.utf8_lower(stripped), vocab)
        has_punct = pc.and_(is_plain_word, pc.not_equal(stripped, vocab))
        punct = pc.replace_substring_regex(
            pc.if_else(has_punct, vocab, None), f"^[^{_PUNCTUATION}]+", ""
        ).fill_null("")
        cached_ids = self._recall(
            pa.concat_arrays([normalized, punct]).cast(pa.string())
        )
        ids = pc.binary_join_element_wise(
            cached_ids[: len(normalized)], cached_ids[len(normalized) :], b""
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(
                counts_to_offsets(words.counts), ids.take(words.codes)
            ),
            b"",
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(self._encode(cache_misses.to_pylist()), pa.binary())]
        )
        return self._ids.take(cache_indices[encoded.indices])

    def _encode(self, texts: list[str]) -> list[bytes]:
        chunks = (
            texts[start : start + _ENCODE_CHUNK_SIZE]
            for start in range(0, len(texts), _ENCODE_CHUNK_SIZE)
        )
        encodings = (
            self._tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
            for chunk in chunks
        )
        return [
            array(self.id_type.char, encoding.ids).tobytes()
            for encoding in chain.from_iterable(encodings)
        ]
