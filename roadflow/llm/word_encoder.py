"""Text encoding with the tokenizers library, caching the result for each distinct word.

Word-level caching is valid for tokenizers that drop whitespace and split on punctuation. A probe
text checks for this; other tokenizers fall back to encoding whole texts.
"""

import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from roadflow.llm.arrays import from_list_array
from roadflow.llm.texts import TextBatch, byte_class
from roadflow.llm.vocabulary import PieceCache

_LETTERS = byte_class(bytes.isalpha)
_PUNCTUATION = byte_class(lambda byte: byte in b".,;:!?")
_WHITESPACE = byte_class(lambda byte: byte in b" \n")

# No letter below this code point combines with its neighbours in any Unicode normalization form.
_END_OF_LATIN = 0x250

_PROBE_TEXT = "It's 12  o'clock,  isn't\n\n it?! \tYes... ÉTÉ; a.b:c McCoy \n"
_ID_LIST_TYPE = pa.list_(pa.int32())


class WordEncoder:
    """Produces the same ids as ``Tokenizer.encode`` with no special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._spellings = self._letter_spellings()
        self._cache = PieceCache(self._encode_new_words)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " x".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        word_level_ids, _ = self._encode_by_words(TextBatch.of(pa.array([probe])))
        self.words_stand_alone = word_level_ids.tolist() == self._encode_text(probe)

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self.words_stand_alone:
            return self._encode_by_words(texts)
        encoded_texts = (
            self._encode_text(text.decode()) for text in texts.to_arrow().to_pylist()
        )
        ids, offsets = from_list_array(pa.array(encoded_texts, _ID_LIST_TYPE))
        return ids.to_numpy(), offsets

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_by_words(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Split before whitespace and before punctuation that follows a letter, then encode."""
        is_boundary = np.append(texts.mark(_WHITESPACE), True)
        is_boundary[1:-1] |= texts.mark(_LETTERS)[:-1] & texts.mark(_PUNCTUATION)[1:]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, offsets = self._cache.encode(TextBatch(texts.data, boundaries).to_arrow())
        return ids, offsets[np.searchsorted(boundaries, texts.offsets)]

    def _encode_new_words(self, pieces: pa.Array) -> pa.Array:
        """Encode cache misses. Plain Latin words go directly to the model, which is 4x faster."""
        model = self._tokenizer.model
        translation_table = self._spellings
        find_special_char = re.compile(
            f"[^ {''.join(map(chr, translation_table))}]"
        ).search

        def encode_piece(piece: bytes) -> list[int]:
            word = piece.lstrip(b" \n").decode()
            if not word or find_special_char(word):
                return self._encode_text(word)
            return [
                token.id for token in model.tokenize(word.translate(translation_table))
            ]

        return pa.array(
            map(encode_piece, pieces.to_numpy(zero_copy_only=False)), _ID_LIST_TYPE
        )

    def _letter_spellings(self) -> dict[int, str]:
        """Map each Latin letter that does not split a word to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        letters = filter(str.isalpha, map(chr, range(_END_OF_LATIN)))
        return {
            ord(letter): normalized
            for letter in letters
            if preprocess(f" a{letter}a")
            == [f"a{(normalized := ''.join(preprocess(letter)))}a"]
        }
