"""Word-level encoding for tokenizers that give a word the same token IDs in any context."""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

from tokenizers import Tokenizer

_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


class WordEncoder:
    """Word encoder with a fast path that skips normalization and pre-tokenization, which take twice as long as merging.

    Most words are Latin letters with optional trailing punctuation. The tokenizer's handling of these characters
    is precomputed, so such words go directly to its model. All other words use the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        normalized = {letter: "".join(self._split(letter)) for letter in _LATIN_LETTERS}
        char_map = {
            letter: norm
            for letter, norm in normalized.items()
            if self._split(f"a{letter}a") == [f"a{norm}a"]
        }
        punctuation = "".join(
            char
            for char in string.punctuation
            if self._split(f"a{char}") == ["a", char]
        )
        self._spelling = str.maketrans(char_map)
        self._plain_word = re.compile(
            f"({_char_run_pattern(char_map)})({_char_run_pattern(punctuation)})"
        )
        if any(
            self._plain_word.fullmatch(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        ):
            # A matching word could contain an added token, so disable the fast path.
            self._plain_word = re.compile("()()")
        self._encode_marks = lru_cache(1024)(self._encode_fully)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the tokenizer uses an end-of-word suffix, drops whitespace and has a pre-tokenizer."""
        has_word_suffix = bool(
            json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix")
        )
        drops_whitespace = not tokenizer.encode(
            " \t\n\v\f\r", add_special_tokens=False
        ).ids
        return (
            has_word_suffix and drops_whitespace and tokenizer.pre_tokenizer is not None
        )

    def encode(self, words: Iterable[str]) -> Iterator[bytes]:
        """Yield each word's token IDs as packed bytes."""
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if match := self._plain_word.fullmatch(word):
                ids = [
                    token.id for token in tokenize(match[1].translate(self._spelling))
                ]
                yield array("I", ids).tobytes() + self._encode_marks(match[2])
            else:
                yield self._encode_fully(word)

    def _encode_fully(self, word: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(word, add_special_tokens=False).ids
        ).tobytes()

    def _split(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return [
            part
            for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]


def _char_run_pattern(characters: Iterable[str]) -> str:
    return f"[{re.escape(''.join(characters))}]*" if characters else ""
