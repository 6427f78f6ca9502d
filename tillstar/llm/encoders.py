"""A common interface to open-source tokenizers for counting tokens and finding safe split points.

A stable boundary is an offset where the tokens on each side are independent of the text on the
other side. If no boundary can be proven stable for a tokenizer, none are reported and its texts are
encoded without splitting.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import sentencepiece
import tokenizers

_SPACE_MARK = "▁"
_SPACE_BETWEEN_LETTERS = re.compile(r"(?<=[^\W\d_]) [^\W\d_]")


class SentencePieceEncoder:
    """Encoder backed by a SentencePiece model.

    Every token is a vocabulary piece. If two adjacent characters never occur as a bigram in any
    piece, no token or merge can span them, so the two sides are encoded independently.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def counts(self, texts: list[str]) -> list[int]:
        return [len(self.processor.encode(text)) for text in texts]

    def boundaries(
        self, text: str, candidates: Iterable[int]
    ) -> tuple[int, dict[int, int]]:
        """Return the total token count and the token count before each stable candidate offset."""
        token_ids = self.processor.encode(text)
        escaped = text.replace(" ", _SPACE_MARK)
        normalised = self.processor.normalize(text)
        token_ends = np.cumsum(self._widths[token_ids]) - (
            len(normalised) - len(escaped)
        )
        # Offsets are invalid if normalisation changed the text or unknown characters were merged.
        if normalised not in (escaped, _SPACE_MARK + escaped) or token_ends[
            -1:
        ].tolist() != [len(text)]:
            return len(token_ids), {}
        stable_offsets = [
            pos
            for pos in candidates
            if escaped[pos - 1 : pos + 1] not in self._neighbours
        ]
        return len(token_ids), dict(
            zip(
                stable_offsets,
                np.searchsorted(token_ends, stable_offsets, "right").tolist(),
            )
        )

    @cached_property
    def _pieces(self) -> list[str]:
        return self.processor.id_to_piece(list(range(self.processor.get_piece_size())))

    @cached_property
    def _neighbours(self) -> set[str]:
        return {
            left + right for piece in self._pieces for left, right in pairwise(piece)
        }

    @cached_property
    def _widths(self) -> np.ndarray:
        """Character count per token; a byte-fallback character is counted at its leading byte."""
        widths = np.array([len(piece) for piece in self._pieces])
        widths[self.processor.unk_id()] = 1
        for byte in range(256):
            if self.processor.is_byte(
                token_id := self.processor.piece_to_id(f"<0x{byte:02X}>")
            ):
                widths[token_id] = not 0x80 <= byte < 0xC0
        return widths


class HuggingFaceEncoder:
    """Encoder backed by a Hugging Face ``tokenizers`` file.

    The pre-tokenizer splits the text into words, which are encoded independently. If a single space
    between two letters starts a new word, it does so regardless of the preceding text.
    """

    def __init__(self, model: bytes):
        self.tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.has_phrases = any(" " in token.content.strip() for token in added_tokens)

    def counts(self, texts: list[str]) -> list[int]:
        return [
            len(self.tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]

    def boundaries(
        self, text: str, candidates: Iterable[int]
    ) -> tuple[int, dict[int, int]]:
        """Return the total token count and the token count before each stable candidate offset."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        word_ids = encoding.word_ids
        stable_boundaries = {}
        for pos in () if self.has_phrases else candidates:
            token_idx = bisect_left(offsets, (pos, 0))
            if _SPACE_BETWEEN_LETTERS.match(text, pos) and 0 < token_idx < len(
                word_ids
            ):
                if (
                    offsets[token_idx - 1][1] == pos
                    and word_ids[token_idx - 1] != word_ids[token_idx]
                ):
                    stable_boundaries[pos] = token_idx
        return len(encoding), stable_boundaries


Encoder = SentencePieceEncoder | HuggingFaceEncoder


def encoder_factory(path: str) -> Callable[[], Encoder]:
    """Read a ``.model`` or ``.json`` file on the driver and return an encoder factory for tasks."""
    encoder_classes = {".model": SentencePieceEncoder, ".json": HuggingFaceEncoder}
    if (suffix := Path(path).suffix) not in encoder_classes:
        raise ValueError(
            f"a tokenizer file must end in {' or '.join(encoder_classes)}: {path}"
        )
    return partial(encoder_classes[suffix], Path(path).read_bytes())
