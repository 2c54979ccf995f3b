"""Token ids of whole texts with a ``tokenizers`` vocabulary file.

Such a tokenizer never looks across white space, and a corpus repeats its words.
So each distinct word is encoded once per worker and texts are put together from
their words' ids; the result equals encoding the whole text.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lorekeep.llm.words import spread

END_ID = 1
KEPT_WORDS = 1_000_000
JOINED = 64


def vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=1)
def encoder(vocabulary_text: str, kept_words: int = KEPT_WORDS) -> Encoder:
    """The worker's encoder for a vocabulary; it stays with its known words between tasks."""
    return Encoder(vocabulary_text, kept_words)


class Encoder:
    """Encodes texts word by word, keeping the ids of about ``kept_words`` words.

    A million of them take some 450 MB of a worker; fewer take less and are encoded more often.
    """

    def __init__(self, vocabulary_text: str, kept_words: int = KEPT_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary_text)
        self.kept_words = kept_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.ids = np.zeros(0, np.uint32)
        self.starts = self.lengths = np.zeros(1, np.int64)

    def _learn(self, new: list[str]) -> None:
        """Encode new words, many in one text, and part the ids by their character offsets."""
        groups = [new[i : i + JOINED] for i in range(0, len(new), JOINED)]
        ids, lengths = [self.ids], [self.lengths]
        for group, coded in zip(
            groups,
            self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False),
            strict=True,
        ):
            sizes = np.fromiter(map(len, group), np.int64, len(group)) + 1
            word = np.searchsorted(np.cumsum(sizes), [start for start, _ in coded.offsets], side="right")
            ids.append(np.array(coded.ids, np.uint32))
            lengths.append(np.bincount(word.astype(np.int64), minlength=len(group)))
        for word in new:
            self.known[word] = len(self.known)
        self.ids = np.concatenate(ids)
        self.lengths = np.concatenate(lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: pa.Array, end_id: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's number of ids.

        A null text is an empty one. ``end_id`` is appended to every text unless None.
        """
        if len(self.known) > self.kept_words:
            self._forget()
        plain = texts.cast(pa.large_string()).fill_null("")
        for space in "\n\t\r":
            plain = pc.replace_substring(plain, space, " ")
        split = pc.split_pattern(plain, " ")
        # Each distinct word of the slice is looked up once.
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self.known]
        if new:
            self._learn(new)
        n_words = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        lengths = self.lengths[slots]
        ids = self.ids[spread(self.starts[slots], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(n_words)]
        if end_id is not None:
            ids = np.insert(ids, ends, end_id)
            ends = ends + np.arange(1, len(ends) + 1)
        return ids, np.diff(ends, prepend=0)


def binary_rows(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Runs of ids as binary rows of little-endian unsigned 32-bit integers."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths * 4, out=offsets[1:])
    rows = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]
    )
    return rows.cast(pa.binary())
