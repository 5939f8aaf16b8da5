"""Fast, exact encoding of whole texts with a `tokenizers` vocabulary file.

Byte-pair encoding works inside one word at a time, so a text's ids are the
ids of its words in a row.  ``TextEncoder`` cuts some hundred texts at a time
into words, looks each different word up once, and puts the texts' ids together
from these.  It keeps the ids of words it has met and asks the tokenizer only
for new ones.  Full stops, commas and line breaks are words of their own, so
that a word is new only once, whatever follows it.  A new word of plain letters
goes to the tokenizer's model at once, past the steps that normalize and cut a text.
The ids equal those of ``Tokenizer.encode`` for tokenizers that cut between a
non-space character and a following single space, as byte-level ones and those
that drop white space do.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from clicktide.worker import ship_by_value

ship_by_value(__name__)

_LETTERS = "".join(c for c in map(chr, range(256)) if re.match("[A-Za-zÀ-ÖØ-öø-ÿ]", c))
_LETTERS_ONLY = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Stand before a text's first word, and before other words that have no space before them.
_FIRST, _GLUED = "\x02", "\x01"
#: A word or a line break and the next line's first word, then punctuation.
_PLAIN = re.compile(rf"({_GLUED})?(\n)?([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:*$#&%]+)?")
#: A full stop or comma that may belong to what is before it, as it follows neither a letter nor a digit.
_JOINED_MARK = "(^|[^0-9A-Za-zÀ-ÖØ-öø-ÿА-я])[.,]"
#: Bytes of the texts that are cut into words at a time.
_GROUP_BYTES = 4_000_000


class _TouchesSpace(Exception):
    """A word begins or ends in white space, so that it can't be encoded on its own."""


class _Words(dict):
    """The ids of `` `` + word, or of a glued word alone, as bytes, found when first asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self._tokenizer, self._model = tokenizer, tokenizer.model
        self._older: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}
        self._seen_as = self._letters_seen_by_model()
        self._ignores_case = self._seen_as and all(
            self._seen_as[1][ord(c)] == self._seen_as[1][ord(c.lower())] for c in _LETTERS
        )
        self._keeps_ascii = self._seen_as and all(self._seen_as[1][ord(c)] == c for c in ascii_lowercase)
        self._id_bytes = [i.to_bytes(4, "little") for i in range(max(tokenizer.get_vocab().values()) + 1)]

    def _letters_seen_by_model(self) -> tuple[str, dict[int, str]] | None:
        """What the model gets for a leading space and for each letter; None if that depends on their neighbours."""
        normalizer, cutter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        if cutter is None:
            return None

        def pieces(text: str) -> list[str]:
            return [p for p, _ in cutter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

        letters = {ord(c): "".join(pieces(c)) for c in _LETTERS}
        space = "".join(pieces(" a")).removesuffix(letters[ord("a")])
        whole = _LETTERS.translate(letters)
        return (space, letters) if pieces(" " + _LETTERS) == [space + whole] and pieces(_LETTERS) == [whole] else None

    def encode(self, text: str) -> bytes:
        """The ids of a text by the whole tokenizer."""
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _letter_run(self, word: str, space: str) -> bytes:
        seen = word if self._keeps_ascii and word.isascii() and word.islower() else word.translate(self._seen_as[1])
        return b"".join([self._id_bytes[t.id] for t in self._model.tokenize(space + seen)])

    def _part(self, part: str) -> bytes:
        """Punctuation or a line break."""
        if part not in self._parts:
            if len(part) > 8:
                return self.encode(part)
            self._parts[part] = self.encode(part)
        return self._parts[part]

    def age(self) -> None:
        """Forget the words that were not asked for since the last call."""
        self._older = dict(self)
        self.clear()

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._find(word)
        self[word] = ids
        return ids

    def _find(self, word: str) -> bytes:
        if self._seen_as and _LETTERS_ONLY.fullmatch(word) and not (self._ignores_case and not word.islower()):
            return self._letter_run(word, self._seen_as[0])
        match = self._seen_as and _PLAIN.fullmatch(word)
        if match:
            glued, line, letters, mark = match.groups()
            if mark:
                return self[word.removesuffix(mark)] + self._part(mark)
            if line:
                return self._part(line) + self[_GLUED + letters]
            if self._ignores_case and not word.islower():
                return self[word.lower()]
            return self._letter_run(letters, "" if glued else self._seen_as[0])
        alone = word.startswith((_FIRST, _GLUED))
        text = word[1:] if alone else word
        inner = text.removeprefix("\n") if alone else text
        if not inner or inner[0].isspace() or inner[-1].isspace():
            raise _TouchesSpace
        return self.encode(text if alone else " " + text)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    About ``max_words`` words are remembered at most; beyond that, those not met
    for long are forgotten, which costs time and never changes an id.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 600_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._max_words = max_words
        self._words = _Words(self._tokenizer)

    @classmethod
    def of_worker(cls, tokenizer_json) -> TextEncoder:
        """The encoder for a broadcast tokenizer in this Python worker.

        It is kept on the class, which outlives a task, so that later tasks of
        the same worker find the words of earlier ones.
        """
        made = getattr(cls, "made", None)
        if made is None or made[0] != hash(tokenizer_json.value):
            made = cls.made = (hash(tokenizer_json.value), cls(tokenizer_json.value))
        return made[1]

    def ids_ending_in(self, ends: tuple[str, ...]) -> np.ndarray:
        """Whether each id's own text ends in one of ``ends``, as an array over the vocabulary."""
        vocabulary = self._tokenizer.get_vocab()
        found = np.zeros(max(vocabulary.values()) + 1, bool)
        found[[i for token, i in vocabulary.items() if token.removesuffix("</w>").endswith(ends)]] = True
        return found

    def _ids_of(self, words: list[str]) -> tuple[list[bytes], np.ndarray]:
        """The ids of each word, and which words can't be encoded on their own."""
        found, touching = list(map(self._words.get, words)), np.zeros(len(words), bool)
        for i, ids in enumerate(found):
            if ids is None:
                try:
                    found[i] = self._words[words[i]]
                except _TouchesSpace:
                    found[i] = b""
                    touching[i] = True
        return found, touching

    def _encode_group(self, texts: pa.Array) -> Iterator[bytes]:
        apart = pc.replace_substring(texts, "\n", f" {_GLUED}\n")
        marks_apart = apart
        for mark in ".,":
            marks_apart = pc.replace_substring(marks_apart, mark, f" {_GLUED}{mark}")
        apart = pc.if_else(pc.match_substring_regex(texts, _JOINED_MARK), apart, marks_apart)
        words = pc.split_pattern(pc.utf8_replace_slice(apart, 0, 0, _FIRST), " ")
        coded = words.values.dictionary_encode()
        codes, ends = coded.indices.to_numpy(), words.offsets.to_numpy()
        found, touching = self._ids_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())

        # The ids of all texts in a row, gathered from those of the different words.
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        counts = sizes[codes]
        before = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat((np.cumsum(sizes) - sizes)[codes] - before[:-1], counts)
        places += np.arange(len(places))
        ids = np.frombuffer(b"".join(found), "<u4")[places]

        whole = pc.match_substring_regex(texts, f"[{_FIRST}{_GLUED}]").to_numpy(zero_copy_only=False).copy()
        whole[np.searchsorted(ends, np.flatnonzero(touching[codes]), "right") - 1] = True
        bounds = before[ends].tolist()
        for i, by_tokenizer in enumerate(whole.tolist()):
            yield self._words.encode(texts[i].as_py()) if by_tokenizer else ids[bounds[i] : bounds[i + 1]].tobytes()

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each whole text as bytes; null is an empty text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        groups = np.cumsum(pc.binary_length(texts).to_numpy()) // _GROUP_BYTES
        starts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
        for start, end in zip(starts, starts[1:]):
            yield from self._encode_group(texts.slice(start, end - start))
            if 2 * len(self._words) > self._max_words:
                self._words.age()

    def encode_bytes(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text as bytes."""
        return list(self.encode_column(pa.array(texts, pa.string())))


def broadcast_tokenizer(spark: SparkSession, path: str):
    """Read a tokenizer file (a few MB) on the driver and share it with the executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
