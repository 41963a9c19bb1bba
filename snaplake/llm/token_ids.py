"""Token ids of whole Arrow batches of text, with each distinct word encoded once.

Tokenizers here never join characters across a space that stands between two
other characters.  So a text is cut before each such space, distinct pieces are
encoded, and the ids are gathered back in order.  Texts with longer runs of
white space around a space are encoded whole.

Tokenizers of the library encode many new pieces as one long text, whose ids are
then told apart, so that no Python code runs per piece.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snaplake.llm.word_hashes import blocks

#: Pieces remembered between batches; the memory starts afresh beyond that.
REMEMBERED = 600_000
#: Longer pieces, such as texts encoded whole, are forgotten after their batch.
LONGEST_REMEMBERED = 64
#: A tokenizer's memory of pieces and their ids starts afresh beyond that.
REMEMBERED_BYTES = 16 * 2**20
#: New pieces that a tokenizer gets as one text.
PIECES_A_TEXT = 2000
#: Text that is encoded at once; the more, the more words repeat.
TEXT_AT_ONCE = 4 * 2**20
_GAP = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_WIDE_GAP = rf"{_GAP} (?:{_GAP}|\z)"

#: From texts to their ids, as 32-bit numbers in a row.
EncodeMany = Callable[[list[str]], list[bytes]]
# Stands between pieces where no id tells that a piece begins.
_MARK = "\x00"
_NOT_JOINED = rf"^(?:{_GAP}|\z)|{_GAP}\z|{_MARK}"
_STOPS = ".,;:!?"


class Ids(NamedTuple):
    """Ids of consecutive texts; text ``i`` has those from ``first[i]`` up to ``first[i + 1]``."""

    values: np.ndarray
    first: np.ndarray


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _gather(values: np.ndarray, first: np.ndarray, pick: np.ndarray) -> np.ndarray:
    """The slices ``pick`` of ``values``, one after the other."""
    size = first[pick + 1] - first[pick]
    shift = first[pick] - (np.cumsum(size) - size)
    return values[np.repeat(shift, size) + np.arange(size.sum())]


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]:
    """Texts without nulls, which of them are encoded whole, their pieces without the spaces between, and where each text's pieces begin."""
    texts = pc.cast(pc.fill_null(texts, ""), pa.large_string())
    whole = pc.match_substring_regex(texts, _WIDE_GAP).to_numpy(zero_copy_only=False)
    parts = pc.split_pattern(pc.if_else(pa.array(whole), pa.scalar("", texts.type), texts), " ")
    return texts, whole, parts.flatten(), _offsets(parts.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))


def _without_stops(piece: str) -> str:
    """``piece`` without the punctuation after its last letter or digit, which always begins a new token."""
    core = piece.rstrip(_STOPS)
    return core if core and core[-1].isalnum() else piece


class WordwiseEncoder:
    """Encodes batches of texts through ``encode``, which sees each distinct piece once."""

    def __init__(self, encode: EncodeMany):
        self.encode = encode
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = {p: _without_stops(p) for p in pieces if p not in known}
        parts = list({x for p, core in new.items() for x in (core, p[len(core):]) if x and x not in known})
        known.update(zip(parts, self.encode(parts)))
        known[""] = b""
        known.update([(p, known[core] + known[p[len(core):]]) for p, core in new.items() if len(core) < len(p)])

    def __call__(self, texts: pa.Array) -> Ids:
        texts, whole, parts, bounds = _cut(texts)
        coded = parts.dictionary_encode()
        pieces = [" " + w for w in coded.dictionary.to_pylist()]
        pick = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # The first piece of a text has no space before it, and a text encoded whole is one piece.
        starts = [pieces[i][1:] for i in pick[bounds[:-1]].tolist()]
        for i in np.flatnonzero(whole).tolist():
            starts[i] = texts[i].as_py()
        place = {w: len(pieces) + i for i, w in enumerate(dict.fromkeys(starts))}
        pick[bounds[:-1]] = [place[s] for s in starts]
        pieces += place
        self._learn(pieces)
        ids = [self.known[p] for p in pieces]
        for long in [p for p in pieces if len(p) > LONGEST_REMEMBERED]:
            self.known.pop(long, None)
            self.known.pop(_without_stops(long), None)
        first = _offsets(np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4)
        size = _offsets((first[1:] - first[:-1])[pick])
        return Ids(_gather(np.frombuffer(b"".join(ids), dtype=np.uint32), first, pick), size[bounds])


def _one_after_other(parts: list[Ids]) -> Ids:
    return Ids(np.concatenate([p.values for p in parts]), _offsets(np.concatenate([np.diff(p.first) for p in parts])))


class TokenizerEncoder:
    """Encodes batches of texts through a tokenizer of the library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        # The letter for a space is nowhere but before a piece.
        self.begins = np.array([bool(space) and (token or "").startswith(space) for token in tokens])
        if not space:
            self.begins[self._ids([_MARK])[0]] = True
        self.before, self.marked = ("" if space else f" {_MARK}"), not space
        self.forget()

    def forget(self) -> None:
        """Give the memory of remembered pieces back, for steps that need it more."""
        self.words, self.known = pa.array([], pa.large_string()), Ids(np.zeros(0, np.uint32), np.zeros(1, np.int64))
        pa.default_memory_pool().release_unused()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _singly(self, texts: list[str]) -> Ids:
        ids = self._ids(texts)
        return Ids(np.concatenate([np.zeros(0, np.uint32), *ids]), _offsets(np.fromiter(map(len, ids), np.int64, len(ids))))

    def _joined(self, words: list[str]) -> Ids:
        """Ids of words that each follow a space, encoded as one text."""
        (ids,) = self._ids(["".join([f"{self.before} {w}" for w in words])])
        begins = self.begins[ids]
        first = np.append(np.flatnonzero(begins), len(ids))
        if len(first) != len(words) + 1:
            return self._singly([f" {w}" for w in words])
        return Ids(ids[~begins], first - np.arange(len(first))) if self.marked else Ids(ids, first)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """The place of each of these distinct words among the known ones, as it reads behind a space."""
        if self.words.nbytes + self.known.values.nbytes + self.known.first.nbytes > REMEMBERED_BYTES:
            self.forget()
        place = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().astype(np.int64)
        missing = np.flatnonzero(place < 0)
        alone = pc.match_substring_regex(words.take(pa.array(missing)), _NOT_JOINED).to_numpy(zero_copy_only=False)
        place[missing[~alone]] = len(self.words) + np.arange((~alone).sum())
        place[missing[alone]] = len(self.words) + (~alone).sum() + np.arange(alone.sum())
        new, single = (words.take(pa.array(missing[which])) for which in (~alone, alone))
        found = [self._joined(new[i : i + PIECES_A_TEXT].to_pylist()) for i in range(0, len(new), PIECES_A_TEXT)]
        self.known = _one_after_other([self.known, *found, self._singly([f" {w}" for w in single.to_pylist()])])
        self.words = pa.concat_arrays([self.words, new, single])
        return place

    def __call__(self, texts: pa.Array) -> Ids:
        texts, whole, parts, bounds = _cut(texts)
        coded = parts.dictionary_encode()
        pick = self._learn(coded.dictionary)[coded.indices.to_numpy()]
        # The first piece of a text has no space before it, and a text encoded whole is one piece.
        starts = pc.if_else(pa.array(whole), texts, parts.take(pa.array(bounds[:-1]))).dictionary_encode()
        pick[bounds[:-1]] = len(self.words) + starts.indices.to_numpy()
        ids = _one_after_other([self.known, self._singly(starts.dictionary.to_pylist())])
        size = _offsets(np.diff(ids.first)[pick])
        return Ids(_gather(ids.values, ids.first, pick), size[bounds])


_loaded: dict[str, TokenizerEncoder] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def wordwise_tokenizer(path: str) -> TokenizerEncoder:
    """An encoder for the tokenizer definition at ``path``, kept for the life of the worker."""
    if path not in _loaded:
        _loaded[path] = TokenizerEncoder(path)
    return _loaded[path]


def encoded(batches: Iterator[pa.RecordBatch], encode: Callable[[pa.Array], Ids], end: int | None = None) -> Iterator[tuple[pa.RecordBatch, Ids]]:
    """Blocks of rows with the ids of their column ``text``, each followed by the id ``end`` if given."""
    for batch in batches:
        for block in blocks(batch, "text", TEXT_AT_ONCE):
            ids = encode(block.column("text"))
            if end is not None:
                ids = Ids(np.insert(ids.values, ids.first[1:], end), ids.first + np.arange(len(ids.first)))
            yield block, ids
