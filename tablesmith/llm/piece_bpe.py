"""Exact SentencePiece BPE encoding by backtracking, and decoding.

Merging the best pair first has a local test: a row of tokens is what merging gives if
and only if every two neighbours would come out of merging their own text. The
encoder therefore takes the longest token at each place, as an Aho-Corasick
automaton finds them, checks it against its neighbour, and on a mismatch tries
shorter tokens or steps back. A bit field remembers places from which no way leads on.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Pieces hold space marks at their start only, so no merge crosses these cuts.
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
TEXTS_AT_ONCE = 500
CACHED_CHUNKS, CACHED_PAIRS, CACHED_CHARS = 300_000, 500_000, 48


class PieceBpe:
    """Encoder and decoder for one BPE model file with byte fallback."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.normalize = model.normalize
        self.end_id = model.eos_id()
        self.ids: dict[str, int] = {}
        self.bytes_ids = {}
        self.written: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes_ids[int(piece[3:5], 16)] = i
                self.written.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.written.append(b"" if model.is_control(i) else " ⁇ ".encode())
            else:
                self.ids[piece] = i
                self.written.append(piece.replace(SPACE, " ").encode())
        if len(self.bytes_ids) != 256 or any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError(f"{model_file}: needs byte fallback, and space marks only at the start of pieces")
        self.costs = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.recent: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def merge(self, text: str) -> list[str]:
        """Merge a short text step by step: of all neighbours that form a piece, the best and leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            costs = [self.costs.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            best = min(costs)
            if best == math.inf:
                break
            at = costs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the two tokens' joined text gives the two tokens again."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= CACHED_PAIRS:
                self.fits.clear()
            known = self.fits[left, right] = self.merge(left + right) == [left, right]
        return known

    def _chunk(self, text: str) -> tuple[int, ...]:
        lengths: list[list[int]] = [[] for _ in text]
        for end, length in self.automaton.iter(text):
            lengths[end - length + 1].append(length)  # ends rise, so the longest comes last
        failed, at, tokens, tried = 0, 0, [], []
        choice = len(lengths[0]) or 1
        while at < len(text):
            options = lengths[at] or [1]  # a character without a piece stands alone, as its bytes
            while choice:
                choice -= 1
                token = text[at:at + options[choice]]
                if not failed >> at + len(token) & 1 and (not tokens or self.compatible(tokens[-1], token)):
                    tokens.append(token)
                    tried.append(choice)
                    at += len(token)
                    choice = len(lengths[at]) or 1 if at < len(text) else 0
                    break
            else:
                # Tokens that fit up to a place are the only ones that do, so no other way leads on from it.
                failed |= 1 << at
                at -= len(tokens.pop())
                choice = tried.pop()
        ids: list[int] = []
        for token in tokens:
            known = self.ids.get(token)
            ids += [known] if known is not None else [self.bytes_ids[b] for b in token.encode("utf-8", "replace")]
        return tuple(ids)

    def _remembered(self, chunk: str) -> tuple[int, ...]:
        """Ids of a chunk; the words in use stay in memory, and the others make room."""
        known = self.older.get(chunk) or self._chunk(chunk)
        if len(chunk) <= CACHED_CHARS:
            if len(self.recent) >= CACHED_CHUNKS:
                self.older, self.recent = self.recent, {}
            self.recent[chunk] = known
        return known

    def encode(self, text: str, add_end: bool = True) -> list[int]:
        """Ids of a whole text, as the library gives them without sampling."""
        ids: list[int] = []
        for chunk in CHUNK.findall(self.normalize(text)):
            ids += self.recent.get(chunk) or self._remembered(chunk)
        return [*ids, self.end_id] if add_end else ids

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, without the space that encoding puts first; broken bytes become U+FFFD."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=2)
def load(model_file: str) -> PieceBpe:
    """Load a model once for each Python worker."""
    return PieceBpe(model_file)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text (null: empty) with an end id, and decode it again.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``ids`` and ``decoded``. Repeated
    rows give repeated results; other columns are ignored.
    """
    return _encoded(documents, model_file, {"ids": pa.list_(pa.int32()), "decoded": pa.string()},
                    "ids array<int>, decoded string", lambda ids, text: (ids, text))


def encoding_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """As ``encode_documents``, with the number of ids and SHA-256 digests of ids and decoded text."""
    def digest(ids: list[int], text: str) -> tuple:
        return (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest())

    return _encoded(documents, model_file, {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()},
                    "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _encoded(documents: DataFrame, model_file: str, columns: dict[str, pa.DataType], schema: str,
             result: Callable[[list[int], str], tuple]) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(model_file)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                encoded = [model.encode(t or "") for t in batch.column("text").to_pylist()]
                rows = [result(ids, model.decode(ids)) for ids in encoded]
                found = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(columns.values())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", *columns])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, f"doc_id long, {schema}")
