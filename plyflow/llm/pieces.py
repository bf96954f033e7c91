"""Encode and decode text with a SentencePiece BPE vocabulary, producing the same token ids as the library.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair is *compatible*: running BPE on
their concatenation gives the same two pieces. Encoding therefore needs no merge queue over the text. It takes the
longest match that is compatible with the previous piece, backtracks when there is none, and marks the failed position
so that it is never retried.
"""

import re
from array import array
from collections.abc import Collection
from functools import cached_property, lru_cache
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from plyflow.filesystem import Location
from plyflow.llm.frames import text_bytes
from plyflow.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from plyflow.llm.workers import (
    flatten,
    build_list_array,
    lengths_to_offsets,
    prepare_workers,
)

SPACE_MARKER = "▁"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_CACHED_WORDS = 1 << 19
_CACHED_PAIRS = 1 << 17
_LONGEST_CACHED_WORD = 64
# Frequent words appear early, so a full cache doesn't evict. It is cleared after this many misses in case the data drifts.
_MISSES_PER_REFILL = 16 * _CACHED_WORDS


class Tokenizer:
    """A tokenizer whose vocabulary is broadcast to all executors. ``path`` may be on any file system Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        prepare_workers(spark)
        self.model = PieceModel.parse(Location(spark, path).read_bytes())
        self._codec = spark.sparkContext.broadcast(PieceCodec(self.model))

    def encode(
        self, documents: DataFrame, add_begin: bool = False, add_end: bool = True
    ) -> DataFrame:
        """Add ``ids``, the token ids of each ``text`` without truncation, replacing an input column of that name.

        Rows are encoded independently. A null text is treated as empty and gets only the requested BOS and EOS ids.
        Each invalid UTF-8 byte is treated as U+FFFD.
        """
        codec, pieces = self._codec, self.model.pieces
        bos = _pack_ids([pieces.index(self.model.begin_piece)] if add_begin else [])
        eos = _pack_ids([pieces.index(self.model.end_piece)] if add_end else [])

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            packed = [
                bos + codec.value.encode(text) + eos for text in texts.to_pylist()
            ]
            return build_list_array(
                np.frombuffer(b"".join(packed), np.int32),
                lengths_to_offsets([len(ids) // 4 for ids in packed]),
            )

        return documents.withColumn("ids", encode(text_bytes()))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add ``decoded``, the text decoded from each row's ``ids``, replacing an input column of that name.

        Null ``ids`` decode to an empty string. A null or out-of-vocabulary id decodes as the unknown piece.
        """
        codec = self._codec

        @arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return pa.array(codec.value.decode(ids), pa.string())

        return encoded.withColumn("decoded", decode("ids"))


class PieceCodec:
    """Executor-side encoder and decoder. Lookup tables are built lazily and cached for the lifetime of the worker."""

    def __init__(self, model: PieceModel):
        self.model = model

    @cached_property
    def _encoder(self) -> "_Backtracker":
        return _Backtracker(self.model)

    @cached_property
    def _surfaces(self) -> pa.Array:
        special_surfaces = {CONTROL: b"", UNKNOWN: self.model.unknown_surface.encode()}
        return pa.array(
            (
                bytes.fromhex(piece[3:5])
                if piece_type == BYTE
                else special_surfaces.get(
                    piece_type, piece.replace(SPACE_MARKER, " ").encode()
                )
            )
            for piece, piece_type in zip(self.model.pieces, self.model.types)
        )

    def encode(self, raw: bytes) -> bytes:
        """Return a text's token ids as packed 32-bit integers."""
        text = _decode_utf8(raw)
        if self.model.squeeze_spaces:
            text = re.sub(" +", " ", text).lstrip(" ").rstrip(" " + SPACE_MARKER)
        if text and self.model.dummy_prefix:
            text = SPACE_MARKER + text
        return self._encoder.encode(text.replace(" ", SPACE_MARKER))

    def decode(self, rows: pa.Array) -> list[str]:
        ids, lengths = flatten(rows)
        in_vocab = (ids >= 0) & (ids < len(self.model.pieces))
        ids = np.where(in_vocab, ids, self.model.types.index(UNKNOWN)).astype(np.int32)
        offsets = lengths_to_offsets(lengths)
        types = np.array(self.model.types, np.uint8)[ids]
        # Control pieces decode to nothing, but the byte pieces on either side must not combine into one character.
        boundaries = np.union1d(offsets, np.flatnonzero(types == CONTROL) + 1)
        runs = pc.binary_join(
            build_list_array(self._surfaces.take(ids), boundaries), b""
        ).to_pylist()
        run_offsets = np.searchsorted(boundaries, offsets)
        texts = []
        for row in range(len(rows)):
            text = "".join(
                map(_decode_utf8, runs[run_offsets[row] : run_offsets[row + 1]])
            )
            texts.append(
                text[self._added_spaces(ids[offsets[row] : offsets[row + 1]]) :]
            )
        return texts

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that were added by encoding and are not part of the original text."""
        model, n_added = self.model, 0
        for piece in (
            model.pieces[token_id]
            for token_id in ids
            if model.types[token_id] != CONTROL
        ):
            n_added += piece.startswith(SPACE_MARKER) and (
                model.dummy_prefix or model.squeeze_spaces
            )
            if piece != SPACE_MARKER or not model.squeeze_spaces:
                break
        return n_added


class _Backtracker(dict):
    """Backtracking BPE encoder that caches packed token ids by word, computing them on a cache miss."""

    def __init__(self, model: PieceModel):
        entries = zip(model.pieces, model.scores, model.types)
        self.scores = {
            piece: score for piece, score, piece_type in entries if piece_type == NORMAL
        }
        self.ids = {
            piece: _pack_ids([token_id]) for token_id, piece in enumerate(model.pieces)
        }
        self.unknown = _pack_ids([model.types.index(UNKNOWN)])
        self.byte_ids = (
            [self.ids[f"<0x{byte:02X}>"] for byte in range(256)]
            if BYTE in model.types
            else None
        )
        self.words = _word_pattern(self.scores)
        self.misses = count()
        self.compatible = lru_cache(_CACHED_PAIRS)(
            lambda left, right: self._merge(left + right) == [left, right]
        )
        # A piece can only appear in the output if BPE merges its own characters back into that piece.
        reachable = {
            piece: piece for piece in self.scores if len(self._merge(piece)) == 1
        } | {SPACE_MARKER: SPACE_MARKER}
        self.shorter = {}
        self.automaton = ahocorasick.Automaton()
        for piece in reachable:
            self.automaton.add_word(piece, piece)
            if len(piece) > 1:
                prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
                self.shorter[piece] = next(
                    filter(None, map(reachable.get, prefixes)), piece[0]
                )
        self.automaton.make_automaton()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.words.findall(text)))

    def __missing__(self, word: str) -> bytes:
        ids = []
        for piece in self._split(word):
            if piece in self.scores:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids += [self.byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [self.unknown]:
                ids.append(self.unknown)
        packed = b"".join(ids)
        if next(self.misses) % _MISSES_PER_REFILL == 0:
            self.clear()
        if len(self) < _CACHED_WORDS and len(word) <= _LONGEST_CACHED_WORD:
            self[word] = packed
        return packed

    def _split(self, word: str) -> list[str]:
        longest_matches = list(word)
        for end_index, piece in self.automaton.iter(word):
            longest_matches[end_index + 1 - len(piece)] = piece
        failed_bitmap = bytearray(len(word) // 8 + 1)
        pieces = []
        pos = 0
        piece = longest_matches[0] if word else None
        while pos < len(word):
            end = pos + len(piece)
            if not failed_bitmap[end >> 3] >> (end & 7) & 1 and (
                not pieces or self.compatible(pieces[-1], piece)
            ):
                pieces.append(piece)
                pos = end
                piece = longest_matches[end] if end < len(word) else None
            elif piece in self.shorter:
                piece = self.shorter[piece]
            else:
                failed_bitmap[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
        return pieces

    def _merge(self, text: str) -> list[str]:
        """Apply BPE: merge the highest-scoring adjacent pair, the leftmost on a tie, until no merges remain."""
        parts = list(text)
        get_score = self.scores.get
        no_merge = -np.inf
        pair_scores = [
            get_score(left + right, no_merge) for left, right in zip(parts, parts[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > no_merge:
            pos = pair_scores.index(best_score)
            parts[pos] += parts.pop(pos + 1)
            del pair_scores[pos]
            if pos > 0:
                pair_scores[pos - 1] = get_score(parts[pos - 1] + parts[pos], no_merge)
            if pos < len(pair_scores):
                pair_scores[pos] = get_score(parts[pos] + parts[pos + 1], no_merge)
        return parts


def _word_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a pre-tokenization regex that splits text where no piece can span, so words can be encoded independently.

    Characters that co-occur in pieces form a class, such as the letters of a script or punctuation. A word is any
    leading spaces followed by a run of one class. Out-of-vocabulary characters form their own class.
    """
    if SPACE_MARKER not in pieces or any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
    ):
        return re.compile(".+", re.DOTALL)
    char_classes = {
        character: frozenset(character) for piece in pieces for character in piece
    }
    for chars in filter(None, (piece.lstrip(SPACE_MARKER) for piece in pieces)):
        if not char_classes[chars[0]].issuperset(chars):
            merged_class = frozenset().union(*map(char_classes.get, chars))
            char_classes.update(dict.fromkeys(merged_class, merged_class))
    patterns = [
        f"[{re.escape(''.join(members))}]+"
        for members in dict.fromkeys(char_classes.values())
        if len(members) > 1
    ]
    patterns += [f"[^{re.escape(''.join(char_classes))}]+", "."]
    return re.compile(f"{SPACE_MARKER}*(?:{'|'.join(patterns)})", re.DOTALL)


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", raw.decode(errors="surrogateescape"))
