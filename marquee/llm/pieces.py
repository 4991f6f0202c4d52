"""Token ids of texts by a SentencePiece BPE model, and back.

Byte-pair merging gives a text exactly one sequence of pieces, and a sequence is
that one if each two neighbours stay as they are when they are merged anew.  So a
text is encoded from left to right: take the longest piece that begins here and
fits the piece before it, try shorter ones where it doesn't, and go back where
none fits.  A bit for each position remembers where no piece led on, so that no
position is entered twice and long texts take linear time.

No piece of the vocabulary runs over a line break or from another character into
a space, so parts between these are encoded alone and remembered by each task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import arrays
from marquee.llm.tables import load

SPACE = "▁"  # stands for a space within pieces
MODEL = "piece_bpe_32k.model"

#: Encoded parts that a task remembers, and the longest part it does so for.
REMEMBERED, LONGEST_REMEMBERED = 600_000, 40


class PieceEncoder(dict):
    """Encodes texts with one model; as a dictionary, it holds the ids of the parts met so far."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.processor = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.bytes: dict[int, int] = {int(processor.id_to_piece(i)[3:5], 16): i for i in ids if processor.is_byte(i)}
        special = lambda i: processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
        self.ids = {processor.id_to_piece(i): i for i in ids if not special(i)}
        self.scores = {piece: processor.get_score(i) for piece, i in self.ids.items()}
        self.joined = {piece[k : k + 2] for piece in self.ids for k in range(len(piece) - 1)}
        if any(pair[1] == SPACE != pair[0] or "\n" in pair for pair in self.joined):
            raise ValueError("a piece of this vocabulary spans words")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.longest = max(map(len, self.ids))
        self.packed = lru_cache(REMEMBERED // 4)(self._packed)
        self.fitting = lru_cache(REMEMBERED // 4)(self._fitting)

    def _packed(self, piece: str) -> bytes:
        known = self.ids.get(piece)
        return np.array([self.bytes[x] for x in piece.encode()] if known is None else [known], "<u4").tobytes()

    def merged(self, text: str) -> list[str]:
        """``text`` merged pair by pair, best score first, then leftmost; for short texts."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in scores if s is not None), default=None)
            if best is None:
                return parts
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _fitting(self, before: str, piece: str) -> str | None:
        """The longest piece that ``piece`` begins with, or is, and that stays whole when merged after ``before``."""
        if before and before[-1] + piece[0] not in self.joined:
            before = ""  # two characters that are side by side in no piece are never merged
        for k in range(len(piece), 0, -1):
            part = piece[:k]
            if (part in self.ids or k == 1) and self.merged(before + part) == ([before, part] if before else [part]):
                return part
        return None

    def pieces(self, text: str) -> list[str]:
        """The pieces of ``text``, whose spaces are already replaced; unknown characters stand alone."""
        match, fitting, longest = self.automaton.longest_prefix, self.fitting, self.longest
        found, last, start, end = [], "", 0, len(text)
        failed = bytearray(end // 8 + 1)
        piece = None
        while start < end:
            if piece is None:
                piece = text[start : start + longest]
                piece = piece[: match(piece) or 1]
            piece = piece and fitting(last, piece)
            if not piece:  # nothing leads on from here
                failed[start >> 3] |= 1 << (start & 7)
                piece = found.pop()[:-1]
                start -= len(piece) + 1
                last = found[-1] if found else ""
                continue
            after = start + len(piece)
            if failed[after >> 3] >> (after & 7) & 1:
                piece = piece[:-1]
                continue
            found.append(piece)
            last, start, piece = piece, after, None
        return found

    def __missing__(self, part: str) -> bytes:
        """Ids of a part without line breaks, as packed 32-bit integers."""
        packed = b"".join(map(self.packed, self.pieces(part)))
        if len(part) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` between the begin and the end id, as packed little-endian 32-bit integers."""
        end = np.array([self.processor.bos_id(), self.processor.eos_id()], "<u4").tobytes()
        if not text:
            return end
        lines = (SPACE + text.replace(" ", SPACE)).split("\n")
        newline = np.array([self.bytes[10]], "<u4").tobytes()
        return end[:4] + newline.join(b"".join(map(self.__getitem__, _PARTS(line))) for line in lines) + end[4:]

    def decode(self, ids: bytes) -> str:
        return self.processor.decode(np.frombuffer(ids, "<u4").tolist())


_PARTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall


@cache
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker."""
    return PieceEncoder(model)


def _read(model_path: str | None) -> bytes:
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def _each(df: DataFrame, model: bytes, source: str, target: str, kind: str, convert) -> DataFrame:
    """``df`` with ``convert(encoder, value)`` of column ``source`` as column ``target``, in the place of one so named."""
    kept = [c for c in df.columns if c != target]
    arrow = pa.large_binary() if kind == "binary" else pa.large_string()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in arrays.slices(batches, source):
            made = pa.array([convert(encoder, x.as_py()) for x in batch.column(source)], arrow)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), made], [*kept, target])

    return df.mapInArrow(rows, df.select(*kept, F.lit(None).cast(kind).alias(target)).schema)


def encode_texts(docs: DataFrame, model_path: str | None = None, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with the ids of column ``text`` in column ``tokens``.

    Ids are packed as little-endian unsigned 32-bit integers (``numpy.frombuffer(tokens, "<u4")``)
    between the begin and the end id, which is all that null and empty texts get.
    ``model_path`` is a SentencePiece BPE model with byte fallback; by default
    ``piece_bpe_32k.model`` in the folder that the variable TOKENIZER_DIR names.
    Other columns stay; one that is already named like ``tokens`` is replaced.
    """
    return _each(docs, _read(model_path), text, tokens, "binary", lambda encoder, x: encoder.encode(x or ""))


def decode_tokens(docs: DataFrame, model_path: str | None = None, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of the packed ids in column ``tokens`` as column ``text``; null for null."""
    return _each(docs, _read(model_path), tokens, text, "string", lambda encoder, x: None if x is None else encoder.decode(x))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text that they decode to."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return decode_tokens(encode_texts(docs).drop("text")).select(
        "doc_id",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
