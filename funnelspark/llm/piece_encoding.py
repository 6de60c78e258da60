"""SentencePiece encoding of merge-type models by backtracking, and decoding.

A merge-type model joins neighbouring pieces in order of their score. Its result
is the one segmentation in which every adjacent pair is *compatible*: re-merging
the text of the two pieces gives the same two pieces. So a text can be encoded
from left to right: an Aho-Corasick automaton lists the pieces at each position,
the longest that is compatible with its predecessor is taken, and when none is
left the last piece is given up and the position is remembered in a bit field, so
it is never entered again. The work is linear in the text, whatever its length.

Pieces never hold a space after another character, so words are encoded one by
one and repeated words come from a bounded cache.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.llm.word_cache import WordCache

SPACE = "▁"
CACHE_BYTES = 50 << 20  # for the words of one process: about five in six are found in it
CACHE_PAIRS = 200_000
_WORD_START = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")


class PieceEncoder:
    """Encodes and decodes with the vocabulary of a merge-type SentencePiece model."""

    def __init__(self, model_file: str):
        import ahocorasick
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model, size = self.library, self.library.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        self.id_of_byte = {int(self.texts[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.bytes_of = [t.encode() for t in self.texts]
        for byte, i in self.id_of_byte.items():
            self.bytes_of[i] = bytes([byte])
        self.unknown = model.unk_id()
        plain = [i for i in range(size)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {self.texts[i]: i for i in plain}
        self.scores = {self.texts[i]: model.get_score(i) for i in plain}
        self.letters = {t for t in self.ids if len(t) == 1}
        if any(not self.letters.issuperset(t) for t in self.ids):
            raise ValueError("a piece has a character that is no piece itself")
        self.joined = {t[k:k + 2] for t in self.ids for k in range(len(t) - 1)}
        self.by_word = not any(_WORD_START.search(t) for t in self.ids)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        self.reachable = {t: i for t, i in self.ids.items() if self.merged(t) == [t]}  # others never come out of merging
        for text in self.reachable:
            self.automaton.add_word(text)
        self.automaton.make_automaton()
        self.longest = max(map(len, self.reachable), default=1)
        self.shorter = {i: self._longest_piece(t, len(t) - 1) for t, i in self.reachable.items()}
        self.pairs: dict[int, bool] = {}
        self.words = WordCache(CACHE_BYTES)

    def merged(self, text: str) -> list[str]:
        """Plain merging of a short text: the best-scored neighbours join first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in joined if s is not None), default=None)
            if best is None:
                break
            k = joined.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _longest_piece(self, text: str, length: int) -> int:
        """The longest piece that begins ``text`` and has ``length`` characters at most, or -1."""
        reachable = self.reachable
        while length > 0:
            i = reachable.get(text[:length])
            if i is not None:
                return i
            length -= 1
        return -1

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives the two pieces again."""
        a, b = self.texts[left], self.texts[right]
        if len(self.pairs) >= CACHE_PAIRS:
            self.pairs.clear()
        known = self.pairs[left << 32 | right] = self.merged(a + b) == [a, b]
        return known

    def backtrack(self, text: str) -> list[int]:
        """Ids of a text whose characters are all in the vocabulary."""
        pairs, texts, shorter = self.pairs, self.texts, self.shorter
        match, reach, size = self.automaton.longest_prefix, self.longest, len(text)
        ids: list[int] = []
        failed = bytearray(size // 8 + 1)
        start, last, i = 0, -1, -2  # i: the piece to try at start; -2: not looked up yet
        while start < size:
            if i == -2:
                ahead = text[start:start + reach]
                i = self._longest_piece(ahead, match(ahead))
            while i >= 0:
                end = start + len(texts[i])
                if not failed[end >> 3] >> (end & 7) & 1:
                    if last < 0:
                        break
                    fits = pairs.get(last << 32 | i)
                    if fits or fits is None and self.compatible(last, i):
                        break
                i = shorter[i]
            if i >= 0:
                ids.append(i)
                start, last, i = end, i, -2
            else:
                failed[start >> 3] |= 1 << (start & 7)
                i = ids.pop()
                start -= len(texts[i])
                last, i = ids[-1] if ids else -1, shorter[i]
        return ids

    def _encode_part(self, text: str) -> bytes:
        """Ids as 32-bit integers; characters outside the vocabulary become their bytes.

        No piece spans two neighbours that stand side by side in no piece, so
        the text is cut there and its runs are cached too.
        """
        joined, words, out, begin = self.joined, self.words, [], 0
        for k in range(1, len(text) + 1):
            if text[k - 1:k + 1] in joined:
                continue
            run, begin = text[begin:k], k
            ids = words.get(run)
            if ids is None:
                known = run in self.letters or len(run) > 1
                ids = array("i", self.backtrack(run) if known else
                            [self.id_of_byte.get(b, self.unknown) for b in run.encode()]).tobytes()
                if len(run) <= 64:
                    words.put(run, ids)
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """All ids of a text as consecutive 32-bit integers."""
        text = self.library.normalize(text)
        if not self.by_word:
            return self._encode_part(text)
        head, *rest = text.split(SPACE)
        if "" in rest:  # runs of spaces have pieces of their own
            parts = _WORD_START.split(text)
        else:
            parts = [SPACE + word for word in rest]
            if head:
                parts.insert(0, head)
        ids = list(map(self.words.recent.get, parts))
        if None in ids:
            for k, part in enumerate(parts):
                if ids[k] is None:
                    ids[k] = self.words.get(part)
                    if ids[k] is None:
                        ids[k] = self._encode_part(part)
                        if len(part) <= 64:
                            self.words.put(part, ids[k])
        return b"".join(ids)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        text = b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        text = text.replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


_encoders: dict[str, PieceEncoder] = {}


def encoder(model_file: str) -> PieceEncoder:
    """The encoder of a model file, built once in each Python process."""
    if model_file not in _encoders:
        _encoders[model_file] = PieceEncoder(model_file)
    return _encoders[model_file]


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (array<int>) and ``decoded`` (text) of every row of ``docs``.

    Rows map one to one, so repeated rows and ids stay as they are. A missing
    text counts as empty and gives no ids and an empty text. Other columns of
    ``docs`` are not read.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # a few MB of ids at a time
                part = batch.slice(start, 500)
                encoded = [pieces.encode(t or "") for t in part.column(1).to_pylist()]
                arrays = [np.frombuffer(e, np.int32) for e in encoded]
                offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids, pa.array([pieces.decode(a) for a in arrays], pa.string())],
                    ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(work, "doc_id bigint, ids array<int>, decoded string")


def piece_encoding(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    coded = encode_and_decode(spark.read.parquet(f"{tables_dir}/documents.parquet"), model_file or default_model())
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def default_model() -> str:
    """The merge-type model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
