"""Token ids of a corpus as flat binary files that training jobs map into memory.

Documents are range-partitioned by ``doc_id``, and each partition writes one shard
of three flat little-endian files: ``.ids`` holds all ids (unsigned 16-bit where
the vocabulary allows it, else 32-bit), ``.offsets`` the 64-bit start of each document
in them and the end of the last one, and ``.docs`` the 64-bit document ids. A manifest
lists the shards; prefix sums over its counts give the place of every shard in
the whole sequence, so no task needs to know what another one writes.

A task writes under a name of its own and the manifest names it only once the
task has succeeded, so repeated or lost attempts leave no trace in the result.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.llm.storage import new_folder, open_store, stored
from funnelspark.llm.word_cache import WordCache

NO_ID = np.iinfo(np.int64).min  # stands for a missing doc_id in the files
CACHE_BYTES = 260 << 20  # for the words of one process
READ_IDS = 1 << 21  # ids in one batch that a reader returns

# Both sides of such a space belong to different words in every byte-level vocabulary.
_LONE_SPACE = regex.compile(r"(?<=\S) (?=\S)")
_HEAD = "\ud800"  # no text has a lone surrogate


class WordEncoder:
    """A tokenizer of the ``tokenizers`` library that encodes a recent word, with the marks around it, only once.

    Byte-level vocabularies split a text before single spaces before they merge bytes, so the ids of a
    text are those of what lies between them in turn. The string of a special token becomes its id, as the library has it.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task keeps to its own core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        self.size = self.library.get_vocab_size()
        self.chunks = WordCache(CACHE_BYTES)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as consecutive unsigned 32-bit integers."""
        split, coded, missing = [], [], set()
        for text in texts:
            plain = "  " not in text and "\n " not in text and text.replace("\n", "").isprintable()
            head, *parts = text.split(" ") if plain else _LONE_SPACE.split(text)
            parts.append(_HEAD + head)
            split.append(parts)
            coded.append(ids := list(map(self.chunks.recent.get, parts)))
            if None in ids:
                missing.update(chunk for chunk, known in zip(parts, ids) if known is None)
        found = self._look_up(missing)
        out = []
        for parts, ids in zip(split, coded):
            if None in ids:
                ids = [found[chunk] if known is None else known for chunk, known in zip(parts, ids)]
            out.append(b"".join([ids[-1], *ids[:-1]]))
        return out

    def _look_up(self, chunks: set[str]) -> dict[str, bytes]:
        """Ids of chunks, each of which follows a space unless it is marked as a text's head."""
        found = {c: self.chunks.get(c) for c in chunks}
        unseen = [c for c, known in found.items() if known is None]
        for k in range(0, len(unseen), 10_000):
            part = unseen[k:k + 10_000]
            texts = [c[1:] if c[:1] == _HEAD else " " + c for c in part]
            for chunk, coded in zip(part, self.library.encode_batch_fast(texts, add_special_tokens=False)):
                found[chunk] = array("I", coded.ids).tobytes()
                if len(chunk) <= 64:
                    self.chunks.put(chunk, found[chunk])
        return found


_encoders: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_file: str) -> WordEncoder:
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None, end_id: int = 0) -> DataFrame:
    """Write all texts of ``docs`` in ascending ``doc_id`` order; returns the manifest.

    The manifest has a row for each shard: ``shard``, ``path`` (without ending), ``n_docs``, ``n_ids``,
    ``bytes_per_id`` and ``first_id``, the number of ids in all shards before it. A missing text is
    empty, a missing ``doc_id`` comes first, repeated rows are written as often as they occur,
    and ``end_id`` closes every document. An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-files")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        kind = np.dtype("<u2" if encoder.size <= 1 << 16 else "<u4")
        path, lengths, ids = "", [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            if not path:
                store, root = open_store(folder)
                store.create_dir(root, recursive=True)
                path = f"{root}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
                out = store.open_output_stream(f"{path}.ids")
            texts = batch.column(1).to_pylist()
            for k in range(0, len(texts), 500):
                coded = [np.append(np.frombuffer(c, "<u4"), np.uint32(end_id)).astype(kind)
                         for c in encoder.encode([t or "" for t in texts[k:k + 500]])]
                lengths += map(len, coded)
                out.write(np.concatenate(coded).tobytes())
            ids.append(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False))
        if path:
            out.close()
            offsets = np.cumsum([0, *lengths], dtype="<i8")
            for ending, values in (("offsets", offsets), ("docs", np.concatenate(ids).astype("<i8"))):
                with store.open_output_stream(f"{path}.{ending}") as out:
                    out.write(values.tobytes())
            yield pa.RecordBatch.from_pydict({
                "shard": [TaskContext.get().partitionId()], "file": [path.rpartition("/")[2]],
                "n_docs": [len(lengths)], "n_ids": [int(offsets[-1])], "bytes_per_id": [kind.itemsize]})

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    written = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        work, "shard bigint, file string, n_docs bigint, n_ids bigint, bytes_per_id bigint")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard
    return stored(written, "token-manifest").select(
        "shard", F.concat(F.lit(folder + "/"), "file").alias("path"), "n_docs", "n_ids", "bytes_per_id",
        F.coalesce(F.sum("n_ids").over(before), F.lit(0)).cast("bigint").alias("first_id"))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the shards: ``doc_id``, ``start`` in the whole sequence, ``n_tokens`` and ``ids``.

    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers. Files on
    a mounted file system are mapped into memory, others are read as streams.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            store, path = open_store(shard["path"])
            local = store.type_name == "local"

            def values(ending: str, kind: str) -> np.ndarray:
                if local:
                    return np.memmap(f"{path}.{ending}", kind, "r")
                with store.open_input_file(f"{path}.{ending}") as file:
                    return np.frombuffer(file.read(), kind)

            ids, offsets, docs = values("ids", f"<u{shard['bytes_per_id']}"), values("offsets", "<i8"), values("docs", "<i8")
            first = 0
            while first < len(docs):
                end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_IDS, "right")) - 1)
                part = offsets[first:end + 1]
                flat = ids[part[0]:part[-1]].astype("<u4").tobytes()
                bounds = ((part - part[0]) * 4).tolist()
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs[first:end], mask=docs[first:end] == NO_ID), pa.array(part[:-1] + shard["first_id"]),
                    pa.array(np.diff(part)), pa.array([flat[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])
                first = end

    shards = max(1, manifest.count())
    return manifest.repartitionByRange(shards, "shard").mapInArrow(
        work, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place, length and checksum of every document, read back from the files written for it."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), file)
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
