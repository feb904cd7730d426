"""Token ids of texts in files of fixed-width packed bits.

Every id takes as many bits as the vocabulary needs.  A file holds one row per
document: the packed ids, their number, and where they start among all ids of
the file; a small table of parts says where each file starts in the whole.  So
numpy unpacks a document at once, and any range of ids is found without reading
what stands before it: eight ids fill whole bytes at any width.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import table
from leadlens.session import run_folder

#: Documents in a file, about.
FILE_DOCUMENTS = 20_000
#: Encoded words that a task remembers.
MOST_WORDS = 1_000_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    rows = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(rows[:, :bits].ravel(), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of packed data, reading only the bytes that hold them."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", stop - start, start * bits // 8).astype("<u4")
    first = start // 8
    part = np.frombuffer(data, np.uint8)[first * bits : -(-stop * bits // 8)]
    rows = np.unpackbits(part, bitorder="little")[(start - 8 * first) * bits : (stop - 8 * first) * bits].reshape(-1, bits)
    full = np.zeros((len(rows), 32), np.uint8)
    full[:, :bits] = rows
    return np.packbits(full, axis=1, bitorder="little").view("<u4").ravel()


class WordEncoder(dict):
    """The ids of words as bytes, for a tokenizer that drops white space: every word is encoded once, then remembered.

    Marks at the end of a word are looked up apart from it where the tokenizer parts them too.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        cut = self.tokenizer.pre_tokenizer
        ends = {token.content[-1:] for token in self.tokenizer.get_added_tokens_decoder().values()}
        #: Marks that never share a token with a letter before them.
        self.marks = "".join(m for m in string.punctuation if cut and m not in ends and len(cut.pre_tokenize_str(f"a{m}")) == 2)
        self[""] = b""

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(self.marks)
        if stem != word and stem[-1:].isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = array("I", self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        for text in texts:
            if len(self) > MOST_WORDS:
                self.clear()
                self[""] = b""
            words = (text or "").replace("\n", " ").split(" ")
            yield np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint32)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, bits: int) -> Iterator[pa.RecordBatch]:
    encoder, at = WordEncoder(tokenizer), 0
    for batch in batches:
        for row in range(0, len(batch), 500):
            part = batch.slice(row, 500)
            counts, data = [], []
            for ids in encoder.encode(part["text"].to_pylist()):
                counts.append(len(ids) + 1)
                data.append(pack(np.r_[ids, np.uint32(end_id)], bits))
            start = at + np.r_[0, np.cumsum(counts)[:-1]]
            at += sum(counts)
            columns = [part["part"], part["doc_id"], pa.array(start), pa.array(counts, pa.int64()), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "n_tokens", "packed"])


@dataclass(frozen=True)
class TokenFiles:
    """Token files in a folder: ``blocks`` with the ids and ``parts`` with where each file starts."""

    folder: str
    bits: int

    def blocks(self, spark: SparkSession) -> DataFrame:
        """``doc_id``, ``start`` among all ids, ``n_tokens`` and ``packed`` of every document."""
        blocks, parts = (spark.read.parquet(f"{self.folder}/{name}") for name in ("blocks", "parts"))
        start = (F.col("start") + F.col("base")).alias("start")
        return blocks.join(parts, "part").select("doc_id", start, "n_tokens", "packed")

    def read(self, spark: SparkSession, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the whole, for a range that fits into memory."""
        rows = self.blocks(spark).where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))
        found = [
            unpack(r["packed"], self.bits, max(start - r["start"], 0), min(stop - r["start"], r["n_tokens"]))
            for r in rows.orderBy("start").collect()
        ]
        return np.concatenate(found) if found else np.zeros(0, "<u4")


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str, file_documents: int = FILE_DOCUMENTS) -> TokenFiles:
    """Encode ``text`` of all rows in ascending ``doc_id`` order, each closed by ``end_id``.

    ``tokenizer`` is a tokenizers file, readable on every executor, that drops
    white space, so that words are encoded one by one.  A null text gives just
    the end id.  Rows with equal ids follow one another; null ids come first.
    """
    from tokenizers import Tokenizer

    size = Tokenizer.from_file(tokenizer).get_vocab_size(with_added_tokens=True)
    bits = max(size - 1, end_id).bit_length()
    spark = docs.sparkSession
    files = -(-docs.select("doc_id").count() // file_documents) or 1
    rows = docs.select("doc_id", "text").repartitionByRange(max(files, spark.sparkContext.defaultParallelism), "doc_id")
    rows = rows.sortWithinPartitions("doc_id", F.xxhash64("text")).withColumn("part", F.spark_partition_id())
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = rows.mapInArrow(
        partial(_encode, tokenizer=tokenizer, end_id=end_id, bits=bits),
        f"part int, doc_id {kind}, start long, n_tokens long, packed binary",
    )
    blocks.write.parquet(f"{folder}/blocks")
    parts = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row a file
    parts.selectExpr("part", "sum(n) over (order by part) - n as base").write.parquet(f"{folder}/parts")
    return TokenFiles(folder, bits)


def _check(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [
            zlib.crc32(unpack(data, bits, 0, n).tobytes())
            for data, n in zip(batch["packed"].to_pylist(), batch["n_tokens"].to_pylist(), strict=True)
        ]
        columns = [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(files: TokenFiles, spark: SparkSession) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC of every document's ids, read from the files."""
    blocks = files.blocks(spark)
    kind = blocks.schema["doc_id"].dataType.simpleString()
    return blocks.mapInArrow(partial(_check, bits=files.bits), f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents and read them back.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    return tokens_of(table(spark, folder, "documents", "doc_id", "text"), tokenizer)


def tokens_of(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token files of these documents in a new shared folder, read back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spark = docs.sparkSession
    return token_digests(write_tokens(docs, tokenizer, 1, run_folder(spark, "tokens")), spark)
