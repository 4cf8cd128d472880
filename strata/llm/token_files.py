"""Token ids of a corpus in binary files.

A file is a row of segments.  Each holds the ids of consecutive documents as one
array, and the documents' ids and boundaries as Elias-Fano lists, so a document
is found without a table of 64-bit offsets.  Documents are in ascending order of
their id over all segments and files.

A segment is: ``TOK1``; the number of documents without an id (they come first),
the least id, and the bytes of one token id; the ids less the least one; the
boundaries; the token ids, little-endian; a line end.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.byte_files import read_files, write_bytes
from strata.llm.elias_fano import EliasFano
from strata.llm.word_memory import WordMemory, in_a_row
from strata.llm.words import pieces
from strata.session import checkpoint_root

SEGMENT, FILE = 1 << 23, 1 << 26
_HEAD = struct.Struct("<4sQqB")
_TOGETHER = 500


#: The split into letters, digits and signs that tokenizers of the CLIP family make, and the steps before it.
_CLIP_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_STEPS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


def _latin(text: str) -> bool:
    """Whether no character can join with the one before it."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class WordTokens:
    """Token ids of words by a tokenizer that drops white space.

    Many words are encoded as one text, which takes about half the time.  Between
    them stands a control character with a single token, by which the ids are parted.
    ``steps`` are the tokenizer's normalizers, left out for texts whose tokens they do not change.
    """

    def __init__(self, tokenizer, steps: list[dict] | None = None):
        self.tokenizer, self.normalizer = tokenizer, tokenizer.normalizer
        self.clip = steps == _CLIP_STEPS
        self.mark = self.between = None
        for character in map(chr, range(1, 9)):
            ids = self._encode([character])[0]
            if len(ids) == 1:
                self.mark, self.between = ids[0], f" {character} "
                break

    def _encode(self, texts: list[str]) -> list[list[int]]:
        if self.clip:
            self.tokenizer.normalizer = None if all(_latin(t) and t == t.lower() for t in texts) else self.normalizer
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        all_ids, all_sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for at in range(0, len(words), _TOGETHER):
            part = [w.decode() for w in words[at : at + _TOGETHER]]
            ids = np.array(self._encode([self.between.join(part)])[0], np.int32) if self.between else np.zeros(0, np.int32)
            marks = np.flatnonzero(ids == self.mark)
            if self.between and len(marks) == len(part) - 1:
                sizes = np.diff(marks, prepend=-1, append=len(ids)) - 1
                ids = np.delete(ids, marks)
            else:  # one of the words has the token of the mark itself
                ids, sizes = in_a_row(self._encode(part))
            all_ids.append(np.asarray(ids, np.int32))
            all_sizes.append(np.asarray(sizes, np.int64))
        return np.concatenate(all_ids), np.concatenate(all_sizes)


#: A single sign between a letter or digit and white space.
_SIGN = re.compile(r"[.,;:!?](?<=[0-9A-Za-zÀ-ÖØ-öø-ÿ].)(?![^ \t-\r])")


def word_splitter(definition: str) -> Callable[[str], list[bytes]]:
    """Function that cuts a text into words whose tokens in a row are the text's.

    Bytes are split at ASCII white space only.  Where the tokenizer itself ignores
    case and parts words from the signs behind them, so does the function: "Word",
    "word," and "word" then are one word to encode and to remember.
    """
    parts = json.loads(definition)
    steps, cuts = parts.get("normalizer") or {}, (parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    split = {"type": "Split", "pattern": {"Regex": _CLIP_SPLIT}, "behavior": "Removed", "invert": True}
    if steps.get("normalizers") != _CLIP_STEPS or cuts[0] != split:
        return lambda text: text.encode().split()
    added = [t["content"].lower() for t in parts.get("added_tokens") or []]

    def words(text: str) -> list[bytes]:
        lower = text.lower()
        if any(token in lower for token in added):
            return text.encode().split()  # added tokens are found before case is dropped
        # Elsewhere a letter and the accent behind it may join in one case only.
        return _SIGN.sub(r" \g<0>", lower if _latin(text) else text).encode().split()

    return words


@lru_cache(maxsize=1)
def word_encoder(definition: str, end_id: int) -> tuple[WordMemory, int]:
    """Encoder for a tokenizer that drops white space, so that a text's tokens are its words' tokens; and the bytes of an id.

    Tasks that follow each other in a worker process share it with the words it remembers.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    # Just below the size at which Python doubles the table of a dictionary.
    return WordMemory(WordTokens(tokenizer, (json.loads(definition).get("normalizer") or {}).get("normalizers")), word_splitter(definition), [end_id], limit=690_000), 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4


def _segments(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, width = word_encoder(definition, end_id)
    for part in pieces(batches, "text", SEGMENT):
        ids, starts = encoder.encode(part.column("text").to_pylist())
        names = part.column("id").drop_null().to_numpy()
        least = int(names[0]) if len(names) else 0
        head = _HEAD.pack(b"TOK1", part.num_rows - len(names), least, width)
        whole = b"".join([head, EliasFano.of(names - least).to_bytes(), EliasFano.of(starts).to_bytes(), ids.astype(f"<u{width}").tobytes()])
        yield pa.RecordBatch.from_arrays([pa.array([whole], pa.binary())], ["bytes"])


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts with a tokenizer, given as the text of its JSON file, and write the token files.

    Each document ends with ``end_id``; null and empty texts have that id only.
    Ids are integers; rows without one come first, rows that share one are
    neighbours.  An empty table gives no segments.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    files = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // FILE)
    order = [F.col("id"), F.xxhash64("text")]
    ordered = docs.repartitionByRange(files, *order).sortWithinPartitions(*order)
    write_bytes(ordered.mapInArrow(lambda b: _segments(b, definition, end_id), "bytes binary"), path, "\n")


def segments_of(content: bytes) -> Iterator[tuple[int, np.ndarray, EliasFano, np.ndarray]]:
    """``documents without id, other ids, boundaries, token ids`` of each segment of a file."""
    data, at = memoryview(content), 0
    while at < len(data):
        _, unnamed, least, width = _HEAD.unpack_from(data, at)
        names, at = EliasFano.read(data, at + _HEAD.size)
        bounds, at = EliasFano.read(data, at)
        ids = np.frombuffer(data, f"<u{width}", bounds.highest, at)
        yield unnamed, names.values() + least, bounds, ids
        at += bounds.highest * width + 1


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            for k, (unnamed, names, bounds, ids) in enumerate(segments_of(content.as_buffer())):
                starts, wide = bounds.values(), ids.astype("<u4")
                checks = [zlib.crc32(wide[a:b]) for a, b in zip(starts[:-1], starts[1:])]
                n = len(checks)
                named = pa.array(np.concatenate([np.zeros(unnamed, np.int64), names]), mask=np.arange(n) < unnamed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * n, pa.string()), pa.array([k] * n, pa.int32()), named, pa.array(starts[:-1]), pa.array(np.diff(starts)), pa.array(checks, pa.int64())],
                    ["path", "segment", "id", "first", "n_tokens", "ids_crc32"],
                )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, ids_crc32`` of each document in token files; ``start`` counts the ids of all documents before it."""
    checkpoint_root(spark)
    docs = read_files(spark, path).mapInArrow(_documents, "path string, segment int, id bigint, first bigint, n_tokens bigint, ids_crc32 bigint").checkpoint()
    # One row per segment: few enough for a running sum over all of them.
    sizes = docs.groupBy("path", "segment").agg(F.sum("n_tokens").alias("size"))
    # Files go by the number in their name: as text, the sixth digit would come too early.
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("bigint")
    before = F.sum("size").over(Window.orderBy(number, "path", "segment")) - F.col("size")
    return docs.join(sizes.select("path", "segment", before.alias("before")), ["path", "segment"]).select("id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
