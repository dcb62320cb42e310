"""Token files in which every token can be read by itself.

A text's token ids are stored as directly addressable codes.  An id is cut
into eight-bit chunks, lowest first.  Level ``k`` holds chunk ``k`` of all ids
that have one, and a bitmap says which of them continue on the next level;
counts of set bits per block of 512 (the rank directory) turn a place on one
level into the place on the next.  Any token is found with one lookup per
chunk, without decoding its neighbours.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.session import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_TEXT = 0
RANK_BLOCK = 512
# Distinct words whose ids a worker process remembers.
REMEMBERED_WORDS = 700_000
# Marks behind a word that the tokenizer parts from it.
MARKS = ".,;:!?#%&$*|"
# Byte-level tokenizers write bytes as letters: printable Latin-1 characters
# stand for themselves, the others for letters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_LETTERS = [chr(byte) if byte in _PRINTABLE else chr(256 + _OTHERS.index(byte))
                for byte in range(256)]

LEVELS = "array<struct<chunks: binary, more: binary, ranks: binary>>"
STORED = f"doc_id bigint, n_tokens bigint, levels {LEVELS}"
_LEVELS = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()),
                              ("ranks", pa.binary())]))


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Directly addressable levels of an array of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32, copy=False)
    while len(rest):
        above = rest >> np.uint32(8)
        more = above != 0
        counts = np.add.reduceat(more.astype(np.uint32), np.arange(0, len(more), RANK_BLOCK))
        ranks = np.zeros(len(counts), "<u4")
        np.cumsum(counts[:-1], out=ranks[1:])
        levels.append({"chunks": rest.astype(np.uint8).tobytes(),
                       "more": np.packbits(more, bitorder="little").tobytes(),
                       "ranks": ranks.tobytes()})
        rest = above[more]
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a document."""
    ids = np.empty(0, np.uint32)
    for level in reversed(levels):
        low = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(low),
                             bitorder="little").astype(bool)
        low[more] |= ids << np.uint32(8)
        ids = low
    return ids


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at ``place`` of a document, read without decoding any other id."""
    if not levels or not 0 <= place < len(levels[0]["chunks"]):
        raise IndexError(f"no token at {place}")
    value = 0
    for k, level in enumerate(levels):
        value |= level["chunks"][place] << (8 * k)
        if not level["more"][place // 8] >> (place % 8) & 1:
            break
        block = place // RANK_BLOCK
        first = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little")
        bits = int.from_bytes(level["more"][block * RANK_BLOCK // 8:place // 8 + 1], "little")
        place = first + (bits & ((1 << (place % RANK_BLOCK)) - 1)).bit_count()
    return value


class _Encoder:
    """Encodes whole texts, asking the tokenizer only once per distinct word.

    The tokenizer splits text before every space and line break that stands
    between visible characters, and between a word and the marks behind it, so
    the ids of a text are those of its pieces, one after the other.  Texts with
    other white space go to it whole.
    """

    def __init__(self, path: str):
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.by_piece = (self.tokenizer.normalizer is None and "ByteLevel(add_prefix_space=False"
                         in str(self.tokenizer.pre_tokenizer))
        self.model = self.tokenizer.model
        self.line_break = self._ask(["\n"])[0]
        # Kept with the imported module, so that later tasks of the same
        # worker process start with the words of earlier ones.
        self.known: dict[str, bytes] = vars(tokenizers).setdefault(f"_known {path}", {})

    def _ask(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in found]

    def _ask_word(self, word: str) -> bytes:
        """Ids of one word, from the tokenizer's model without its text handling."""
        if not (word.isascii() and word.isprintable()):
            word = "".join([BYTE_LETTERS[byte] for byte in word.encode("utf-8")])
        else:
            word = word.replace(" ", BYTE_LETTERS[32])
        ids = [token.id for token in self.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ask_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of pieces, each after a space or the line break that it starts with."""
        asked, tails = {}, {"": b""}
        for piece in pieces:
            head = piece.rstrip(MARKS)
            after_break = head[:1] == "\n"
            word = head[1:] if after_break else f" {head}"
            if not (head[1:] if after_break else head).isalpha():
                asked[piece] = self._ask([piece if piece[0] == "\n" else f" {piece}"])[0]
                continue
            tail = piece[len(head):]
            if tail not in tails:
                tails[tail] = self._ask([tail])[0]
            ids = self.known.get(head) or asked.get(head)
            if ids is None:
                ids = (self.line_break if after_break else b"") + self._ask_word(word)
                asked[head] = ids
            asked[piece] = ids + tails[tail]
        return asked

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text of a string array without nulls."""
        if not self.by_piece:
            return [np.frombuffer(ids, "<u4") for ids in self._ask(texts.to_pylist())]
        parts = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        starts = parts.offsets.to_numpy()
        pieces = parts.flatten().dictionary_encode()
        places = pieces.indices.to_numpy().astype(np.int64)
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = [*map(self.known.get, distinct)]
        new = {piece for piece, known in zip(distinct, ids) if known is None}
        asked = self._ask_pieces({piece for piece in new if _is_one_word(piece)})
        if len(self.known) < REMEMBERED_WORDS:
            self.known.update(asked)
        ids = [known or asked.get(piece) for piece, known in zip(distinct, ids)]

        # A text's first piece has no space before it, so it is asked for by
        # itself; so are whole texts with other white space, whose further
        # pieces then add nothing.
        opening = places[starts[:-1]]
        joined = np.array([own is not None for own in ids])
        plain = joined | np.array([piece == "" for piece in distinct])
        usual = joined[places]
        usual[starts[:-1]] = plain[opening]
        by_piece = np.logical_and.reduceat(usual, starts[:-1])
        table = [own or b"" for own in ids] + self._ask(
            [distinct[place] if split else text.as_py()
             for text, place, split in zip(texts, opening, by_piece)])
        places[np.repeat(~by_piece, np.diff(starts))] = len(table)
        places[starts[:-1]] = len(ids) + np.arange(len(texts))
        return _joined([*table, b""], places, starts)


def _joined(table: list[bytes], places: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Ids of the table's entries at ``places``, one array for each stretch of places."""
    sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
    own = sizes[places]
    ends = np.cumsum(own)
    # How far the ids of an entry move from the table to the result.
    moved = (np.cumsum(sizes) - sizes)[places] - (ends - own)
    ids = np.frombuffer(b"".join(table), "<u4")[np.arange(ends[-1]) + np.repeat(moved, own)]
    return np.split(ids, ends[starts[1:-1] - 1])


def _is_one_word(piece: str) -> bool:
    """Whether a piece is visible characters only, after at most one line break."""
    word = piece.removeprefix("\n")
    return word.split() == [word]


def _encode(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        encoder = _Encoder(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = [np.append(own, np.uint32(END_OF_TEXT))
                       for own in encoder.encode(part.column("text").fill_null(""))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(own) for own in ids], pa.int64()),
                     pa.array([encode_levels(own) for own in ids], _LEVELS)],
                    ("doc_id", "n_tokens", "levels"))
    return encode


def write_token_files(documents: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Tokenize ``documents`` and write their codes to ``folder``.

    The files are Parquet, in ascending order of ``doc_id`` within and across
    files, with one row per document: its ids, ended by the id 0, as levels.
    ``tokenizer`` is the path of a tokenizers file on every executor; by
    default the 50k byte-level one in the folder named by TOKENIZER_DIR.

    Null and empty texts have the end id only.  Repeated rows are written as
    often as they come, one after the other; rows without a ``doc_id`` come
    first.  Other columns are not stored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sorting comes first: finding the ranges runs its input twice, which must
    # not include the tokenizer.
    ordered = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encode(path), STORED).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_tokens, levels`` of every document in ``folder``."""
    return spark.read.schema(STORED).parquet(folder)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            ids = [decode_levels(levels.as_py()) for levels in part.column("levels")]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, ids), pa.int64()),
                 pa.array([zlib.crc32(own.astype("<u4").tobytes()) for own in ids], pa.int64())],
                ("doc_id", "n_tokens", "ids_crc32"))


def token_index(stored: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` decoded from written token files.

    ``start`` counts the ids of all documents before this one in ascending
    ``doc_id`` order (ties: by checksum), so ``start`` is its place in the
    whole token stream.
    """
    decoded = stored.mapInArrow(_checksums, "doc_id bigint, n_tokens bigint, ids_crc32 bigint")
    return running_start(decoded, "n_tokens", ["doc_id", "ids_crc32"]).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def running_start(rows: DataFrame, size: str, order: list[str]) -> DataFrame:
    """Adds ``start``, the sum of ``size`` over all rows earlier in ``order``.

    Rows are dealt into ranges of the order, summed per range, and only the
    range totals (one row per partition) are accumulated in one place.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = materialize(materialize(rows, "sizes").repartitionByRange(parts, *order)
                        .withColumn("range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("range").agg(F.sum(size).alias("total")).select(
        "range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (dealt.join(F.broadcast(offsets), "range")
            .withColumn("start", F.col("offset")
                        + F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .drop("range", "offset"))
