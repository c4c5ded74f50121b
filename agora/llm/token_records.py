"""Token ids in length-delimited binary files, with a separate index for random access.

Each document is one record::

    8 bytes   length of the payload in bytes, little-endian
    4 bytes   masked CRC-32 of those 8 bytes
    payload   token ids, little-endian, 2 bytes each if every id fits, else 4
    4 bytes   masked CRC-32 of the payload

Files follow ascending ``doc_id``, and so do the records in a file. The index
is a table with a row per record, so a training job can shuffle the index and
fetch single records. A file belongs to the dataset only if the index names
it; what a failed task attempt left behind is never read.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator
from string import punctuation

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.session import materialize, work_folder

SPACES = re.compile("[ \n]+")
# The character that stands for each byte in a byte-level vocabulary: printable ones
# for themselves, the others from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = dict(zip([*PRINTABLE, *sorted(set(range(256)) - set(PRINTABLE))], [*PRINTABLE, *range(256, 324)]))


def masked(data: bytes) -> bytes:
    """The CRC-32 of ``data``, rotated and shifted so that checksums of data holding checksums stay sound."""
    crc = zlib.crc32(data)
    return struct.pack("<I", (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF)


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + masked(length) + payload + masked(payload)


def unframe(record: bytes) -> bytes:
    """The payload of a record; raises ``ValueError`` if its length or a checksum doesn't fit."""
    length, payload = record[:8], record[12:-4]
    if record[8:12] != masked(length) or struct.unpack("<Q", length)[0] != len(payload) or record[-4:] != masked(payload):
        raise ValueError("damaged token record")
    return payload


def open_store(folder: str):
    """The file system that holds ``folder`` and the folder's path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


class WordIds(dict):
    """The ids of words, as bytes; a word is encoded when it is first looked up.

    Words of Latin letters need no normalizing and go straight to the
    tokenizer's model. Letters with punctuation after them are put together
    from the two.
    """

    def __init__(self, tokenizer, code: str):
        self.tokenizer, self.tokenize, self.code = tokenizer, tokenizer.model.tokenize, code

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and max(word) < "\u0100":  # letters of Latin-1 have one form each
            letters = word.lower()
            if not word.isascii():
                letters = letters.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            encoded = array(self.code, [token.id for token in self.tokenize(letters)]).tobytes()
        elif (letters := word.rstrip(punctuation)) != word and letters.lower().isalpha():  # a small İ ends in a mark, not a letter
            encoded = self[letters] + self[word[len(letters):]]
        else:
            encoded = array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = encoded
        return encoded


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    The tokenizer must drop white space and letter case, never join characters
    across white space, keep letters apart from punctuation after them and have
    a byte-level vocabulary; then a text's ids are those of its words in order.

    Memory is bounded: ``slice_chars`` of text are split into words at a time,
    and the table of known words is started anew after the slice in which it
    passes ``most_words``.
    """

    def __init__(self, tokenizer: str, width: int, most_words: int = 300_000, slice_chars: int = 1 << 19):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.most_words, self.slice_chars = most_words, slice_chars
        self.known = WordIds(self.tokenizer, "H" if width == 2 else "I")

    def encode_slice(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.most_words:
            self.known.clear()
        # Latin-1 has no letter whose small form depends on the rules used.
        plain = ((text.lower() if text.isascii() or max(text) < "\u0100" else text).replace("\n", " ") for text in texts)
        return [b"".join(map(self.known.__getitem__, text.split(" "))) for text in plain]

    def cut(self, text: str) -> Iterator[str]:
        """``text`` in pieces of about ``slice_chars``, cut at white space."""
        low = 0
        while gap := SPACES.search(text, low + self.slice_chars):
            yield text[low:gap.start()]
            low = gap.end()
        yield text[low:]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        waiting, size = [], 0
        for text in texts:
            if waiting and size + len(text) > self.slice_chars:
                yield from self.encode_slice(waiting)
                waiting, size = [], 0
            if len(text) > self.slice_chars:
                yield b"".join(self.encode_slice([piece])[0] for piece in self.cut(text))
            else:
                waiting.append(text)
                size += len(text)
        yield from self.encode_slice(waiting)


def write_token_records(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every text, append ``end_id``, write the records and return their index.

    Index columns: ``doc_id``, ``file``, ``offset``, ``length`` (bytes of the
    record), ``start`` (ids of all records before it), ``n_tokens``, ``width``
    (bytes an id). A null text counts as empty: its record holds only the end
    id. A null ``doc_id`` comes first; rows with equal ids follow the order of
    their texts. Files go to ``folder``, which all executors must reach, or to
    a new one beside the session's checkpoints.
    """
    import pyarrow as pa
    from pyspark import TaskContext
    from tokenizers import Tokenizer

    folder = folder or work_folder(docs.sparkSession, "token-records")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    highest = max(Tokenizer.from_str(tokenizer).get_vocab_size(with_added_tokens=True) - 1, end_id)
    width = 2 if highest < 1 << 16 else 4
    kind = docs.schema["doc_id"].dataType.simpleString()

    def write(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        context = TaskContext.get()
        part = context.partitionId()
        name = f"part-{part:06d}-{context.taskAttemptId()}.records"
        encoder, end = WordEncoder(tokenizer, width), np.array([end_id], f"<u{width}").tobytes()
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        offset = start = 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                rows = []
                for payload in encoder.encode(text.as_py() for text in batch.column("text")):
                    record = frame(payload + end)
                    out.write(record)
                    rows.append((offset, len(record), start, len(payload) // width + 1))
                    offset, start = offset + len(record), start + rows[-1][3]
                size = len(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([part] * size, pa.int64()), pa.array([f"{folder}/{name}"] * size, pa.string()),
                     *(pa.array([row[i] for row in rows], pa.int64()) for i in range(4))],
                    ["doc_id", "part", "file", "offset", "length", "start", "n_tokens"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = materialize(ordered.mapInArrow(
        write, f"doc_id {kind}, part long, file string, offset long, length long, start long, n_tokens long"), "token-index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # a row per file
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("earlier"))
    return written.join(parts, "part").select(
        "doc_id", "file", "offset", "length", (F.col("earlier") + F.col("start")).alias("start"), "n_tokens",
        F.lit(width).alias("width"))


def read_token_records(index: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` (little-endian unsigned 32-bit integers) of every record that ``index`` names.

    Works in the order of the rows given, so a shuffled index reads records in
    shuffled order. Lengths and checksums are verified.
    """
    import pyarrow as pa

    kind = index.schema["doc_id"].dataType.simpleString()

    def read(batches):
        name = source = None
        for batch in batches:
            ids = []
            for file, offset, length, width in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length", "width"))):
                if file != name:
                    folder, _, leaf = file.rpartition("/")
                    store, path = open_store(folder)
                    name, source = file, store.open_input_file(f"{path}/{leaf}")
                source.seek(offset)
                ids.append(np.frombuffer(unframe(source.read(length)), f"<u{width}").astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(ids, pa.binary())],
                                             ["doc_id", "start", "ids"])

    return index.mapInArrow(read, f"doc_id {kind}, start long, ids binary")
