"""Byte-level BPE encoding and decoding of whole texts, as a tree of halves.

A text is halved until its parts are short; parts are encoded on their own and
joined in pairs. At a joint only a window around the cut is encoded anew. The
window grows outwards until each end lies between a character that is not
white space and a following space or line feed. No match of the split pattern
contains white space after another character, so every encoding has a token
boundary there, whatever the text beyond it: tokens outside the window are
those of the whole text. A text without such places is encoded as a whole.
Decoding joins the bytes of the halves.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The pattern that splits a text before byte pairs are merged; merges stay inside a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def is_boundary(text: str, i: int) -> bool:
    return text[i] in " \n" and not text[i - 1].isspace()


def take_bytes(tokens: list[int], count: int, widths: np.ndarray, step: int) -> int:
    """How many tokens, from the start (``step`` 1) or the end (-1), cover ``count`` bytes."""
    taken = 0
    while count > 0:
        count -= int(widths[tokens[taken if step == 1 else -1 - taken]])
        taken += 1
    return taken


def encode_tree(encode: Callable[[str], list[int]], widths: np.ndarray, text: str, leaf_chars: int,
                reach: int = 8) -> list[int]:
    """The tokens of ``text``, as encoding it in one piece gives them."""
    if len(text) <= leaf_chars:
        return encode(text)
    cut = len(text) // 2
    left = encode_tree(encode, widths, text[:cut], leaf_chars, reach)
    right = encode_tree(encode, widths, text[cut:], leaf_chars, reach)
    start, end = max(cut - reach, 0), min(cut + reach, len(text))
    while start > 0 and not is_boundary(text, start):
        start -= 1
    while end < len(text) and not is_boundary(text, end):
        end += 1
    kept = len(left) - take_bytes(left, len(text[start:cut].encode()), widths, -1)
    skipped = take_bytes(right, len(text[cut:end].encode()), widths, 1)
    return left[:kept] + encode(text[start:end]) + right[skipped:]


def decode_tree(decode: Callable[[list[int]], bytes], tokens: list[int], leaf_tokens: int) -> bytes:
    if len(tokens) <= leaf_tokens:
        return decode(tokens)
    half = len(tokens) // 2
    return decode_tree(decode, tokens[:half], leaf_tokens) + decode_tree(decode, tokens[half:], leaf_tokens)


def load_encoding(ranks: dict[bytes, int]):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_texts(docs: DataFrame, ranks_path: str, leaf_chars: int = 4096) -> DataFrame:
    """``doc_id`` and ``ids``: the text's token ids as little-endian unsigned 32-bit integers, a row per document.

    A null text counts as empty and has no ids. Repeated rows and null ids
    stay as they are; other columns are not read. Strings that look like
    special tokens are ordinary text. The rank table (under 2 MB) is read
    once and sent with the job.
    """
    import pyarrow as pa

    ranks = read_ranks(ranks_path)

    def encode(batches):
        encoding = load_encoding(ranks)
        widths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            widths[rank] = len(token)
        for batch in batches:
            ids = [np.array(encode_tree(encoding.encode_ordinary, widths, text.as_py(), leaf_chars), "<u4").tobytes()
                   for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str, leaf_tokens: int = 4096) -> DataFrame:
    """``doc_id``, ``ids`` and ``content``: the bytes that the ids of ``encode_texts`` stand for. Null ids decode to nothing."""
    import pyarrow as pa

    ranks = read_ranks(ranks_path)

    def decode(batches):
        encoding = load_encoding(ranks)
        for batch in batches:
            content = [decode_tree(encoding.decode_bytes, np.frombuffer(ids.as_py() or b"", "<u4").tolist(), leaf_tokens)
                       for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(content, pa.binary())],
                                             [*batch.schema.names, "content"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, content binary")
