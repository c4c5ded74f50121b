"""Token counts of whole texts under a sentencepiece BPE model.

A long text is encoded in overlapping chunks, so memory per call is bounded.
Two neighbouring chunks are joined at a token that both produced at the same
place in their overlap.

Why that is exact: BPE merges the best-ranked pair first, and whether a merge
happens depends only on the text between two token boundaries. A sequence of
tokens is therefore the encoding of its text exactly when every two
neighbouring tokens are encoded as those two tokens when taken alone. Every
pair of the joined sequence is a pair of one chunk's encoding, because the
token at the joint belongs to both. When the chunks share no token, the
overlap is doubled, in the end up to the start of the text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the model writes a space


def load_model(model: bytes) -> tuple[Callable[[str], list[int]], np.ndarray]:
    """The model's encoder, and the bytes of text that each token id stands for."""
    from sentencepiece import SentencePieceProcessor

    encoder = SentencePieceProcessor(model_proto=model)
    ids = range(encoder.get_piece_size())
    widths = [1 if encoder.is_byte(i) else len(encoder.id_to_piece(i).encode()) for i in ids]
    return encoder.encode, np.array(widths, np.int64)


def shared_token(left: list[int], right: list[int], overlap: int, widths: np.ndarray) -> tuple[int, int] | None:
    """Positions in ``left`` and ``right`` of a token that both have at the same place.

    ``left`` ends where the overlap of ``overlap`` bytes ends; ``right``
    starts where it starts, after the space that the model puts before a text.
    """
    tail = widths[left[-overlap:]]
    left_ends = overlap - (tail.sum() - np.cumsum(tail))
    head = widths[right[:overlap + 1]]
    right_ends = np.cumsum(head) - len(SPACE.encode())
    wide = int(widths.max()) + 1
    _, i, j = np.intersect1d(left_ends * wide + tail, right_ends * wide + head, assume_unique=True, return_indices=True)
    inside = np.flatnonzero(left_ends[i] - tail[i] >= 0)
    if not inside.size:
        return None
    return max(len(left) - overlap, 0) + int(i[inside[0]]), int(j[inside[0]])


def encode_in_chunks(encode: Callable[[str], list[int]], widths: np.ndarray, text: str,
                     chunk_chars: int, overlap_chars: int) -> list[int]:
    """The tokens of ``text``, as encoding it in one piece gives them."""
    tokens = encode(text[:chunk_chars])
    for end in range(chunk_chars, len(text), chunk_chars):
        reach, joint = overlap_chars, None
        while joint is None and reach < end:
            start = end - reach
            right = encode(text[start:end + chunk_chars])
            overlap = len(text[start:end].replace(" ", SPACE).encode())
            joint = shared_token(tokens, right, overlap, widths)
            reach *= 2
        if joint is None:
            tokens = encode(text[:end + chunk_chars])
        else:
            del tokens[joint[0]:]
            tokens.extend(right[joint[1]:])
    return tokens


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096,
                 chunk_chars: int = 16384, overlap_chars: int = 64) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), a row per document.

    A null text counts as empty: no bytes, no tokens. Repeated rows and null
    ids stay as they are; other columns of ``docs`` are not read. The model
    file (under 1 MB) is read once and sent with the job.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    with open(model_path, "rb") as file:
        model = file.read()

    def count(batches):
        encode, widths = load_model(model)
        for batch in batches:
            texts = batch.column("text")
            sizes = [len(encode_in_chunks(encode, widths, text.as_py(), chunk_chars, overlap_chars)) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(sizes, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
