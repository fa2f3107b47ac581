"""SentencePiece encoding and decoding of whole texts by a table of distinct chunks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrate.llm.texts import DOCUMENTS, ChunkTable, map_texts
from callrate.sources.files import read_table

MARK = "▁"
CHUNK = re.compile(" *[^ ]+| +")
# Memory for the chunks that a worker process keeps.
TABLE_BYTES = 80 << 20


class ChunkEncoder:
    """Encodes texts with a model whose pieces never continue across a white-space marker.

    The library puts a marker before the text and turns each space into one.
    When no piece has a marker after another character, merging never crosses
    the start of a run of markers, so a text is the sequence of its chunks: a
    run of markers and what follows up to the next. Each distinct chunk is
    segmented once, and its ids are put in the places where it stands.
    """

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("the model has pieces that cross white-space markers; its texts cannot be cut into chunks")
        # The ids of each chunk as 32-bit numbers. Chunks are written without their first marker; an empty one is
        # a marker alone.
        self.table = ChunkTable(TABLE_BYTES)

    def chunks_of(self, text: str) -> list[str]:
        text = text.replace(MARK, " ")
        chunks = text.split(" ") if text else []
        if "" in chunks:  # spaces in a row, or at an end
            chunks = [chunk[1:] for chunk in CHUNK.findall(" " + text)]
        return chunks

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; chunks not met before are segmented together first."""
        cut = list(map(self.chunks_of, texts))
        self.table.make_room()
        if new := list(set(chain.from_iterable(cut)).difference(self.table.known)):
            ids = self.model.encode(new, num_threads=1)
            ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) * 4
            stored = np.fromiter(chain.from_iterable(ids), np.int32).tobytes()
            self.table.add(new, [stored[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist())])
        self.table.known[""] = np.int32(self.model.piece_to_id(MARK)).tobytes()
        for chunks in cut:
            yield np.frombuffer(b"".join(map(self.table.known.__getitem__, chunks)), np.int32)


@lru_cache(1)
def chunk_encoder(model_file: str) -> ChunkEncoder:
    """One encoder per worker process, so that later tasks find the chunks of earlier ones."""
    return ChunkEncoder(model_file)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids array<int>, decoded string``: the model's ids of each text, and the text they decode to.

    Ids are those of ``SentencePieceProcessor.encode`` without begin or end
    ids. ``model_file`` has to be readable on every executor under that path.
    Raises ValueError for a model whose pieces cross white-space markers.

    One row per input row. A null or empty text has no ids and decodes to an
    empty text; repeated rows give repeated results; a null id is kept.
    """
    def encode(texts: list[str]) -> Iterator[tuple[np.ndarray, str]]:
        encoder = chunk_encoder(model_file)
        for ids in encoder.encode(texts):
            yield ids, encoder.model.decode(ids.tolist()) if len(ids) else ""

    return map_texts(docs, encode, "ids array<int>, decoded string", id_col, text_col)


def piece_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Job: token count and digests of every document's ids and decoded text.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, data_dir, DOCUMENTS), model_file)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
