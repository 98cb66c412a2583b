"""Write token ids to compact files and read them back.

The ids of consecutive documents are cut into chunks of a fixed size. A
chunk's 32-bit ids are transposed into four byte planes: the high bytes of
all ids together, then the next ones, and so on. Planes of similar bytes
compress far better than mixed ones; each is compressed with zstandard.

The files are Parquet, so that Spark commits them and replaces lost work. A
row holds a run of whole documents:

=========== ============ ====================================================
shard       int          number of the part of the corpus, in document order
segment     int          number of the run within its shard
doc_ids     array        the documents' ids
lengths     array<long>  how many ids each document has
n_ids       long         how many ids the row has
plane_ends  array<long>  the chunk index: where each plane ends in ``planes``
planes      binary       the compressed planes, four for each chunk
=========== ============ ====================================================
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hindcast.llm.pieces import PieceEncoder, encode_with_names, read_model
from hindcast.llm.words import text_blocks
from hindcast.session import job_dir

CHUNK_IDS = 1 << 16
SEGMENT_BYTES = 4 << 20
END_ID = 1


def pack_ids(ids: np.ndarray, chunk_ids: int = CHUNK_IDS) -> tuple[bytes, np.ndarray]:
    """Compressed byte planes of 32-bit ids, and where each plane ends."""
    compress = zstandard.ZstdCompressor(level=3).compress
    planes = []
    for at in range(0, len(ids), chunk_ids):
        chunk = ids[at : at + chunk_ids].astype("<u4")
        planes += [compress(p.tobytes()) for p in chunk.view(np.uint8).reshape(-1, 4).T]
    return b"".join(planes), np.cumsum([len(p) for p in planes], dtype=np.int64)


def unpack_ids(planes: bytes, plane_ends: np.ndarray) -> np.ndarray:
    """The ids that ``pack_ids`` was given."""
    decompress = zstandard.ZstdDecompressor().decompress
    starts = np.concatenate([[0], plane_ends[:-1]]).astype(np.int64) if len(plane_ends) else plane_ends
    found = [np.frombuffer(decompress(planes[a:b]), np.uint8) for a, b in zip(starts, plane_ends)]
    chunks = [np.stack(found[k : k + 4], axis=1).reshape(-1).view("<u4") for k in range(0, len(found), 4)]
    return np.concatenate(chunks) if chunks else np.zeros(0, "<u4")


def write_token_files(docs: DataFrame, path: str, model: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of all documents, in ascending ``doc_id`` order, into files under ``path``.

    ``model`` is the content of a tokenizer file. Each document is closed with
    ``end_id``; a null or empty text has only that. The name of a special token
    in a text becomes that token, as the tokenizer itself has it. A null id comes first,
    rows of equal id follow each other in no set order. An empty table gives
    files without rows.
    """
    kind = docs.schema["doc_id"].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, segment = PieceEncoder(model), 0
        for batch in batches:
            for block in text_blocks(batch.column(1), SEGMENT_BYTES):
                ids, lengths = encode_with_names(block, encoder)
                closed = np.insert(ids, np.cumsum(lengths), end_id)
                planes, ends = pack_ids(closed)
                doc_ids = batch.column(0).slice(block.first, len(block))
                row = [TaskContext.get().partitionId(), segment, doc_ids.to_pylist(), lengths + 1, len(closed), ends, planes]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(row, arrow.types)], names=arrow.names
                )
                segment += 1

    schema = (
        f"shard int, segment int, doc_ids array<{kind.simpleString()}>, lengths array<long>, n_ids long, "
        "plane_ends array<long>, planes binary"
    )
    own = pa.int64() if kind.simpleString() == "bigint" else pa.int32() if kind.simpleString() == "int" else pa.string()
    arrow = pa.schema(
        [("shard", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(own)), ("lengths", pa.list_(pa.int64())),
         ("n_ids", pa.int64()), ("plane_ends", pa.list_(pa.int64())), ("planes", pa.binary())]
    )
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` is binary: unsigned 32-bit integers, low byte first.
    """
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, segment, doc_ids, lengths, ends, planes in zip(*batch.columns):
                ids = unpack_ids(planes.as_buffer(), ends.values.to_numpy())
                counts = lengths.values.to_numpy()
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, shard.as_py(), np.int32)),
                        pa.array(np.full(n, segment.as_py(), np.int32)),
                        doc_ids.values,
                        pa.array(offsets[:-1]),
                        pa.array(counts),
                        pa.array([ids[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()),
                    ],
                    names=["shard", "segment", "doc_id", "inside", "n_tokens", "ids"],
                )

    documents = files.select("shard", "segment", "doc_ids", "lengths", "plane_ends", "planes").mapInArrow(
        decode, f"shard int, segment int, doc_id {kind}, inside long, n_tokens long, ids binary"
    )
    # Running sums in two steps: over the shards, then over a shard's runs.
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("shard_ids").over(before), F.lit(0)).alias("shard_start"))
    own = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    runs = files.select("shard", "segment", F.coalesce(F.sum("n_ids").over(own), F.lit(0)).alias("run_start"))
    starts = runs.join(shards, "shard").select("shard", "segment", (F.col("shard_start") + F.col("run_start")).alias("run_start"))
    return documents.join(starts, ["shard", "segment"]).select(
        "doc_id", (F.col("run_start") + F.col("inside")).alias("start"), "n_tokens", "ids"
    )


def token_file_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files, read them back, and list each document's place and checksum."""
    path = os.path.join(job_dir(spark, "tokens"), "ids")
    model = read_model("word_bpe_49k.json", tokenizer_dir)
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, model)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
