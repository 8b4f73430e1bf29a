"""Tokenize a corpus into binary files that a trainer can memory-map, and read them back.

An output has one `<part>.arrows` file of packed sequences (`sequence_files`) per range of document ids. A sidecar
`<part>.index.arrows` lists each part's documents, and the Parquet table `manifest` records its global offsets.
"""

import itertools
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise import folders
from lanewise.llm.arrays import lengths_to_offsets
from lanewise.llm.byte_pairs import TextEncoder
from lanewise.llm.columns import slice_texts_by_size, sanitize_text
from lanewise.llm.files import new_file, open_file, task_part_filename
from lanewise.llm.sequence_files import SequenceReader, SequenceWriter
from lanewise.llm.texts import to_binary_array

INDEX_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "position": pa.int64(), "n_tokens": pa.int64()}
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings: end-of-document token id, sequence length, and sequences per Arrow batch."""

    end_id: int
    length: int = 2048
    batch_rows: int = 256


def _write_part(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    encoder: TextEncoder,
    config: PackingConfig,
) -> int:
    """Write the current task's sequence and index files, and return the token count."""
    id_dtype = np.min_scalar_type(max(encoder.vocabulary_size - 1, config.end_id))
    with (
        new_file(folder, f"{task_part_filename()}.arrows") as sequence_sink,
        new_file(folder, f"{task_part_filename()}.index.arrows") as index_sink,
        closing(
            SequenceWriter(sequence_sink, id_dtype, config.length, config.batch_rows)
        ) as sequence_writer,
        pa.ipc.new_stream(index_sink, INDEX_SCHEMA) as index_writer,
    ):
        for batch in batches:
            encoded = encoder.encode(batch["text"])
            bounds = encoded.offsets.to_numpy()
            offsets = lengths_to_offsets(np.diff(bounds) + 1)
            index_columns = [
                batch["doc_id"],
                sequence_writer.tokens + offsets[:-1],
                np.diff(offsets),
            ]
            index_writer.write_batch(pa.record_batch(index_columns, INDEX_SCHEMA))
            sequence_writer.append(
                np.insert(encoded.values.to_numpy(), bounds[1:], config.end_id),
                offsets[:-1],
            )
        return sequence_writer.tokens


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str, config: PackingConfig
) -> None:
    """Tokenize `(doc_id, text)` rows without truncation and write them in id order as a new version of `folder`.

    Every row is a document, and a null or empty text yields only the end-of-document token. Null ids sort first,
    and rows with the same id are ordered by a hash of their text. A long document spans as many sequences as needed.
    Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_path)
    sort_keys = "doc_id", F.xxhash64("text")
    sanitized_df = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    with folders.VersionedOutput(
        spark, folders.qualify_path(spark, folder)
    ).new() as version_dir:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[rows]
                for batch in batches
                for rows in slice_texts_by_size(batch["text"])
            )
            if first_chunk := next(chunks, None):
                n_tokens = _write_part(
                    itertools.chain([first_chunk], chunks), version_dir, encoder, config
                )
                yield pa.record_batch(
                    {"part": [task_part_filename()], "n_tokens": [n_tokens]}
                )

        sorted_df = sanitized_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        parts_df = sorted_df.mapInArrow(write_partition, "part string, n_tokens long")
        # This unpartitioned window only processes one row per task.
        part_window = Window.orderBy("part")
        n_sequences = F.ceil(F.col("n_tokens") / config.length)
        parts_df.withColumns(
            {
                "number": F.row_number().over(part_window) - 1,
                "first_token": F.sum("n_tokens").over(part_window) - F.col("n_tokens"),
                "n_sequences": n_sequences,
                "first_sequence": F.sum(n_sequences).over(part_window) - n_sequences,
            }
        ).write.parquet(f"{version_dir}/manifest")


def _read_part(path: str, first_token: int, as_bytes: bool) -> Iterator[pa.RecordBatch]:
    with (
        open_file(f"{path}.arrows") as sequence_source,
        open_file(f"{path}.index.arrows") as index_source,
    ):
        sequence_reader = SequenceReader(sequence_source)
        for index in pa.ipc.open_stream(index_source):
            positions, offsets = index["position"].to_numpy(), lengths_to_offsets(
                index["n_tokens"].to_numpy()
            )
            flat_ids = sequence_reader.ids(
                positions[0], positions[0] + offsets[-1]
            ).astype("<i4")
            if as_bytes:
                ids = to_binary_array(flat_ids, 4 * offsets).cast(pa.binary())
            else:
                ids = pa.ListArray.from_arrays(offsets, flat_ids)
            columns = [index["doc_id"], first_token + positions, index["n_tokens"], ids]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Return `(doc_id, start, n_tokens, ids)` for each document in the latest version of `folder`.

    `start` is the total token count of all preceding documents, excluding padding. `ids` is an array or, if
    `as_bytes` is set, a binary value of little-endian 32-bit integers.
    """
    version_dir = folders.qualify_path(
        spark, folders.resolve_latest_version(spark, folder)
    )
    manifest_df = spark.read.parquet(f"{version_dir}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from _read_part(
                f"{version_dir}/{entry['part']}", entry["first_token"], as_bytes
            )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return manifest_df.repartitionById(
        max(manifest_df.count(), 1), "number"
    ).mapInArrow(read_partition, schema)
