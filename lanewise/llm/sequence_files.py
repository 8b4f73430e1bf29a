"""Read and write token ids as fixed-length sequences in Arrow IPC stream files.

A file has three fixed-size-list columns: `input_ids`, `attention_mask` (false for the padding in the last
sequence) and `document_start`. Files are uncompressed, and every batch except the last has the same row count
and therefore the same byte size. The offset of any sequence can thus be computed directly, and any Arrow library
can still read the file as an ordinary stream.
"""

import numpy as np
import pyarrow as pa


class SequenceWriter:
    """Packs a stream of token ids into fixed-length sequences in a single file."""

    def __init__(
        self, sink: pa.NativeFile, id_dtype: np.dtype, length: int, batch_rows: int
    ):
        self._length = length
        self._batch_tokens = length * batch_rows
        self._ids = np.empty(0, id_dtype)
        self._starts = np.empty(0, bool)
        self._writer = pa.ipc.new_stream(
            sink, self._batch(self._ids, self._starts).schema
        )
        self.tokens = 0

    def _batch(self, ids: np.ndarray, is_start: np.ndarray) -> pa.RecordBatch:
        def to_padded_sequences(values: np.ndarray) -> pa.Array:
            return pa.FixedSizeListArray.from_arrays(
                np.pad(values, (0, -len(ids) % self._length)), self._length
            )

        columns = {
            "input_ids": ids,
            "attention_mask": np.ones(len(ids), bool),
            "document_start": is_start,
        }
        return pa.record_batch(
            {name: to_padded_sequences(values) for name, values in columns.items()}
        )

    def append(self, ids: np.ndarray, document_starts: np.ndarray) -> None:
        """Append token ids. `document_starts` holds the indices in `ids` at which documents start."""
        is_start = np.zeros(len(ids), dtype=bool)
        is_start[document_starts] = True
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        self._starts = np.concatenate([self._starts, is_start])
        self.tokens += len(ids)
        while len(self._ids) >= self._batch_tokens:
            self._flush(self._batch_tokens)

    def _flush(self, n_tokens: int) -> None:
        self._writer.write_batch(
            self._batch(self._ids[:n_tokens], self._starts[:n_tokens])
        )
        self._ids, self._starts = self._ids[n_tokens:], self._starts[n_tokens:]

    def close(self) -> None:
        """Pad and flush any buffered tokens, then close the stream."""
        if len(self._ids):
            self._flush(len(self._ids))
        self._writer.close()


class SequenceReader:
    """Random-access reader for a file with at least one sequence. Reads from a memory map are zero-copy."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._schema = pa.ipc.read_schema(pa.ipc.read_message(source))
        self._origin = source.tell()
        self._batch_rows = self._next_batch().num_rows
        self._batch_bytes = source.tell() - self._origin
        self.length = self._schema.field("input_ids").type.list_size

    def _next_batch(self) -> pa.RecordBatch:
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._source), self._schema)

    def _batch(self, number: int) -> pa.RecordBatch:
        offset = self._origin + number * self._batch_bytes
        end_marker_bytes = 8
        if not self._origin <= offset < self._source.size() - end_marker_bytes:
            raise IndexError(f"the file has no batch {number}")
        self._source.seek(offset)
        return self._next_batch()

    def __getitem__(self, number: int) -> dict[str, pa.Array]:
        """Return the token ids and masks of one sequence."""
        batch = self._batch(number // self._batch_rows)
        row = number % self._batch_rows
        return {name: batch[name][row].values for name in self._schema.names}

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range `[start, end)`, which may span multiple sequences."""
        size = self._batch_rows * self.length
        chunks = [
            self._batch(index)["input_ids"].values.to_numpy()[
                max(start - index * size, 0) : end - index * size
            ]
            for index in range(start // size, (end - 1) // size + 1)
        ]
        return np.concatenate(chunks)
