"""Token ids as flat binary files that training jobs can map into memory.

A written folder holds, for every part of the corpus in id order, three flat
little-endian files: ``.ids`` (unsigned token ids of 16 bits, or of 32 where the
vocabulary is larger), ``.ends`` (unsigned 64-bit offsets: where each document's ids
end in the part) and ``.docs`` (signed 64-bit document ids).  The index names the
parts' files and gives the width of an id in bytes and each part's base: the number
of ids in all earlier parts.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matweave.llm.common import small_batches, stored, texts_of
from matweave.llm.tokens import documents_of, encoder
from matweave.session import fresh_dir

#: Stands for a null document id in the ``.docs`` files.
NO_ID = -(1 << 63)


def _files(folder: str):
    """The file system of ``folder`` and the path in it; local files are mapped into memory."""
    from pyarrow import fs

    if re.match(r"(file:)?/", folder):
        return fs.LocalFileSystem(use_mmap=True), re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(folder)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending id order.

    Returns the index: ``part, name, width, docs, tokens, base``.  A null text counts as
    empty; documents without an id come first.  File names are new for every task
    attempt and the index holds those of the attempt that counted, so lost
    executors and repeated attempts do no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        files.create_dir(path)
        part = TaskContext.get().partitionId()
        name, n_docs, n_ids = f"{part:06d}-{uuid.uuid4().hex}", 0, 0
        width = 2 if max(encoder(tokenizer).size - 1, end_id) < 1 << 16 else 4
        out = {kind: files.open_output_stream(f"{path}/{name}.{kind}") for kind in ("ids", "ends", "docs")}
        for batch in small_batches(batches, "text"):
            found = documents_of(texts_of(batch, "text"), tokenizer, end_id)
            ends = n_ids + np.cumsum([len(x) for x in found])
            out["ids"].write(np.concatenate(found).astype(f"<u{width}").tobytes())
            out["ends"].write(ends.astype("<u8").tobytes())
            out["docs"].write(batch.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            n_docs, n_ids = n_docs + len(found), int(ends[-1])
        for x in out.values():
            x.close()
        row = {"part": part, "name": name, "width": width, "docs": n_docs, "tokens": n_ids}
        yield pa.RecordBatch.from_pylist([row])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kinds = "part long, name string, width long, docs long, tokens long"
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    parts = stored(ordered.mapInArrow(write, kinds), "token_index")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """One row per written document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it in the corpus, and the
    checksum covers the document's ids from the file, as 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)

        def flat(name: str, kind: str, dtype: str) -> np.ndarray:
            with files.open_input_file(f"{path}/{name}.{kind}") as f:
                return np.frombuffer(f.read_buffer(f.size()), dtype)

        for batch in batches:
            for row in batch.to_pylist():
                if not row["docs"]:
                    continue
                ids, ends, docs = (flat(row["name"], *x) for x in (("ids", f"<u{row['width']}"), ("ends", "<u8"), ("docs", "<i8")))
                ends = ends.astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[s:e].astype("<u4")) for s, e in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs, mask=docs == NO_ID),
                        pa.array(starts + row["base"]),
                        pa.array(ends - starts),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = index.repartition("part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_offsets(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token files in the shared work folder and read every document back."""
    folder = fresh_dir(docs.sparkSession, "token_files")
    return read_token_files(write_token_files(docs, folder, tokenizer, end_id), folder)
