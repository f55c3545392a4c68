"""Token counts of whole texts.

Arrow batches are encoded in slices of about equal bytes. Texts are split before
white space that follows a visible character and before punctuation that follows
a letter: byte-level tokenizers of this kind never build a token across such a
place, so the parts' counts add up to the text's own, however long it is. Only lengths return to Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm import text, vocabulary


def safe_pieces(part: text.TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of pieces that a byte-level tokenizer encodes independently,
    and each document's first piece."""
    data = part.data[:-8]
    visible = (data > 0x20) & (data < 0x7F)
    latin = data == 0xC3  # with one byte after it, a letter or sign, never a space
    after = np.zeros(len(data), bool)
    after[1:] = visible[:-1]
    after[2:] |= latin[:-2]
    cut = after & text.IS_SPACE[data] | text.marks_after_letters(data)
    filled = np.diff(part.offsets) > 0
    cut[part.offsets[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, part.offsets)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file with a byte-level
    pre-tokenizer. No special tokens are added; their strings within a text count
    as the library treats them. Null and empty texts have 0 bytes and tokens;
    repeated rows and null ids are kept as they are; other columns are ignored.
    """
    tokenizer = vocabulary.read_tokenizer(tokenizer_path)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"{id_column} {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.piece_encoder(tokenizer)
        for batch in batches:
            n_bytes, n_tokens = np.zeros((2, batch.num_rows), np.int64)
            for part in text.slices(batch.column("text")):
                starts, ends, of = safe_pieces(part)
                sums = np.append(0, np.cumsum(encoder.count(part.data, starts, ends)))
                n_tokens[part.first:part.last] = np.diff(sums[of])
                n_bytes[part.first:part.last] = np.diff(part.offsets)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_bytes), pa.array(n_tokens)],
                                             [id_column, "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, schema)
