"""Token counts of whole texts, for budgets and length limits.

Texts are encoded in Arrow batches that return lengths only.  A text is split
at single spaces, where no token of the vocabulary can reach across, so a long
text costs no more per byte than a short one and a part that occurs again is
encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm.words import WordMemo, Words, between, utf8
from tailpipe.session import ship_package
from tailpipe.sources.files import read_local
from tailpipe.sources.tables import read_table, spread

CONTEXT_TOKENS = 4096
#: Text encoded at a time.
BATCH_BYTES = 8 << 20

#: Bytes next to which a space may be a boundary: ASCII but the space itself,
#: and the lead byte of accented Latin letters.  Any other character might be
#: normalised to something that begins or ends with a space.
BEFORE = np.isin(np.arange(256), range(0x21, 0x7F))
AFTER = BEFORE | (np.arange(256) == 0xC3)


def parts_of(column: pa.Array) -> Words:
    """The parts of each text between single spaces with a plain character on both sides."""
    data, bounds = utf8(column)
    own = data[bounds[0] : bounds[-1]]
    cut = own == 0x20
    cut[1:] &= BEFORE[own[:-1]] | np.concatenate([[False], own[:-2] == 0xC3])[: len(own) - 1]
    cut[:-1] &= AFTER[own[1:]]
    edges = bounds - bounds[0]
    cut[edges[:-1][edges[:-1] < len(own)]] = False
    cut[edges[1:][edges[1:] > 0] - 1] = False
    return between(data, bounds, cut)


@lru_cache(maxsize=1)
def _memo(model: bytes) -> WordMemo:
    from sentencepiece import SentencePieceProcessor

    encode = SentencePieceProcessor(model_proto=model).encode
    return WordMemo(lambda texts: pa.array([len(ids) for ids in encode(texts, num_threads=1)], pa.int64()))


def by_bytes(column: pa.Array, most: int) -> Iterator[slice]:
    """Consecutive ranges of rows with about equal bytes of text."""
    bounds = utf8(column)[1]
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + most, "right")) - 1)
        yield slice(low, high)
        low = high


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row, in place of its text.

    ``model_path`` names a sentencepiece model that the driver can read.
    Counts are those of the library's default encoding without begin or end
    tokens, truncation or padding.  Null text counts as empty: no bytes and no
    tokens.  Other columns are kept, unless they have one of the new names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(read_local(model_path))
    new = ("n_bytes", "n_tokens", "over_limit")
    kept = docs.drop(*new)
    others = [f for f in kept.schema.fields if f.name != text]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _memo(model.value)
        for whole in batches:
            for rows in by_bytes(whole[text], BATCH_BYTES):
                batch = whole.slice(rows.start, rows.stop - rows.start)
                parts = parts_of(batch[text])
                sums = np.concatenate([[0], np.cumsum(memo.of(parts).to_numpy(zero_copy_only=False))])
                tokens = np.diff(sums[parts.first].astype(np.int64))
                sizes = np.diff(utf8(batch[text])[1])
                yield pa.RecordBatch.from_arrays(
                    [batch[f.name] for f in others] + [pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                    [f.name for f in others] + list(new),
                )

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others])
    rows = spread(kept.withColumn(text, F.col(text).cast("string")))
    return rows.mapInArrow(count, f"{schema}{', ' if schema else ''}n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
