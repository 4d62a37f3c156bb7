"""Token counts of documents without encoding the documents.

Texts consist of words between white space, and most words recur. Each distinct word is encoded
once, and a document's count is the sum over its words. Words that make up a fixed share of the
corpus or more, of which there can only be so many, are summed where the document is read. Only
the others are joined, so no join key is hot and little is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metqc.llm.periodic_runs import split_words, word_codes
from metqc.llm.storage import materialise
from metqc.llm.text_bytes import text_slices

MAX_COMMON_WORDS = 1_000_000
_SLICE_BYTES = 4 << 20
_WORDS_AT_ONCE = 4096


def _strings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The byte ranges as an Arrow string column."""
    sizes = stops - starts
    ends = np.cumsum(sizes)
    places = np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)
    buffers = [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data[places])]
    return pa.StringArray.from_buffers(len(sizes), buffers[1], buffers[2])


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_slices(batch.column("text"), _SLICE_BYTES):
            starts, stops, _ = split_words(data, offsets)
            _, at, n = np.unique(word_codes(data, starts, stops), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([_strings(data, starts[at], stops[at]), pa.array(n)], ["word", "n"])


def _encoder(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = Tokenizer.from_file(path)
    encoder.no_truncation()
    encoder.no_padding()
    return encoder


def _counted(path: str):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for whole in batches:
            for first in range(0, whole.num_rows, _WORDS_AT_ONCE):
                batch = whole.slice(first, _WORDS_AT_ONCE)
                found = encoder.encode_batch_fast(batch.column("word").to_pylist(), add_special_tokens=False)
                yield batch.append_column("tokens", pa.array([len(x) for x in found], pa.int32()))

    return counted


def count_words(docs: DataFrame, path: str) -> DataFrame:
    """``word, n, tokens`` for each distinct word: its frequency and its number of tokens."""
    words = docs.select(F.col("text").cast("string")).mapInArrow(_distinct_words, "word string, n long")
    words = words.groupBy("word").agg(F.sum("n").alias("n"))
    return materialise(words.mapInArrow(_counted(path), "word string, n long, tokens int"), "word-tokens")


def _lookup(words: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of ``word`` and their ``tokens``; a last entry stands for hashes beyond all others."""
    column = words["word"].combine_chunks()
    codes = [word_codes(data, offsets[:-1], offsets[1:]) for _, data, offsets in text_slices(column)]
    codes, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *codes]).view(np.int64), return_index=True)
    return np.append(codes, np.iinfo(np.int64).max), np.append(words["tokens"].to_numpy()[at], 0)


def _summed(common):
    """One row with the tokens of each document's common words, and one for each of its other words."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, tokens = common.value
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                starts, stops, first = split_words(data, offsets)
                code = word_codes(data, starts, stops).view(np.int64)
                at = np.searchsorted(codes, code)
                known = codes[at] == code
                sums = np.append(0, np.cumsum(np.where(known, tokens[at], 0)))[first]
                keys = batch.column("row").slice(row, len(offsets) - 1)
                ids = batch.column("doc_id").slice(row, len(offsets) - 1)
                names = ["row", "doc_id", "n_bytes", "word", "n"]
                yield pa.RecordBatch.from_arrays([keys, ids, pa.array(np.diff(offsets)), pa.nulls(len(keys), pa.string()), pa.array(np.diff(sums))], names)

                rest = np.flatnonzero(~known)
                text = np.repeat(np.arange(len(keys)), np.diff(first))[rest]
                order = np.lexsort((code[rest], text))
                rest, text = rest[order], text[order]
                new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(code[rest]) != 0))[: len(rest)])
                n = np.diff(np.append(new, len(rest)))
                words = _strings(data, starts[rest[new]], stops[rest[new]])
                none = pa.nulls(len(new), pa.int64())
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(text[new])), none, none, words, pa.array(n)], names)

    return summed


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, max_common_words: int = MAX_COMMON_WORDS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every whole text, one row per input row.

    Counts are those of the ``tokenizers`` library without added begin or end tokens.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` and must
    be readable by all tasks. The tokenizer must drop white space, else words cannot be counted
    on their own and a ``ValueError`` is raised. Words with a share of one in
    ``max_common_words`` or more are sent to all tasks. Null and empty texts have no tokens.
    Other columns are ignored.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = _encoder(path)
    if encoder.encode(" a\n b\t", add_special_tokens=False).ids != [i for w in "ab" for i in encoder.encode(w, add_special_tokens=False).ids]:
        raise ValueError(f"{path} does not encode words independently of white space")
    words = count_words(docs, path)
    total = words.agg(F.sum("n")).first()[0] or 0
    common = words.where(F.col("n") * max_common_words >= total).select("word", "tokens")
    table = docs.sparkSession.sparkContext.broadcast(_lookup(common.toArrow()))

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sums = materialise(texts.mapInArrow(_summed(table), "row long, doc_id long, n_bytes long, word string, n long"), "word-sums")
    rare = sums.where("word is not null").join(words.drop("n"), "word").select("row", "doc_id", "n_bytes", (F.col("n") * F.col("tokens")).alias("n"))
    rows = sums.where("word is null").select("row", "doc_id", "n_bytes", "n").union(rare)
    return rows.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens")).drop("row")
