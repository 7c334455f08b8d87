"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import AddedToken, Tokenizer

from reelmood.llm.batches import split_batches, concat_ranges, text_bytes
from reelmood.operators.costly import repartition_if_small
from reelmood.workers import WorkerBroadcast

ID_TYPE = np.dtype(np.uint32)
# Bytes of text per sub-batch. The distinct words of each sub-batch are looked up together.
PORTION_BYTES = 4 * 2**20
WORDS_AT_ONCE = 256
REMEMBERED_WORDS = 800_000
LONGEST_REMEMBERED_WORD = 32
# Probe text that encodes differently word by word if the tokenizer preserves whitespace or merges across it.
PROBE = " It's a  Test,\tof the\r\nwhite\x0b\x0cspace \u0301in 12 3 ways . . New York \n".encode()


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def min_id_bytes(tokenizer_path: str, end_id: int) -> int:
    """Return the bytes needed per token id: 2 if all ids fit in 16 bits, otherwise 4."""
    return (
        2
        if max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
        < 2**16
        else 4
    )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into chunks of at most ``max_length`` tokens.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned integers of ``id_bytes`` bytes each). ``tokenizer_path`` is a JSON file for the
    ``tokenizers`` library and is read on the driver.

    Null or empty text produces only ``end_id``. Every row produces its own chunks, including duplicate rows and rows
    with a null id. Other columns are ignored.
    """
    encoder = WorkerBroadcast(
        docs.sparkSession, Path(tokenizer_path).read_text(encoding="utf-8"), _Encoder
    )
    texts_df = repartition_if_small(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), text_bytes()
    )
    tokenize = partial(
        _tokenize_batches,
        encoder=encoder,
        end_id=end_id,
        max_length=max_length,
        id_type=f"<u{id_bytes}",
    )
    return texts_df.mapInArrow(
        tokenize, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


class _Encoder:
    """Tokenizer wrapper with a per-worker word cache, used when the tokenizer encodes each word independently."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
        self._word_by_word = np.array_equal(
            self._ids([PROBE]), self._ids(PROBE.split())
        )
        if self._word_by_word:
            # Words never contain a newline, so a newline token can delimit words that are encoded in a single call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def __call__(self, texts: pa.BinaryArray) -> list[bytes]:
        if not self._word_by_word:
            return [self._ids([text]).tobytes() for text in texts.to_pylist()]
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _ids_of_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        encoded = pa.table(
            {"word": cache_misses, "ids": self._encode_words(cache_misses)}
        )
        if free_slots := REMEMBERED_WORDS - self._known.num_rows:
            is_cacheable = (
                pc.binary_length(cache_misses).to_numpy() <= LONGEST_REMEMBERED_WORD
            )
            self._known = pa.concat_tables(
                [self._known, encoded.filter(is_cacheable).slice(0, free_slots)]
            ).combine_chunks()
        lookup_table = pa.concat_tables([cache_hits, encoded])
        return (
            lookup_table["ids"]
            .combine_chunks()
            .take(pc.index_in(words, lookup_table["word"]))
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        word_batches = (
            words.slice(start, WORDS_AT_ONCE).to_pylist()
            for start in range(0, len(words), WORDS_AT_ONCE)
        )
        ids = self._ids(b"\n".join([*word_batch, b""]) for word_batch in word_batches)
        delimiter_indices = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        return _split_token_ids(
            np.delete(ids, delimiter_indices),
            np.diff(delimiter_indices, prepend=-1) - 1,
        )

    def _ids(self, texts: Iterable[bytes]) -> np.ndarray:
        """Encode the texts and return their concatenated token ids."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        id_lists = (encode([text.decode(errors="replace")])[0].ids for text in texts)
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    encoder: WorkerBroadcast,
    end_id: int,
    max_length: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    for batch in split_batches(batches, PORTION_BYTES):
        encoded = encoder.get()(batch["text"])
        token_counts = np.array([len(ids) // ID_TYPE.itemsize + 1 for ids in encoded])
        chunk_counts = -(-token_counts // max_length)
        row_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_length
        lengths = np.minimum(token_counts[row_indices] - starts, max_length)
        ids = np.frombuffer(
            ID_TYPE.type(end_id).tobytes().join([*encoded, b""]), ID_TYPE
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[row_indices],
                "ids": _split_token_ids(ids.astype(id_type), lengths),
            }
        )


def _split_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    offsets = (np.append(0, np.cumsum(lengths)) * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
