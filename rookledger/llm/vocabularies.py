"""Vocabulary file broadcasting and per-task caching of word encodings."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from rookledger.llm.arrays import to_list_array

MAX_FILE_BYTES = 64 * 2**20

# Each task caches the first distinct words it sees, and their token ids, up to this size. Frequent
# words tend to appear early. The per-entry bytes account for hash table overhead.
_REMEMBERED_BYTES = 24 * 2**20
_BYTES_PER_ENTRY = 24


def broadcast_vocabulary(
    spark: SparkSession, filename: str, directory: str | None = None
) -> Broadcast:
    """Read a vocabulary file on the driver and broadcast its bytes to the executors.

    Relative paths are resolved against ``directory``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename)
    if not path.is_file():
        raise FileNotFoundError(
            f"no vocabulary {path}; name its folder or set TOKENIZER_DIR"
        )
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return spark.sparkContext.broadcast(path.read_bytes())


class WordEncodingCache:
    """Caching wrapper around ``encode`` for tokenizers that encode each word independently."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return each text's token ids, given a flat array of words and the per-text offsets."""
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = self._ids
        if len(dict_array.dictionary) > n_cached:
            ids = pa.concat_arrays(
                [ids, self._encode(dict_array.dictionary[n_cached:])]
            )
        sizes = pc.binary_length(dict_array.dictionary).to_numpy() + 4 * np.diff(
            ids.offsets
        )
        n_to_cache = np.searchsorted(
            np.cumsum(sizes + _BYTES_PER_ENTRY), _REMEMBERED_BYTES
        )
        self._words, self._ids = dict_array.dictionary[:n_to_cache], ids[:n_to_cache]
        ids_per_word = ids.take(dict_array.indices[n_cached:])
        return to_list_array(
            ids_per_word.flatten(), ids_per_word.offsets.to_numpy()[offsets]
        )
