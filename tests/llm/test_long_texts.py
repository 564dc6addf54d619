"""Tests that a 20 MB text is processed in chunks, so memory usage does not grow with its length."""

import multiprocessing
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from rookledger.llm import lexical_search, simhash
from rookledger.llm.language import LanguageModel, build_codebook
from rookledger.llm.resampling import HashedNgramFeatures
from tests.llm.corpus import prose

TWO_LANGUAGE_MODEL = LanguageModel(
    ("a", "b"), build_codebook(2), np.ones((1, 2**17 + 1), np.float32), np.ones((2, 1))
)
TEXT_OPERATIONS = {
    "language": TWO_LANGUAGE_MODEL.predict,
    "fingerprint": partial(simhash._compute_fingerprints, shingle_words=4),
    "features": HashedNgramFeatures().extract,
    "postings": partial(lexical_search._build_postings, pa.array([b"thhe ", b"anre "])),
}


def peak_bytes(name):
    texts = pa.array([(prose(1, 25_000) + " ") * 100])
    assert texts.nbytes > 20_000_000
    tracemalloc.start()
    TEXT_OPERATIONS[name](texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return peak


@pytest.fixture(scope="module")
def own_process():
    """A separate process that isolates memory measurements from concurrently running tests."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        yield pool


@pytest.mark.parametrize("name", TEXT_OPERATIONS)
def test_peak_memory_stays_below_text_size(own_process, name):
    assert own_process.submit(peak_bytes, name).result() < 20_000_000
