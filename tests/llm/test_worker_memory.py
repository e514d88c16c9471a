"""What a Python worker holds besides its batch stays small, however long the batch is."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from tamperscope.llm import byte_pairs, source_mixing
from tamperscope.llm.token_pieces import rank_column_encoder, tokenizer_folder

#: Made-up texts of 8 MB in all.
TEXTS = [" ".join(f"w{(i * j) % 9973}" for j in range(340)) for i in range(1, 4001)]


def most_held(batches) -> float:
    """The peak in MB while the batches are made and dropped."""
    tracemalloc.start()
    try:
        for _ in batches:
            pass
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_word_profiles_need_little_memory():
    row = pa.StructArray.from_arrays([pa.array(TEXTS), pa.array(["en"] * len(TEXTS))], names=["text", "lang"])
    topics = {}, np.zeros((1, source_mixing.BUCKETS))
    batch = pa.RecordBatch.from_arrays([row], names=["row"])
    assert most_held(source_mixing._profiles(iter([batch]), topics, ("lang",))) < 60


def test_encoding_by_ranks_needs_little_memory():
    with open(os.path.join(tokenizer_folder(), byte_pairs.RANKS), "rb") as file:
        ranks = file.read()
    rank_column_encoder(ranks)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(TEXTS))), pa.array(TEXTS)], names=["doc_id", "text"])
    assert most_held(byte_pairs._encoded(iter([batch]), ranks)) < 25
