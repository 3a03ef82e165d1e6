"""Work on a batch of texts takes little more memory than the batch."""

import tracemalloc

import numpy as np
import pyarrow as pa

from scrubjay.llm.arrow_text import text_slices
from scrubjay.llm.shingles import shingle_sets


def test_shingles_of_a_large_batch_take_bounded_memory():
    # Made-up words, 8 MB of them.
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 10**6, 250)) for _ in range(4096)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    tracemalloc.start()
    try:
        sets = sum(1 for part in text_slices(batch, "text") for _ in shingle_sets(part.column("text"), 5))
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sets == len(texts)
    assert most < 32 << 20
