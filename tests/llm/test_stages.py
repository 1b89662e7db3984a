import tracemalloc

import numpy as np
import pyarrow as pa

from faregauge.llm.quality import count_text
from faregauge.llm.stages import BATCH_ROWS, stored


def test_workers_get_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(batch)], pa.int64())})

    before = spark.conf.get(BATCH_ROWS)
    found = [r["n"] for r in stored(spark.range(0, 9000, 1, 1).mapInArrow(sizes, "n long"), "batch-sizes").collect()]
    assert sum(found) == 9000 and max(found) <= 2000
    assert spark.conf.get(BATCH_ROWS) == before


def test_memory_of_text_counts_does_not_follow_the_batch():
    texts = pa.array([" ".join(map(str, np.random.default_rng(k).integers(0, 10**5, 500))) for k in range(1500)])
    count_text(texts[:10])
    tracemalloc.start()
    count_text(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
