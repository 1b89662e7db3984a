from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from faregauge.llm.tokens import default_ranks, encoder
from faregauge.llm.training_order import permute, read_slots, training_order, write_training_order


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutation_reaches_every_slot_once(n):
    slots = permute(np.arange(n), n, key=5)
    assert sorted(slots.tolist()) == list(range(n))
    assert n < 64 or (slots != permute(np.arange(n), n, key=6)).any()


def test_shards_give_the_documents_back(spark, tmp_path):
    texts = [None, "", "some short text", "long text " * 90] + [f"text number {k} " * (k % 9) for k in range(150)]
    source = str(tmp_path / "documents")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).write.parquet(source)
    places = write_training_order(spark.read.parquet(source), str(tmp_path / "shards"), length=16, per_shard=10).collect()
    slots = read_slots(str(tmp_path / "shards"), 0, 10**6, length=16, per_shard=10)
    assert (read_slots(str(tmp_path / "shards"), 7, 9, length=16, per_shard=10) == slots[7:16]).all()
    assert {r["slot"] for r in places} == set(range(len(slots)))
    found = defaultdict(list)
    for r in sorted(places, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(found[r["doc_id"]]) and r["shard"] == r["slot"] // 10
        found[r["doc_id"]] += slots[r["slot"]][r["offset"] : r["offset"] + r["length"]].tolist()
    (_, _, ids, offsets), = encoder(default_ranks()).encode(pa.array(texts))
    assert found == {k: ids[offsets[k] : offsets[k + 1]].tolist() for k in range(len(texts))}


def test_odd_rows(odd_documents):
    assert {r["doc_id"] for r in training_order(odd_documents).collect()} == {None, 1, 2, 3, 4, 5, 6, 7, 8}
    assert training_order(odd_documents.limit(0)).count() == 0
