from collections import Counter, defaultdict

from accessweave.llm import sharding


def shards_of(spark, tree, n=6000):
    ids = spark.range(n).withColumnRenamed("id", "doc_id")
    return {r.doc_id: r.shard for r in sharding.assign_shards(ids, "doc_id", tree, "shard").collect()}


def test_load_follows_weights(spark):
    counts = Counter(shards_of(spark, [[[1.0, 3.0], [2.0]], [[6.0]]]).values())
    assert [round(counts[s] / 500) for s in range(4)] == [1, 3, 2, 6]


def test_rows_move_only_into_the_added_shard(spark):
    tree = sharding.even_tree()
    before, after = shards_of(spark, tree), shards_of(spark, sharding.with_added_shard(tree))
    moved = {k for k in before if before[k] != after[k]}
    assert {after[k] for k in moved} == {24} and 0.02 < len(moved) / len(before) < 0.06


def test_weight_change_moves_rows_only_through_its_subtree(spark):
    before = shards_of(spark, [[[1.0, 1.0], [1.0]], [[1.0], [1.0]]])
    after = shards_of(spark, [[[1.0, 1.0], [1.0]], [[1.0], [3.0]]])
    # Shards 0 to 2 are in the unchanged region: no row moves between or into them.
    assert all(after[k] in (3, 4) for k in before if before[k] != after[k])


def test_slots_are_gapless_with_odd_rows(spark):
    docs = spark.createDataFrame(
        [(i % 90, "x" * i, "clash") for i in range(200)] + [(None, None, None)] * 3, "doc_id long, text string, shard_of string"
    )
    rows = sharding.number_slots(sharding.assign_shards(docs, "doc_id", sharding.even_tree(), "shard"), "shard", "doc_id", 4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == 203 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.number_slots(docs.limit(0).withColumn("shard", docs.doc_id), "shard", "doc_id").count() == 0
