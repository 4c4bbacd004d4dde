"""Tests that sharding is balanced by byte size, assigns contiguous slots and is deterministic."""

from collections import Counter, defaultdict

from roadtoll.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    shuffle_partitions,
)


def run_sharding(spark, rows, num_shards, num_partitions=3, **kwargs):
    result_df = assign_shards(
        create_documents_df(spark, rows, num_partitions), num_shards, **kwargs
    )
    assignments = result_df.select("doc_id", "text", "size", "shard", "slot").collect()
    expected = ((doc_id, text, len((text or "").encode()) + 1) for doc_id, text in rows)
    assert sort_rows(row[:3] for row in assignments) == sort_rows(expected)
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return assignments


def max_shard_size_deviation(assignments, num_shards):
    sizes = Counter()
    for row in assignments:
        sizes[row.shard] += row.size
    return max(
        abs(sizes[shard] - sizes.total() / num_shards) for shard in range(num_shards)
    )


def test_shards_are_balanced_with_heavily_duplicated_text(spark):
    rows = [(n, generate_text(n // 3 if n % 3 else 0, 4)) for n in range(9000)]
    assignments = run_sharding(spark, rows, 8, tolerance=0.01)
    assert (
        max_shard_size_deviation(assignments, 8)
        <= 0.01 * sum(row.size for row in assignments) / 8
    )
    text_shard_pairs = {(row.text, row.shard) for row in assignments}
    assert len(text_shard_pairs) < len({row.text for row in assignments}) + 8
    with shuffle_partitions(spark, 40):
        assert sort_rows(
            run_sharding(spark, rows[::-1], 8, 7, tolerance=0.01)
        ) == sort_rows(assignments)


def test_shards_are_balanced_with_heavily_duplicated_row(spark):
    rows = [
        (n, generate_text(n, 4)) if n % 3 else (None, generate_text(0, 4))
        for n in range(9000)
    ]
    assignments = run_sharding(spark, rows, 8, tolerance=0.01)
    assert (
        max_shard_size_deviation(assignments, 8)
        <= 0.01 * sum(row.size for row in assignments) / 8
    )


def test_imbalance_is_at_most_one_document_with_edge_case_rows(spark):
    assignments = run_sharding(
        spark, [*edge_case_rows(), *((n, generate_text(n, 400)) for n in range(200))], 5
    )
    assert max_shard_size_deviation(assignments, 5) <= max(
        row.size for row in assignments
    )


def test_fewer_rows_than_shards(spark):
    assert len(run_sharding(spark, [(1, "only")], 8)) == 1
    assert run_sharding(spark, [], 8) == []


def test_written_shards_contain_all_documents(spark, tmp_path):
    rows = [(n, generate_text(n, 10)) for n in range(100)]
    write_shards(create_documents_df(spark, rows), str(tmp_path / "shards"), 3)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sort_rows(written_df.select("doc_id", "text").collect()) == sort_rows(rows)
