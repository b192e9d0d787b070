"""Data skew tests in which a third of the documents are duplicates, near-duplicates or share a passage.

Results must stay complete, and no single task may receive the entire skewed group.
"""

import pytest

from tallyhouse.llm import jaccard_join
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.sources import storage
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted,
    generate_words,
    replace_words,
    text,
)

ROWS_PER_GROUP = 1500


@pytest.fixture
def plans(configure, monkeypatch):
    """Capture the executed plan of each materialized step, with AQE size thresholds lowered to a few kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        }
    )
    executed_plans, original_store = [], storage.store

    def capture_plan_and_store(df, path):
        df.toArrow()
        executed_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, path)

    monkeypatch.setattr(storage, "store", capture_plan_and_store)
    return executed_plans


@pytest.fixture
def tiles(monkeypatch):
    """Capture the number of comparison tiles for each block."""

    def capture_tile_counts(members, families, pairs, partners, percent):
        blocks = pairs.selectExpr(
            "*", "explode(sequence(0, larger.blocks - 1)) AS block"
        )
        tile_counts.extend(
            len(partner_blocks)
            for (partner_blocks,) in blocks.select(partners(blocks.block)).collect()
        )
        return original_tile_links(members, families, pairs, partners, percent)

    tile_counts = []
    original_tile_links = jaccard_join.tile_links
    monkeypatch.setattr(jaccard_join, "tile_links", capture_tile_counts)
    return tile_counts


def test_common_passage_anchors_trigger_skew_join(spark, plans):
    passage = generate_words(-1, 36)
    texts = [[f"from{n}", *passage, f"to{n}"] for n in range(ROWS_PER_GROUP)] + [
        generate_words(n + 2, 35) for n in range(2 * ROWS_PER_GROUP)
    ]
    rows = collect_sorted(
        remove_repeated_passages(make_documents_df(spark, map(text, texts)))
    )
    assert [row.n_removed for row in rows] == [36] * ROWS_PER_GROUP + [
        0
    ] * 2 * ROWS_PER_GROUP
    assert any("skew=true" in plan for plan in plans)


def test_large_near_duplicate_group_uses_about_one_tile_per_block(spark, tiles):
    near_duplicates = [
        replace_words(generate_words(0, 150), {n % 150}, f"x{n}-")
        for n in range(ROWS_PER_GROUP)
    ]
    texts = (
        near_duplicates
        + [generate_words(1, 30)] * ROWS_PER_GROUP
        + [generate_words(n + 2, 30) for n in range(ROWS_PER_GROUP)]
    )
    rows = collect_sorted(
        jaccard_join.group_near_duplicates(
            make_documents_df(spark, map(text, texts)), block_shingles=3000
        )
    )
    assert [row.component_id for row in rows] == [0] * ROWS_PER_GROUP + [
        ROWS_PER_GROUP
    ] * ROWS_PER_GROUP + list(range(2 * ROWS_PER_GROUP, 3 * ROWS_PER_GROUP))
    assert 60 < sum(tiles) < 300


def test_avoids_pairwise_comparison_of_texts_dominated_by_shared_passage(spark, tiles):
    passage = generate_words(0, 104)
    texts = [passage] + [
        passage + [f"w{n}-{pos}" for pos in range(20 + n % 10)]
        for n in range(1, 2 * ROWS_PER_GROUP)
    ]
    rows = collect_sorted(
        jaccard_join.group_near_duplicates(
            make_documents_df(spark, map(text, texts)), block_shingles=3000
        )
    )
    assert [row.component_id for row in rows] == [
        0 if n % 10 <= 5 else n for n in range(2 * ROWS_PER_GROUP)
    ]
    assert sum(tiles) < 300
