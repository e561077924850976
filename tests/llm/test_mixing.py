"""Test source budgets against iterative redistribution, and the budget cutoff against a global sort."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.mixing import Mixture, mix, plan_mix
from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
    read_sample_rows,
    collect_sorted_tuples,
    split_words,
)

SOURCE_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes, total_ratio=1.5, max_epochs=2):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    targets, remaining_budget = {}, total_ratio * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_budgets(plan):
    sizes, sampled_words = Counter(), Counter()
    for row in plan:
        assert 0 <= row["taken"] <= 2 * row["size"] == 2 * len(split_words(row["text"]))
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = compute_expected_targets(sizes)
    for row in plan:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert abs(sampled_words[row["source"]] - row["target"]) <= 0.5


def test_sample_budgets_are_filled_in_key_order(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir).withColumn(
        "key", F.xxhash64(F.lit(0), "doc_id", "text")
    )
    result = queries.source_mix(spark, sample_dir)
    assert "Python" not in result._jdf.queryExecution().toString()
    plan = collect_dicts(result.join(docs, "doc_id").orderBy("key"))
    assert len(plan) == len(read_sample_rows(sample_dir))
    assert_meets_budgets(plan)
    cumulative_sizes = Counter()
    for row in plan:
        epochs, remainder = divmod(int(row["target"] + 0.5), row["source_size"])
        assert row["taken"] == epochs * row["size"] + max(
            0, min(row["size"], remainder - cumulative_sizes[row["source"]])
        )
        cumulative_sizes[row["source"]] += row["size"]


def test_handles_edge_case_rows_and_more_sources_than_fit_in_one_task(
    spark, as_if_large
):
    sources = cycle(
        [None, "", "Z", "a", "é", "～", "\U0001f600", *(f"src{i}" for i in range(11))]
    )
    rows = [
        (*row, source)
        for row, source in zip(
            [
                *make_edge_case_rows(),
                *((n, generate_text(n, n)) for n in range(20, 90)),
            ],
            sources,
        )
    ]
    plan = collect_dicts(
        plan_mix(create_df(spark, rows, SOURCE_SCHEMA), queries.TRAINING_MIXTURE)
    )
    assert len(plan) == len(rows)
    assert_meets_budgets(plan)


def test_mixed_corpus_matches_budgets_exactly(spark):
    rows = [(i, generate_text(i, 10), "web" if i < 80 else "books") for i in range(95)]
    docs = create_df(
        spark,
        [*rows, (99, generate_text(99, 50), "unlisted"), (100, None, "web")],
        SOURCE_SCHEMA,
    )
    mixed_df = mix(
        docs, Mixture({"web": 1, "books": 2}, total_ratio=0.999, max_epochs=9)
    )
    assert mixed_df.columns == docs.columns
    word_counts, n_truncated = Counter(), 0
    for doc_id, text, source in collect_sorted_tuples(
        mixed_df, "doc_id", "text", "source"
    ):
        assert rows[doc_id][1].startswith(text)
        word_counts[source] += len(split_words(text))
        n_truncated += text != rows[doc_id][1]
    assert (word_counts, n_truncated) == ({"web": 333, "books": 666}, 2)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "web"), (2, " ", None)]], ids=["no rows", "no words"]
)
def test_empty_corpus_gets_zero_budget(spark, rows):
    plan = plan_mix(create_df(spark, rows, SOURCE_SCHEMA), queries.TRAINING_MIXTURE)
    assert collect_sorted_tuples(plan, "target", "taken") == [(0.0, 0)] * len(rows)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture({"web": -1})
