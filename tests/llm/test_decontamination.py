"""Test benchmark overlap detection against a brute-force n-gram search."""

import re
from hashlib import sha256
from random import Random

import pytest

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    save_tables,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_rows, collect_stage_metrics
from tillroll.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    remove_benchmark_spans,
)
from tillroll.llm.queries import benchmark_contamination

BENCHMARK_ITEMS = [
    (2, generate_text(102, 40)),
    (10, generate_text(110, 13)),
    (11, "Short, ÉTÉ item"),
    (12, "lonely"),
    (13, None),
    (14, "?!"),
]
BENCHMARK_ITEMS += [
    (2, generate_text(102, 40)),
    (100, generate_text(102, 20)),
    (None, "nameless item"),
]


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    )


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_overlap(doc_id, text):
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        n = min(13, len(item := split_words(item)))
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)}
        for start in (
            i for i in range(len(words)) if n and tuple(words[i : i + n]) in ngrams
        ):
            matched_positions.update(range(start, start + n))
            item_ids.update([] if item_id is None else [str(item_id)])
    digest = sha256(",".join(sorted(item_ids)).encode()).hexdigest()
    return (
        doc_id,
        len(words),
        len(matched_positions),
        len(item_ids),
        digest,
        len(matched_positions) > 0 and 20 * len(matched_positions) >= len(words),
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    passage_words = generate_text(102, 40).split()
    fragments = [text for _, text in BENCHMARK_ITEMS if text] + [
        "SHORT_ÉTÉ  ITEM",
        "short été item",
        "short ÉTÉ",
    ]
    fragments += [
        " ".join(passage_words[start:end])
        for start, end in [(0, 12), (5, 18), (3, 30), (25, 40)]
    ]
    mixed_texts = [
        " ".join(
            rng.choices([*fragments, generate_text(seed, rng.randrange(300))], k=4)
        )
        for seed in range(60)
    ]
    boundary_texts = [
        f"{generate_text(1, prefix_length)} {generate_text(110, 13)}"
        for prefix_length in (243, 244, 247, 248, 255, 256, 511)
    ]
    return [
        *enumerate(mixed_texts + boundary_texts + [generate_text(5)]),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    return {row: reference_overlap(*row) for row in set(rows)}


def test_overlap_matches_reference(spark, tmp_path, rows, expected):
    tables = {
        "documents": with_conflicting_columns(create_documents_df(spark, rows)),
        "benchmark": create_benchmark_df(spark, BENCHMARK_ITEMS),
    }
    result_df = benchmark_contamination(spark, save_tables(tmp_path, **tables))
    assert sort_rows(collect_rows(result_df)) == sort_rows(expected.values())
    assert_matches_sql(result_df, benchmark_contamination, tmp_path)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|Pandas|SortMergeJoin", plan
    )


def test_matches_sql_on_sample_data(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    assert_matches_sql(
        benchmark_contamination(spark, sf_dir), benchmark_contamination, sf_dir
    )


def test_multi_pass_broadcast_matches_single_pass(spark, rows):
    docs_df = create_documents_df(spark, rows[:-1])
    benchmark_df = create_benchmark_df(spark, BENCHMARK_ITEMS)
    multi_pass_df = benchmark_overlap(docs_df, benchmark_df, broadcast_bytes=4000)
    assert sort_rows(collect_rows(multi_pass_df)) == sort_rows(
        collect_rows(benchmark_overlap(docs_df, benchmark_df))
    )


def test_aggregates_matches_and_duplicate_rows_before_shuffle(spark):
    def count_shuffled_rows(repeats):
        docs_df = create_documents_df(
            spark,
            [(None, " ".join([generate_text(102, 40)] * repeats))] * repeats,
            partitions=1,
        )
        return collect_stage_metrics(
            spark,
            benchmark_overlap(
                docs_df, create_benchmark_df(spark, BENCHMARK_ITEMS)
            ).collect,
        ).rows_shuffled

    assert count_shuffled_rows(50) == count_shuffled_rows(1)


def test_merges_nested_and_adjacent_spans(spark):
    benchmark_df = create_benchmark_df(
        spark, [(1, "a b c d e"), (2, "b"), (3, "d"), (4, "f g")]
    )
    overlap = benchmark_overlap(
        create_documents_df(spark, [(1, "a b c d e f g x b x")]), benchmark_df
    ).first()
    assert overlap.spans == [(0, 7), (8, 9)] and overlap.item_ids == [1, 2, 3, 4]


def test_drops_only_contaminated_rows(spark, rows, expected):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, "lonely"), (9006, "lonely")])
    )
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns
    assert sort_rows(collect_rows(clean_df.select("doc_id", "text"))) == sort_rows(
        row for row in rows if not expected[row][-1]
    )


def test_removes_spans_and_preserves_remaining_text(spark):
    expected_by_text = {
        "  So: SHORT-ÉTÉ item! And Lonely, lonely me.": "  So: And me.",
        f"{generate_text(102, 40)}": "",
        "Nothing here": "Nothing here",
        None: None,
    }
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(expected_by_text))
    )
    clean_df = remove_benchmark_spans(
        docs_df, create_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(collect_rows(clean_df.select("doc_id", "text"))) == list(
        enumerate(expected_by_text.values())
    )


def test_empty_tables(spark):
    assert benchmark_overlap(
        create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    overlap_df = benchmark_overlap(
        create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    )
    assert collect_rows(overlap_df.drop("key")) == [(1, 2, [], [], 0, False)]
