"""Recommendations move each offer once, and do not depend on how the work is divided."""

from collections import Counter
from datetime import date
from itertools import combinations
from random import Random
from unittest.mock import patch

from tests.support import configured, collect_rows, collect_stage_metrics
from tests.test_models import create_shop_from_sales
from tillroll.models import product_recommendations
from tillroll.operators.cooccurrence import co_occurrences
from tillroll.sources.published import read_published
from tillroll.sources.scratch import materialize

EARLIER = date(2023, 1, 1)
LATER = date(2023, 9, 1)


def test_offers_are_not_shuffled_at_every_step(spark, tmp_path):
    shop = create_shop_from_sales(
        tmp_path, [(customer, EARLIER, customer, 1) for customer in range(200)]
    )
    offers = 200 * 100
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        work = collect_stage_metrics(
            spark, lambda: product_recommendations(spark, shop, count=100)
        )
    assert offers <= work.rows_shuffled < 2.5 * offers


def test_histories_in_pieces_get_the_same_recommendations(spark, tmp_path):
    random = Random(5)
    sales = [
        (customer, random.choice([EARLIER, EARLIER, LATER]), random.randrange(40), 1)
        for customer in range(60)
        for _ in range(70 if customer == 0 else random.randint(1, 12))
    ]
    shop = create_shop_from_sales(tmp_path / "shop", sales)

    def published(output):
        scores = product_recommendations(spark, shop, str(output), count=4)
        return sorted(collect_rows(scores)), collect_rows(
            read_published(spark, str(output), "quality")
        )

    whole = published(tmp_path / "whole")
    with patch.multiple(
        "tillroll.models.recommendations", _PRODUCTS_PER_PIECE=3, _OFFERS_PER_TASK=500
    ):
        assert published(tmp_path / "pieces") == whole


def test_pairs_of_common_and_of_rare_items_are_both_counted(spark):
    random = Random(6)
    baskets = [
        sorted(set(random.choices(range(12), range(12, 0, -1), k=4))) for _ in range(80)
    ]
    rows = [(number, item) for number, basket in enumerate(baskets) for item in basket]
    members = materialize(spark.createDataFrame(rows, "group long, item long"))
    shared = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    with patch.multiple(
        "tillroll.operators.cooccurrence", COMMON_GROUPS=25, MEMBERS_PER_TASK=50
    ):
        found = collect_rows(
            co_occurrences(members, min_shared=2).select("item_a", "item_b", "shared")
        )
    assert sorted(found) == sorted(
        (*pair, count) for pair, count in shared.items() if count >= 2
    )
