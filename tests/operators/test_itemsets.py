import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import create_df
from tillhouse.operators import itemsets


def mine_itemsets(baskets, min_support_count, max_size=None):
    baskets_df = create_df("basket long, items array<int>", *enumerate(baskets))
    frequent_itemsets = itemsets.find_frequent_itemsets(
        baskets_df, min_support_count, max_size
    ).collect()
    return sorted((tuple(itemset), count) for itemset, count in frequent_itemsets)


@pytest.mark.parametrize("wide_basket", [256, 4])
def test_frequent_itemsets_match_brute_force(monkeypatch, wide_basket):
    monkeypatch.setattr(itemsets, "WIDE_BASKET", wide_basket)
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(16), rng.choice([1, 2, 3, 4, 9]))) for _ in range(60)
    ]
    subset_counts = Counter(
        s for b in baskets for n in range(len(b)) for s in combinations(b, n + 1)
    )
    assert mine_itemsets(baskets, 4) == sorted(
        (s, count) for s, count in subset_counts.items() if count >= 4
    )


def test_large_basket_is_fully_counted_without_enumerating_pairs():
    baskets = [list(range(200_000)), [5, 199_999], [5, 7, 199_999]]
    assert mine_itemsets(baskets, 3, max_size=2) == [
        ((5,), 3),
        ((5, 199_999), 3),
        ((199_999,), 3),
    ]
