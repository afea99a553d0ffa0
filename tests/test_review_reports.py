"""Review reports against their SQL statements, bounds and brute-force checks."""

from __future__ import annotations

import pytest

from tallyframe.plans import review_reports as rr
from tests.helpers import assert_same_rows, duckdb_frame, spark_rows

REPORTS = {
    "review_product_summary": (rr.review_product_summary, rr.REVIEW_PRODUCT_SUMMARY_SQL),
    "review_monthly_volume": (rr.review_monthly_volume, rr.REVIEW_MONTHLY_VOLUME_SQL),
    "top_reviewed_products": (rr.top_reviewed_products, rr.TOP_REVIEWED_PRODUCTS_SQL),
    "review_length_by_rating": (rr.review_length_by_rating, rr.REVIEW_LENGTH_BY_RATING_SQL),
    "review_repeats": (rr.review_repeats, rr.REVIEW_REPEATS_SQL),
    "review_media_summary": (rr.review_media_summary, rr.REVIEW_MEDIA_SUMMARY_SQL),
    "most_helpful_reviews": (rr.most_helpful_reviews, rr.MOST_HELPFUL_REVIEWS_SQL),
    "reviewer_activity": (rr.reviewer_activity, rr.REVIEWER_ACTIVITY_SQL),
    "top_values": (rr.top_values, rr.TOP_VALUES_SQL),
    "review_leading_slice": (rr.review_leading_slice, rr.REVIEW_LEADING_SLICE_SQL),
    "rating_histogram": (rr.rating_histogram, rr.RATING_HISTOGRAM_SQL),
    "product_reviewer_components": (rr.product_reviewer_components, rr.PRODUCT_REVIEWER_COMPONENTS_SQL),
    "review_bursts": (rr.review_bursts, rr.REVIEW_BURSTS_SQL),
    "products_reviewed_together": (rr.products_reviewed_together, rr.PRODUCTS_REVIEWED_TOGETHER_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, mid_dir, name):
    run, sql = REPORTS[name]
    assert_same_rows(spark_rows(run(spark, mid_dir)), duckdb_frame(mid_dir, sql))


@pytest.mark.parametrize("name", ["review_repeats", "most_helpful_reviews", "review_leading_slice", "review_media_summary", "review_bursts", "products_reviewed_together"])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    run, sql = REPORTS[name]
    assert_same_rows(spark_rows(run(spark, odd_dir)), duckdb_frame(odd_dir, sql))


def test_distinct_reviewer_estimates_within_bounds(spark, mid_dir):
    exact = duckdb_frame(mid_dir, "SELECT parent_asin, count(*) AS n, count(DISTINCT user_id) AS d FROM reviews GROUP BY 1")
    truth = {r.parent_asin: (r.n, r.d) for r in exact.itertuples()}
    for r in rr.approx_distinct_reviewers(spark, mid_dir).collect():
        n, d = truth[r.parent_asin]
        assert r.reviews == n and r.approx_reviewers >= 1
        assert abs(r.approx_reviewers - d) <= max(0.15 * d, 2)


def _union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of = {}
    for item, via in pairs:
        find(item)
        if via in first_of:
            a, b = find(item), find(first_of[via])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_of[via] = item
    groups = {}
    for item in parent:
        groups.setdefault(find(item), []).append(item)
    return {item: (min(g), len(g)) for g in groups.values() for item in g}


def test_components_match_union_find(spark, mid_dir):
    pairs = duckdb_frame(mid_dir, "SELECT DISTINCT parent_asin, user_id FROM reviews").itertuples(index=False)
    expected = _union_find_components(list(pairs))
    got = {r.parent_asin: (r.component, r.component_size) for r in rr.product_reviewer_components(spark, mid_dir).collect()}
    assert got == expected


def test_components_on_made_up_chain(spark):
    from tallyframe.operators.graph import connected_components

    # A made-up chain a-b-c-d through shared reviewers, plus a lone family e.
    links = spark.createDataFrame(
        [("d", "u1"), ("c", "u1"), ("c", "u2"), ("b", "u2"), ("b", "u3"), ("a", "u3"), ("e", "u4"), ("e", "u4")],
        "item string, via string",
    )
    got = {r.item: r.component for r in connected_components(links).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e"}


@pytest.mark.parametrize("paired", [0, 2, 4, 1000])
def test_busy_people_count_like_others(spark, paired):
    from tallyframe.operators.together import chosen_together

    # Made-up choices: a few people with many items, many with few, repeats and gaps.
    choices = {(f"i{k % n}", f"p{n}") for n in range(1, 12) for k in range(0, 60, 1 + n % 3)}
    rows = [*choices, *list(choices)[:9], (None, "p1"), ("i1", None)]
    owners = {}
    for item, person in choices:
        owners.setdefault(item, set()).add(person)
    people = len({person for _, person in choices})
    wanted = {
        (a, b): (len(owners[a] & owners[b]), pytest.approx(len(owners[a] & owners[b]) * people / (len(owners[a]) * len(owners[b]))))
        for a in owners
        for b in owners
        if a < b and len(owners[a] & owners[b]) > 1
    }
    got = chosen_together(spark.createDataFrame(rows, "item string, person string"), "item", "person", paired).collect()
    assert len(got) == len(wanted) > 9
    assert {(r["item_a"], r["item_b"]): (r["shared"], r["lift"]) for r in got} == wanted
