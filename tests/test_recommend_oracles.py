import pytest

from footfall.plans import recommend as P
from tests.oracle import assert_same

CASES = [
    (P.boolean_preferences, P.BOOLEAN_PREFERENCES_SQL, ["user_id", "item_id"]),
    (P.item_cooccurrence_counts, P.ITEM_COOCCURRENCE_SQL, ["item_i", "item_j"]),
    (P.cooccurrence_recommendation_scores, P.COOCCURRENCE_SCORES_SQL, ["user_id", "item_id"]),
    (P.cooccurrence_top3, P.COOCCURRENCE_TOP3_SQL, ["user_id", "rank"]),
    (P.users_also_viewed, P.USERS_ALSO_VIEWED_SQL, ["item_id", "rank"]),
    (P.expired_postings, P.EXPIRED_POSTINGS_SQL, ["item_id"]),
    (P.postings_catalog_upsert, P.CATALOG_SQL, ["item_id"]),
    (P.threshold_user_neighbours, P.THRESHOLD_NEIGHBOURS_SQL, ["user_id", "neighbour_id"]),
    (P.slope_one_predictions, P.SLOPE_ONE_SQL, ["user_id", "item_id"]),
]
for axis in ("item", "user"):
    for method in ("pearson", "euclidean", "cosine", "tanimoto", "loglikelihood", "spearman", "cityblock"):
        name = f"{axis}_similarity_{method}"
        CASES.append((getattr(P, name), getattr(P, name.upper() + "_SQL"), [f"{axis}_a", f"{axis}_b"]))


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_recommend_matches_sql(spark, sf001, query, sql, keys):
    assert_same(query(spark, sf001), sql, sf001, rel=1e-9, keys=keys)

MODEL_CASES = [
    (P.nearest_user_neighbours, P.NEAREST_NEIGHBOURS_SQL, ["user_id", "rank"]),
    (P.user_based_boolean_scores, P.USER_BOOLEAN_SCORES_SQL, ["user_id", "item_id"]),
    (P.item_based_boolean_scores, P.ITEM_BOOLEAN_SCORES_SQL, ["user_id", "item_id"]),
    (P.similar_postings_top5, P.SIMILAR_POSTINGS_SQL, ["item_id", "rank"]),
    (P.job_recommendations, P.JOB_RECOMMENDATIONS_SQL, ["user_id", "model", "rank"]),
    (P.fresh_job_recommendations, P.FRESH_JOB_RECOMMENDATIONS_SQL, ["user_id", "model", "rank"]),
    (P.user_based_predictions, P.USER_BASED_PREDICTIONS_SQL, ["user_id", "item_id"]),
    (P.item_based_predictions, P.ITEM_BASED_PREDICTIONS_SQL, ["user_id", "item_id"]),
]


@pytest.mark.parametrize("query,sql,keys", MODEL_CASES, ids=[c[0].__name__ for c in MODEL_CASES])
def test_models_match_sql(spark, sf001, query, sql, keys):
    assert_same(query(spark, sf001), sql, sf001, rel=1e-9, keys=keys)


def test_user_item_vectors_brute_force(spark, sf001):
    latest = {}
    for r in spark.read.parquet(f"{sf001}/ratings.parquet").collect():
        if r.rating is None:
            continue
        key = (r.user_id, r.item_id)
        if key not in latest or (r.rated_at, r.rating) > latest[key]:
            latest[key] = (r.rated_at, r.rating)
    want = {}
    for (u, i), (_, rating) in latest.items():
        want.setdefault(u, []).append((i, rating))
    want = {u: sorted(v) for u, v in want.items()}
    got = {r.user_id: [(x.item_id, x.rating) for x in r.items] for r in P.user_item_vectors(spark, sf001).collect()}
    assert got == want
