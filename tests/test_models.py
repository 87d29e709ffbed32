"""Test models against closed-form solutions, and against simple baselines on held-out data."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, transform, when

from starsift.analysis.prepare import get_latest_products
from starsift.models import recommendations, terms
from starsift.models.helpfulness import predict_helpfulness
from starsift.models.holdout import is_held_out, is_held_out_sentence
from starsift.models.polarity import score_polarity
from starsift.models.prices import impute_prices
from starsift.models.tagger import Tagger, tag_all_sentences
from starsift.models.topics import complaint_topics
from starsift.operators.tokens import StopWords
from starsift.plans import learning, segmentation, text_mining
from starsift.session import session_settings
from starsift.sources.database import read_collection
from tests.comparison import assert_same_rows, connect, rows
from tests.samples import create_collection_df, write_database
from tests.settings import LARGE_DATA_CONFIG


def test_adjusted_ratings_match_closed_form_ridge_solution(
    spark, unruly_shop, as_if_large
):
    query = "SELECT asin, reviewerID, overall FROM reviews WHERE asin || reviewerID IS NOT NULL AND NOT isnan(overall)"
    ratings = connect(unruly_shop).sql(query).df()
    products = pd.get_dummies(ratings["asin"])
    mean = ratings["overall"].mean()
    design = np.hstack([products, pd.get_dummies(ratings["reviewerID"])]).astype(float)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (ratings["overall"] - mean),
    )

    result = learning.reviewer_adjusted_ratings(spark, unruly_shop)
    assert dict(rows(result, "asin", "adjusted_rating")) == pytest.approx(
        dict(zip(products, mean + effects)), rel=5e-4
    )
    assert_same_rows(
        rows(result.drop("adjusted_rating")),
        ratings.groupby("asin")["overall"].agg(["size", "mean"]).itertuples(),
    )


def test_tagger_beats_most_frequent_tag_baseline(spark, large_shop):
    labels_query = """
        SELECT sentence_id, unnest(range(len(tokens))) AS pos, unnest(pos_tags) AS tag
        FROM tagged_sentences WHERE len(tokens) = len(pos_tags)"""
    tokens = (
        learning.context_tagger(spark, large_shop)
        .toPandas()
        .merge(connect(large_shop).sql(labels_query).df())
    )
    training = tokens[~tokens["held_out"]]
    held_out = tokens[tokens["held_out"]]
    most_frequent_tags = training.groupby("token")["tag"].agg(
        lambda tags: tags.mode().min()
    )
    baseline_errors = (
        held_out["token"].map(most_frequent_tags).fillna("NN") != held_out["tag"]
    ).sum()
    assert len(held_out) >= 10_000
    assert (
        held_out["predicted_tag"] != held_out["tag"]
    ).sum() <= 0.75 * baseline_errors


def test_tagger_uses_context_and_fits_only_valid_training_sentences(spark):
    examples = [
        (["the", "grip", "holds"], ["DT", "NN", "VBZ"]),
        (["we", "grip", "it"], ["PRP", "VBP", "PRP"]),
    ] * 10
    examples += [
        (["we", None, "it"], None),
        (["the", "grip"], ["XX"]),
        ([], []),
        (None, None),
        (["it"], [None]),
    ]
    records = [
        {"sentence_id": n, "tokens": tokens, "pos_tags": tags}
        for n, (tokens, tags) in enumerate(examples)
    ]
    corrupt = when(
        is_held_out_sentence(), transform("tokens", lambda _: lit("XX"))
    ).otherwise(col("pos_tags"))
    tagged = tag_all_sentences(
        create_collection_df(spark, "tagged_sentences", records).withColumn(
            "pos_tags", corrupt
        )
    )
    tags = {
        (sentence, pos): tag
        for sentence, pos, tag in rows(tagged, "sentence_id", "pos", "predicted_tag")
    }
    assert set(tags) == {
        (n, pos)
        for n, (tokens, _) in enumerate(examples)
        for pos, token in enumerate(tokens or ())
        if token
    }
    assert [tags[n, 1] for n in range(20)] == ["NN", "VBP"] * 10
    assert "XX" not in tags.values()


def test_tagger_supports_large_tag_sets_with_broadcast_or_joined_model(spark):
    tag_ids = np.random.default_rng(1).integers(80, size=(1_500, 8))
    records = [
        {
            "sentence_id": sentence_id,
            "tokens": [f"w{n}ing" for n in row],
            "pos_tags": [f"T{n}" for n in row],
        }
        for sentence_id, row in enumerate(tag_ids)
    ]
    sentences = create_collection_df(
        spark,
        "tagged_sentences",
        [*records, {"sentence_id": 5_000, "tokens": ["Unheard", "of"]}],
    )
    tagged = rows(tag_all_sentences(sentences))
    with session_settings(spark, LARGE_DATA_CONFIG):
        assert_same_rows(rows(tag_all_sentences(sentences)), tagged)
    assert all(
        tag == f"T{token[1:-3]}"
        for sentence_id, _, token, _, tag in tagged
        if sentence_id < 5_000
    )


def test_context_keywords_match_lexicon_token_counts_and_reuse_saved_tagger(
    spark, small_shop, tmp_path, monkeypatch
):
    keywords = learning.context_segment_keywords(
        spark, small_shop, model=str(tmp_path / "tagger")
    ).collect()
    members = {row.scope: row.members for row in keywords}
    segments = rows(
        segmentation.top_product_segments(spark, small_shop), "cluster", "asin"
    )
    (product,) = members["product"]
    assert {(scope, asin) for scope in members for asin in members[scope]} == {
        ("product", product),
        *((str(cluster), asin) for cluster, asin in segments),
    }
    tokens = rows(text_mining.tagged_product_tokens(spark, small_shop), "asin", "token")
    expected_counts = Counter(
        (scope, token)
        for asin, token in tokens
        for scope in members
        if asin in members[scope]
    )
    assert {
        (row.scope, row.token): row.occurrences for row in keywords
    } == expected_counts
    for scope in members:
        ranked = sorted(
            (row for row in keywords if row.scope == scope),
            key=lambda row: (-row.kept, row.token),
        )
        assert [row.place for row in ranked] == [
            n if row.kept and n <= 100 else None for n, row in enumerate(ranked, 1)
        ]

    monkeypatch.delattr(Tagger, "train")
    rerun = learning.context_segment_keywords(
        spark, small_shop, product, cluster=1, model=str(tmp_path / "tagger")
    )
    assert_same_rows(
        rows(rerun), [row for row in keywords if row.scope in ("1", "product")]
    )


def test_context_feature_terms_count_noun_uses_but_not_verb_uses(spark, tmp_path):
    examples = [
        ("the firm grips .", "DT JJ NNS ."),
        ("it grips well .", "PRP VBZ RB ."),
        ("the other rope .", "DT JJ NN ."),
    ]
    database = write_database(
        tmp_path,
        tagged_sentences=[
            {"tokens": words.split(), "pos_tags": tags.split()}
            for words, tags in examples * 5
        ],
        meta=[
            {
                "asin": "A",
                "title": "The firm grips",
                "description": "<p>It grips well.</p><p>The other grips &amp;.</p>",
            },
            {"asin": "B", "title": "It grips well"},
            {"asin": "C"},
        ],
        stop_words=[{"word": "other"}],
    )
    assert_same_rows(
        rows(learning.context_feature_terms(spark, database)),
        [("A", 1, "grips", 2), ("A", 2, "firm", 1)],
    )
    keywords = rows(
        learning.context_segment_keywords(spark, database),
        "token",
        "occurrences",
        "kept",
    )
    assert {("grips", 3, 2), ("firm", 1, 1), ("It", 1, 0)} <= set(keywords)


def test_polarity_model_has_high_auc_on_held_out_reviews(spark, small_shop):
    scored = learning.review_polarity_model(spark, small_shop).toPandas()
    held_out = scored[scored["held_out"]].dropna(subset="label")
    is_positive = held_out["label"] == 1
    auc = (
        held_out["good_probability"].rank()[is_positive].mean()
        - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()
    assert len(scored) == read_collection(spark, small_shop, "reviews").count()
    assert scored["good_probability"].between(0, 1).all()
    assert len(held_out) >= 500 and auc >= 0.9


def test_helpfulness_model_beats_mean_baseline_on_held_out_reviews(spark, large_shop):
    scored = learning.helpfulness_model(spark, large_shop).toPandas()
    held_out = scored[scored["held_out"]].dropna(subset="observed_rate")
    mean = scored.loc[~scored["held_out"], "observed_rate"].mean()
    mse, baseline_mse = (
        ((held_out["observed_rate"] - pred) ** 2).mean()
        for pred in (held_out["predicted_rate"], mean)
    )
    assert scored["predicted_rate"].between(0, 100).all()
    assert len(held_out) >= 2_000 and mse <= 0.98 * baseline_mse


def test_price_model_beats_mean_baseline_on_held_out_products(spark, large_shop):
    scored = learning.price_imputation_model(spark, large_shop).toPandas()
    held_out = scored[scored["held_out"]].dropna(subset="price")
    mean = scored.loc[~scored["held_out"], "price"].mean()
    mae, baseline_mae = (
        (held_out["price"] - pred).abs().mean()
        for pred in (held_out["predicted_price"], mean)
    )
    assert (scored["predicted_price"] >= 0).all()
    assert scored["filled_price"].equals(
        scored["price"].fillna(scored["predicted_price"])
    )
    assert len(held_out) >= 500 and mae <= 0.7 * baseline_mae


@pytest.mark.parametrize(
    ("model", "name", "answer", "wrong_answer", "prediction"),
    [
        (score_polarity, "reviews", "overall", 1.0, "good_probability"),
        (predict_helpfulness, "reviews", "helpful", [0, 9], "predicted_rate"),
        (
            lambda meta: impute_prices(get_latest_products(meta)),
            "meta",
            "price",
            9e6,
            "predicted_price",
        ),
    ],
    ids=["polarity", "helpfulness", "prices"],
)
def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, unruly_shop, model, name, answer, wrong_answer, prediction
):
    source = read_collection(spark, unruly_shop, name)
    corrupt = source.withColumn(
        answer, when(is_held_out(), lit(wrong_answer)).otherwise(col(answer))
    ).repartition(3)
    first, second = (
        dict(rows(scored, scored.columns[0], prediction))
        for scored in (model(source), model(corrupt))
    )
    assert np.isfinite(list(first.values())).all()
    assert first == second


@pytest.mark.parametrize(
    ("job", "prediction", "closeness"),
    [
        (learning.review_polarity_model, "good_probability", {"abs": 1e-3}),
        (
            learning.price_imputation_model,
            "predicted_price",
            {"abs": 0.011, "rel": 5e-3},
        ),
    ],
    ids=["polarity", "prices"],
)
def test_regressions_converge_or_raise(
    spark, small_shop, monkeypatch, job, prediction, closeness
):
    def get_predictions():
        scored = job(spark, small_shop)
        return dict(rows(scored, scored.columns[0], prediction))

    expected = get_predictions()
    monkeypatch.setattr(terms, "TOLERANCE", terms.TOLERANCE / 1_000)
    assert get_predictions() == pytest.approx(expected, **closeness)
    monkeypatch.setattr(terms, "MAX_ITERATIONS", 3)
    with pytest.raises(RuntimeError, match="did not converge"):
        get_predictions()


def test_recommendations_match_brute_force_scoring(spark, unruly_shop, as_if_large):
    def get_department(paths):
        return (
            None
            if not paths or paths[0] is None
            else " > ".join(name for name in paths[0][:2] if name is not None)
        )

    departments = {
        row.asin: get_department(row.categories)
        for row in get_latest_products(
            read_collection(spark, unruly_shop, "meta")
        ).collect()
    }
    seen = defaultdict(set)
    likes = Counter()
    reviewers_with_likes = set()
    for review in read_collection(spark, unruly_shop, "reviews").collect():
        if (
            review.reviewerID is not None
            and review.asin in departments
            and review["_id"][-1] not in "012"
        ):
            seen[review.reviewerID].add(review.asin)
            if (review.overall or 0) > 3:
                likes[review.asin] += 1
                reviewers_with_likes.add(review.reviewerID)
    department_likes = Counter(departments[asin] for asin in likes.elements())

    def score(reviewer, asin):
        department = departments[asin]
        reviewed_count = sum(
            department is not None and departments[other] == department
            for other in seen[reviewer]
        )
        share = (department_likes[department] + 1) / (likes.total() + 1)
        return likes[asin] * (
            1 + reviewed_count / (recommendations.PRIOR_REVIEWS * share)
        )

    expected = [
        (reviewer, rank, asin)
        for reviewer in reviewers_with_likes
        for rank, (_, asin) in enumerate(
            sorted(
                (-score(reviewer, asin), asin)
                for asin in departments.keys() - seen[reviewer]
            )[:10],
            1,
        )
    ]
    assert_same_rows(
        rows(learning.product_recommendations(spark, unruly_shop)), expected
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_shop):
    query = "SELECT reviewerID, asin, overall > 3, right(_id, 1) <= '2' FROM reviews SEMI JOIN meta USING (asin)"
    seen = defaultdict(set)
    relevant = defaultdict(set)
    likes = Counter()
    for reviewer, asin, liked, held_out in (
        connect(large_shop).sql(f"{query} WHERE reviewerID IS NOT NULL").fetchall()
    ):
        if not held_out:
            seen[reviewer].add(asin)
            likes[asin] += bool(liked)
        elif liked:
            relevant[reviewer].add(asin)
    popular = sorted(likes, key=lambda asin: (-likes[asin], asin))
    actual = (
        learning.product_recommendations(spark, large_shop)
        .toPandas()
        .groupby("reviewerID")["asin"]
        .agg(set)
    )
    baseline = {
        reviewer: [
            asin
            for asin in popular[: 10 + len(seen[reviewer])]
            if asin not in seen[reviewer]
        ][:10]
        for reviewer in actual.index
    }
    hits, baseline_hits = (
        sum(
            not relevant[reviewer].isdisjoint(asins) for reviewer, asins in recs.items()
        )
        for recs in (actual, baseline)
    )
    assert hits > baseline_hits


def test_topic_model_recovers_synthetic_topics(spark):
    # Synthetic reviews: each complaint samples its words from its product's single topic.
    rng = np.random.default_rng(4)
    faults = {"tent": "leak", "knife": "rust", "pump": "crack"}
    topic_terms = {
        asin: [f"{fault}{n}" for n in range(12)] for asin, fault in faults.items()
    }
    complaint = {"overall": 1.0, "helpful": [1, 1], "summary": "My gear"}
    records = [
        {
            **complaint,
            "asin": asin,
            "reviewText": " ".join(rng.choice(topic_terms[asin], 6)),
        }
        for asin in [*topic_terms] * 150
    ]
    records += [
        {"asin": asin, "overall": 5.0, "summary": "My gear"}
        for asin in [*topic_terms] * 150
    ]
    records += [
        {**complaint, "asin": "tent", "summary": None},
        {**complaint, "asin": "unlisted", "summary": "leak1"},
    ]
    reviews = create_collection_df(spark, "reviews", records)
    meta = create_collection_df(spark, "meta", [{"asin": asin} for asin in topic_terms])
    first, second = (
        complaint_topics(df, meta, StopWords(frozenset()), topics=3).collect()
        for df in (reviews, reviews.repartition(5))
    )
    dominant_topics = {row.asin: row for row in first if row.product_share > 0.9}
    assert sorted(first) == sorted(second)
    assert (
        dominant_topics.keys() == topic_terms.keys()
        and len({row.topic for row in dominant_topics.values()}) == 3
    )
    assert all(
        set(row.terms.split()) <= set(topic_terms[asin])
        for asin, row in dominant_topics.items()
    )


def test_topic_model_ignores_filler_words_common_to_all_complaints(spark):
    # Synthetic reviews: each complaint is half generic negative words and half product-specific fault terms.
    rng = np.random.default_rng(5)
    filler = ["awful", "junk", "never", "refund", "useless", "worst"]
    topic_terms = {
        asin: [f"{asin}{n}" for n in range(6)]
        for asin in ("leak", "rust", "crack", "smell")
    }
    texts = [
        (asin, [*rng.choice(topic_terms[asin], 3, False), *rng.choice(filler, 3)])
        for asin in [*topic_terms] * 100
    ]
    records = [
        {"asin": asin, "overall": 1.0, "helpful": [1, 1], "summary": " ".join(text)}
        for asin, text in texts
    ]
    reviews = create_collection_df(
        spark, "reviews", records + [{"overall": 5.0, "summary": "fine"}] * 400
    )
    meta = create_collection_df(spark, "meta", [{"asin": asin} for asin in topic_terms])
    result = complaint_topics(reviews, meta, StopWords(frozenset()), topics=4).collect()
    assert {
        row.asin: sorted(row.terms.split())
        for row in result
        if row.product_share > 0.95
    } == topic_terms


def test_topic_model_retains_all_products_with_large_vocabulary(spark):
    # Synthetic reviews: each of 600 products has ten fault terms unique to it.
    faults = {
        f"P{n}": " ".join(f"fault{n}x{word}" for word in range(10)) for n in range(600)
    } | {"quiet": "fine"}
    records = [
        {"asin": asin, "overall": 1.0, "helpful": [1, 1], "summary": text}
        for asin, text in faults.items()
    ]
    reviews = create_collection_df(
        spark, "reviews", records * 10 + [{"overall": 5.0, "summary": "fine"}] * 3_000
    )
    meta = create_collection_df(spark, "meta", [{"asin": asin} for asin in faults])
    result = complaint_topics(reviews, meta, StopWords(frozenset())).collect()
    assert sorted((row.asin, row.complaints) for row in result) == sorted(
        (asin, 10) for asin in faults
    )
    assert [(row.asin, row.terms) for row in result if row.topic < 0] == [
        ("quiet", "no theme")
    ]
