import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from placeweave.learning import labels, meaning
from placeweave.learning.area_types import cluster_area_types
from placeweave.learning.confidence import predict_confidence
from placeweave.learning.meaning import semantic_search, build_word_vectors
from placeweave.operators.flatten import select_place_columns
from placeweave.operators.geocoding import count_categories_per_area
from placeweave.plans.warehouse import Warehouse
from placeweave.queries import models
from placeweave.sources.store import StoredTable
from placeweave.sources.tables import read_areas, read_places
from tests.builders import area, counting_rows, make_df, make_place, rows, square


@pytest.mark.parametrize(
    ("query", "least_accuracy"),
    [(models.predict_category, 0.6), (models.predict_locality, 0.7)],
)
def test_held_out_accuracy(spark, data_dir, query, least_accuracy):
    held_out = query(spark, data_dir).where("split = 'test'")
    assert (
        held_out.selectExpr("avg(int(predicted <=> actual))").first()[0]
        >= least_accuracy
    )


def test_confidence_model_outperforms_mean_baseline(spark, data_dir):
    predictions = models.predict_confidence(spark, data_dir)
    rmse, baseline_rmse = predictions.selectExpr(
        "sqrt(avg(pow(predicted - actual, 2)))", "stddev_pop(actual)"
    ).first()
    assert rmse <= 0.6 * baseline_rmse
    assert predictions.where("(predicted BETWEEN 0 AND 1) IS NOT TRUE").count() == 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    records = [
        make_place(f"{n}a", name=f"Grill {n}", basic_category="restaurant")
        for n in range(10)
    ]
    records += [
        make_place(f"{n}b", name="Salon", basic_category="beauty") for n in range(30)
    ]
    records += [
        make_place(f"{n}0", name="GRILL", basic_category="secret") for n in range(50)
    ]
    records += [make_place("unnamed"), make_place("unseen", name="Zzz")]
    warehouse = Warehouse(spark, tmp_path)
    predictions = labels.predict_category(
        select_place_columns(make_df(spark, "raw_places", records)), warehouse
    )
    assert rows(predictions.groupBy("split", "predicted").count()) == [
        ("test", "restaurant", 50),
        ("unlabelled", "beauty", 2),
    ]
    assert rows(warehouse.table("category_score").read()) == [("accuracy", 0.0, 50)]


def test_area_clustering_recovers_synthetic_category_distributions(spark, tmp_path):
    rng = random.Random(1)
    categories = ["bar", "farm", "museum", "school"]
    area_categories = {
        n: rng.choices(
            categories, [10 if i == n % 4 else 1 for i in range(4)], k=40 if n else 5
        )
        for n in range(17)
    }
    records = [
        make_place("p", 2 * n + 0.5, 0.5, basic_category=category)
        for n in area_categories
        for category in [*area_categories[n], None]
    ]
    places = make_df(spark, "raw_places", records)
    areas = make_df(
        spark,
        "major_areas",
        [area(str(n), square(2 * n, 0, 1)) for n in area_categories],
    )
    centroids = StoredTable(spark, tmp_path)

    clusters = defaultdict(dict)
    for row in cluster_area_types(places, areas, 4, 20, centroids).collect():
        clusters[row.type_id][int(row.area_id)] = row.distance
    assert sorted(map(sorted, clusters.values())) == [
        list(range(first, 17, 4)) for first in range(1, 5)
    ]
    for type_id, distances in clusters.items():
        features = np.array(
            [
                [area_categories[n].count(category) / 40 for category in categories]
                for n in distances
            ]
        )
        assert list(distances.values()) == pytest.approx(
            np.linalg.norm(features - features.mean(axis=0), axis=1)
        )
        assert [
            row[2] for row in rows(centroids.read().where(F.col("type_id") == type_id))
        ] == pytest.approx(features.mean(axis=0))
    assert cluster_area_types(places, areas, 4, 1000, centroids).count() == 0


def test_locality_types_explain_at_least_20_percent_of_variance(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    assignments = models.locality_types(spark, dataset_dir).toPandas()
    localities = read_areas(spark, dataset_dir).where(
        F.col("id").isin(list(assignments.area_id))
    )
    shares = count_categories_per_area(
        read_places(spark, dataset_dir), localities
    ).toPandas()
    features = (
        shares.pivot(index="area_id", columns="basic_category", values="share")
        .fillna(0)
        .to_numpy()
    )
    assert (assignments.distance**2).sum() <= 0.8 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_semantic_search_finds_places_without_word_overlap(spark):
    templates = [
        ("Grill", "restaurant", 0.1),
        ("Kitchen", "restaurant", 0.9),
        ("Salon", "beauty_salon", 1.0),
    ]
    records = [
        make_place(
            f"{word}{n}",
            name=f"X{n}{word} {word}",
            basic_category=category,
            confidence=confidence,
        )
        for word, category, confidence in templates
        for n in range(8)
    ]
    places = select_place_columns(
        make_df(
            spark,
            "raw_places",
            [
                *records,
                make_place("unlabelled", name="Salon", confidence=0.5),
                make_place("blank"),
            ],
        )
    )
    searches = make_df(
        spark, "map_searches", enumerate(["a GRILL!", "beauty", "unheard of", None])
    )
    *matches, unknown_term_row, null_term_row = rows(
        semantic_search(places, searches, build_word_vectors(places), 9)
    )
    assert [unknown_term_row, null_term_row] == [
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]
    assert [row[2] for row in matches] == [
        *(f"Kitchen{n}" for n in range(8)),
        "Grill0",
        *(f"Salon{n}" for n in range(8)),
        "unlabelled",
    ]
    assert {row[4] for row in matches} == {1.0}


def test_semantic_search_uses_all_query_words_including_rare_ones(spark, monkeypatch):
    monkeypatch.setattr(meaning, "TERMS_PER_BLOCK", 1)
    monkeypatch.setattr(meaning, "PLACES_PER_BLOCK", 2)
    templates = [("Grill", "restaurant"), ("Inn", "hotel")] * 6 + [("Apiary", "farm")]
    records = [
        make_place(f"{word}{n:02}", name=word, basic_category=category)
        for n, (word, category) in enumerate(templates)
    ]
    places = select_place_columns(
        make_df(spark, "raw_places", [*records, make_place("both", name="Inn & Grill")])
    )
    searches = make_df(
        spark, "map_searches", enumerate(["grill", "grill inn", "apiary"])
    )
    matches = rows(
        semantic_search(places, searches, build_word_vectors(places), 2).select(
            "search_id", "place_id"
        )
    )
    assert matches == [
        (0, "Grill00"),
        (0, "Grill02"),
        (1, "Grill00"),
        (1, "both"),
        (2, "Apiary12"),
    ]


def test_semantic_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(meaning, "TERMS_PER_BLOCK", 40)
    monkeypatch.setattr(meaning, "PLACES_PER_BLOCK", 100)
    monkeypatch.setattr(meaning, "_PLACES_PER_RUN", 4)
    rng, categories = random.Random(5), [*"abcde"]

    def sample_words(category):
        return sorted(
            {
                f"{rng.choice([category or 'a', rng.choice(categories)])}{int(200 ** rng.random())}"
                for _ in "12"
            }
        )

    records = [
        (f"p{n:04}", sample_words(category), category)
        for n, category in enumerate(rng.choices([*categories, None], k=1500))
    ]
    terms = [sample_words(category) for category in categories * 30]
    word_counts = defaultdict(lambda: np.zeros(5))
    for _, words, category in records:
        for word in words:
            word_counts[word] += [category == other for other in categories]

    def embed(words, category=None):
        vector = sum(
            word_counts[word] / (word_counts[word].sum() + meaning.SMOOTHING)
            for word in words
        )
        vector = vector / (np.linalg.norm(vector) or 1) + [
            category == other for other in categories
        ]
        return vector / (np.linalg.norm(vector) or 1)

    similarities = (
        np.array([*map(embed, terms)])
        @ np.array([embed(*row[1:]) for row in records]).T
    ).round(9)
    expected = [
        (n, rank, records[place_index][0])
        for n, scores in enumerate(similarities)
        for rank, place_index in enumerate(
            np.argsort(-scores, kind="stable")[:3], start=1
        )
        if scores[place_index] > 0
    ]
    place_records = [
        make_place(key, name=" ".join(words), basic_category=category)
        for key, words, category in records
    ]
    places = select_place_columns(make_df(spark, "raw_places", place_records))
    searches = make_df(spark, "map_searches", enumerate(map(" ".join, terms)))
    matches = semantic_search(places, searches, build_word_vectors(places), 3)
    assert (
        rows(matches.select("search_id", "match_rank", "place_id").dropna()) == expected
    )


def test_semantic_search_does_not_shuffle_terms_to_unrelated_categories(
    spark, monkeypatch
):
    monkeypatch.setattr(meaning, "TERMS_PER_BLOCK", 20)
    monkeypatch.setattr(meaning, "PLACES_PER_BLOCK", 20)
    columns = (
        "string(id) AS id",
        "concat('shop', id) AS name",
        "string(id % 40) AS basic_category",
        "1D AS confidence",
    )
    places = spark.range(800).selectExpr(*columns)
    searches = places.selectExpr("bigint(id) AS search_id", "name AS term")
    with counting_rows(spark) as row_counts:
        matches = semantic_search(
            places, searches, build_word_vectors(places), 1
        ).collect()
    assert sorted((row.search_id, int(row.basic_category)) for row in matches) == [
        (n, n % 40) for n in range(800)
    ]
    assert row_counts["shuffled"] < 40 * 800


def test_confidence_defaults_to_one_half_without_training_rows(spark, tmp_path):
    places = make_df(
        spark, "raw_places", [make_place("a0", confidence=0.9), make_place("b")]
    )
    predictions = predict_confidence(
        places, str(tmp_path / "model"), StoredTable(spark, tmp_path / "score")
    )
    assert rows(predictions) == [
        ("a0", "test", 0.9, 0.5),
        ("b", "unlabelled", None, 0.5),
    ]
