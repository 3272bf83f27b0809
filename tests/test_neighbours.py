"""Tests for nearest-neighbour search and the jobs that use it, checked against brute-force NumPy results."""

import numpy as np
import pyarrow as pa
import pytest
from modelyard.operators import neighbours
from modelyard.plans.features.retrieval import similarity_topk, similarity_topk_approx
from modelyard.plans.features.sampling import smote_oversampling
from modelyard.plans.quality.repairs import knn_imputation
from modelyard.session import ROWS_PER_TASK_KEY
from tests.comparing import assert_same_rows
from tests.tables import frame


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.square(queries[:, None, :] - points[None, :, :]).sum(axis=2)


@pytest.mark.parametrize("sample_numbers", [neighbours.MAX_BROADCAST_NUMBERS, 200])
@pytest.mark.parametrize("search", [neighbours.nearest, neighbours.nearest_to_few])
def test_search_is_exact_with_ties_duplicates_and_outliers(
    spark, table, tiny_tasks, monkeypatch, search, sample_numbers
):
    """A low sample and broadcast limit forces cells to be split again on the executors and queries to be batched."""
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_NUMBERS", sample_numbers)
    spark.conf.set(ROWS_PER_TASK_KEY, "200")
    rng = np.random.default_rng(5)
    candidates = np.vstack(
        [
            rng.integers(0, 12, (500, 3)),
            np.full((250, 3), 4),
            [[2e9, 0, 0], [-2e9, 5, 5]],
        ]
    )
    queries = np.vstack(
        [rng.integers(-3, 15, (150, 3)), np.full((60, 3), 4), [[1.9e9, 1, 1]]]
    )

    def make_points_df(matrix):
        return table("id bigint, point array<double>", *enumerate(matrix.tolist()))

    result_df = search(make_points_df(queries), make_points_df(candidates), 5).select(
        "id", "rank", "neighbour_id"
    )
    top_k = np.argsort(squared_distances(queries, candidates), axis=1, kind="stable")[
        :, :5
    ].tolist()
    assert_same_rows(
        result_df,
        [
            (query, *hit)
            for query, hits in enumerate(top_k)
            for hit in enumerate(hits, start=1)
        ],
    )


def test_knn_imputation_lists_the_five_nearest_donors(spark, rough_dir):
    cols = ["total_rooms", "households", "population"]
    writes = (
        frame(rough_dir, "housing_blocks")
        .drop_duplicates("write_id")
        .dropna(subset=cols)
        .sort_values("write_id")
    )
    missing = writes[writes.total_bedrooms.isna()]
    donors = writes.dropna(subset="total_bedrooms")
    top_k = np.argsort(
        squared_distances(missing[cols].values, donors[cols].values),
        axis=1,
        kind="stable",
    )[:, :5]
    means = donors.total_bedrooms.values[top_k].mean(axis=1)
    expected = zip(
        missing.write_id.tolist(),
        donors.write_id.values[top_k].tolist(),
        means.tolist(),
    )
    assert_same_rows(knn_imputation(spark, rough_dir), expected)


def test_knn_imputation_with_no_or_few_donors(spark, deliver):
    def make_record(write_id, rooms, bedrooms):
        features = {"total_rooms": rooms, "households": 1, "population": 1}
        return {"write_id": write_id, "total_bedrooms": bedrooms, **features}

    assert_same_rows(
        knn_imputation(spark, deliver(housing_blocks=[make_record(1, 5, None)])),
        [(1, [], None)],
    )
    data_dir = deliver(
        housing_blocks=[
            make_record(2, 9, 4),
            make_record(3, 6, 1),
            make_record(4, None, 7),
        ]
    )
    assert_same_rows(knn_imputation(spark, data_dir), [(1, [3, 2], 2.5)])


def test_smote_interpolates_between_minority_neighbours(spark, rough_dir):
    features = ["age", "tenure", "monthly_charges"]
    rows = frame(rough_dir, "subscribers").dropna(subset=features).set_index("row_id")
    minority = rows[rows.churn == "Yes"][features]
    n_expected = (rows.churn == "No").sum() - (rows.churn == "Yes").sum()
    synthetic = smote_oversampling(spark, rough_dir).toPandas()

    assert sorted(synthetic.synthetic_no) == list(range(1, n_expected + 1))
    assert (synthetic.label == 1).all() and (
        synthetic.base_row_id != synthetic.neighbour_row_id
    ).all()
    assert synthetic.base_row_id.nunique() == min(n_expected, len(minority))
    assert synthetic.gap.between(0, 1).all() and synthetic.gap.mean() == pytest.approx(
        0.5, abs=0.05
    )
    base = minority.loc[synthetic.base_row_id].values
    neighbour = minority.loc[synthetic.neighbour_row_id].values
    assert np.allclose(
        synthetic[features], base + synthetic.gap.values[:, None] * (neighbour - base)
    )
    fifth_neighbour_sq_dist = np.sort(squared_distances(base, minority.values), axis=1)[
        :, 5
    ]
    assert (np.square(neighbour - base).sum(axis=1) <= fifth_neighbour_sq_dist).all()


def test_smote_requires_two_minority_rows(spark, deliver):
    def make_customer(row_id, churn):
        return {
            "row_id": row_id,
            "churn": churn,
            "age": row_id,
            "tenure": 1,
            "monthly_charges": 1.0,
        }

    data_dir = deliver(
        subscribers=[
            make_customer(0, "No"),
            *[make_customer(i, "Yes") for i in range(10, 19)],
        ]
    )
    assert smote_oversampling(spark, data_dir).isEmpty()
    synthetic = smote_oversampling(
        spark, deliver(subscribers=[make_customer(1, "No")])
    ).collect()
    assert len(synthetic) == 7
    assert {
        (row.label, row.base_row_id + row.neighbour_row_id) for row in synthetic
    } == {(0, 1)}


@pytest.mark.parametrize(
    ("options", "least_recall"), [({"recall": 0.9}, 0.85), ({}, 0.8)]
)
def test_approximate_search_meets_minimum_recall(
    spark, rough_dir, options, least_recall
):
    vectors = (
        frame(rough_dir, "embeddings").dropna(subset="embedding").set_index("vec_id")
    )
    unit_vectors = np.stack(vectors.embedding).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    hits = (
        similarity_topk_approx(spark, rough_dir, **options)
        .toPandas()
        .sort_values(["vec_id", "hit_rank"])
    )

    assert hits.hit_rank.tolist() == [1, 2, 3, 4, 5] * len(vectors)
    query_idx = vectors.index.get_indexer(hits.vec_id)
    neighbour_idx = vectors.index.get_indexer(hits.neighbour_id)
    assert np.allclose(hits.cosine, cosines[query_idx, neighbour_idx], atol=1e-12)
    assert (np.diff(hits.cosine.values.reshape(-1, 5)) <= 0).all()
    assert (
        np.mean(hits.cosine >= np.sort(cosines, axis=1)[query_idx, -5] - 1e-9)
        >= least_recall
    )


def test_approximate_search_returns_k_neighbours_for_duplicates_and_small_clusters(
    spark, table
):
    rng = np.random.default_rng(2)
    pairs = np.repeat(100 * rng.normal(size=(8, 8)), 2, axis=0) + rng.normal(
        size=(16, 8)
    )
    matrix = np.vstack([np.ones((200, 8)), rng.normal(size=(400, 8)), pairs])
    points_df = table("id bigint, point array<double>", *enumerate(matrix.tolist()))
    hits = neighbours.approximate_knn_self_join(points_df, 5, recall=0.1).toPandas()

    assert hits.groupby("id").neighbour_id.nunique().tolist() == [5] * len(
        matrix
    ) and len(hits) == 5 * len(matrix)
    assert (hits.id != hits.neighbour_id).all()
    assert sorted(hits.neighbour_id[hits.id == 150]) == [0, 1, 2, 3, 4]


def test_similarity_search_excludes_invalid_vectors(spark, deliver):
    valid, truncated = [1.0] * 64, [1.0] * 63
    invalid = [
        None,
        [],
        truncated,
        [0.0] * 64,
        *[[value, *truncated] for value in (None, np.nan, np.inf, -np.inf)],
    ]
    rows = [
        {"vec_id": 10 + i, "embedding": vector, "label": 1}
        for i, vector in enumerate(invalid)
    ]
    rows += [
        {"vec_id": 2, "embedding": valid, "label": 1},
        {"vec_id": 1, "embedding": valid, "label": 2},
    ]
    rows += [{"vec_id": 3, "embedding": [-1.0] * 64, "label": 2}]
    hits_df = similarity_topk(spark, deliver(embeddings=rows))
    assert_same_rows(hits_df, [(1, 1, 1, 1.0), (1, 2, 2, 1.0), (1, 3, 3, -1.0)])


def test_fraction_of_pairs_compared_decreases_as_clustered_dataset_grows(
    spark, monkeypatch
):
    def search_spy(probes_df, indexed_df, k):
        sizes = [
            dict(df.groupBy("cell").count().collect()) for df in (probes_df, indexed_df)
        ]
        fractions.append(
            sum(n * sizes[1].get(cell, 0) for cell, n in sizes[0].items())
            / indexed_df.count() ** 2
        )
        return original_search(probes_df, indexed_df, k)

    rng = np.random.default_rng(3)
    fractions = []
    original_search = neighbours._search
    monkeypatch.setattr(neighbours, "_search", search_spy)
    for count in (500, 8_000):
        matrix = np.repeat(
            rng.normal(size=(count // 50, 16)), 50, axis=0
        ) + 0.1 * rng.normal(size=(count, 16))
        points_df = spark.createDataFrame(
            enumerate(matrix.tolist()), "id bigint, point array<double>"
        )
        neighbours.approximate_knn_self_join(points_df, 5)
    assert fractions[1] < fractions[0] / 3 and fractions[1] < 0.03
