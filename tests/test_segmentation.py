"""Test clustering jobs with no fixed expected output against single-node reference code."""

from __future__ import annotations

import numpy as np
import pytest
from cartloom.operators.frames import create_inline_table
from cartloom.operators.points import Points
from cartloom.plans.segmentation import validation
from cartloom.plans.segmentation.features import (
    COMPONENTS,
    SCALED_FEATURES,
    CustomerFeatures,
    delivery_delay,
    run_projection,
)
from cartloom.sources.store import TableStore
from tests import brute_force


@pytest.fixture(scope="module")
def features(spark, awkward):
    return CustomerFeatures.at(spark, awkward)


@pytest.fixture
def output(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def collect_customer_matrix(df, *columns):
    """Collect ``columns`` into a NumPy matrix with rows sorted by customer ID."""
    return np.array(
        [row[1:] for row in sorted(df.select("customer_id", *columns).collect())]
    )


@pytest.fixture(scope="module")
def matrix(features):
    return collect_customer_matrix(features.scaled, *SCALED_FEATURES)


def assert_scores(row, matrix, labels):
    silhouette = brute_force.silhouettes(matrix, labels).mean()
    assert row.silhouette == pytest.approx(silhouette, abs=0.01)
    assert row.davies_bouldin == pytest.approx(
        brute_force.davies_bouldin(matrix, labels)
    )


def test_principal_components(features, output, matrix):
    _, singular_values, axes = np.linalg.svd(matrix, full_matrices=False)
    axes *= np.sign(axes[np.arange(12), np.abs(axes).argmax(axis=1)])[:, None]
    variance_ratios = singular_values**2 / np.square(singular_values).sum()
    actual = collect_customer_matrix(
        run_projection(features, output), *COMPONENTS, "explained_share"
    )
    assert actual[:, :5] == pytest.approx(matrix @ axes[:5].T, abs=1e-8)
    assert actual[:, 5] == pytest.approx(variance_ratios[:5].sum())
    reported_ratios = [
        ratio for _, ratio in sorted(output.read("explained_variance").collect())
    ]
    assert reported_ratios == pytest.approx(variance_ratios[:10])


def test_stability_compares_all_pairs_of_fits(features, output, matrix):
    pairs = validation.run_stability(features, output).collect()
    ari_scores = [pair.ari for pair in pairs]
    n = len(matrix)
    assert len(pairs) == 10
    for pair in pairs:
        labels = (
            brute_force.nearest_center(matrix, centers)
            for centers in (pair.centers_a, pair.centers_b)
        )
        assert pair.ari == pytest.approx(
            brute_force.adjusted_rand(*labels), abs=4 / n**0.5
        )
        assert pair.n_common == pytest.approx(0.64 * n, abs=2 + n**0.5)
        assert (pair.mean_ari, pair.std_ari) == pytest.approx(
            (np.mean(ari_scores), np.std(ari_scores))
        )
        assert pair.verdict == ("STABLE" if np.mean(ari_scores) >= 0.5 else "UNSTABLE")


def test_region_silhouettes_match_brute_force(spark, awkward, features):
    regional_df = features.scaled.where("region IS NOT NULL")
    regions = collect_customer_matrix(regional_df, "region").ravel()
    exact_scores = brute_force.silhouettes(
        collect_customer_matrix(regional_df, *SCALED_FEATURES), regions
    )
    actual = sorted(validation.segment_silhouette(spark, awkward).collect())
    assert [row.segment for row in actual] == sorted(set(regions))
    for segment, *metrics in actual:
        segment_scores = exact_scores[regions == segment]
        assert metrics == pytest.approx(
            [len(segment_scores), segment_scores.mean(), exact_scores.mean()], abs=0.005
        )


def test_subsamples_contain_80_percent_of_customers(spark, awkward, features):
    sizes_df = (
        validation.customer_subsamples(spark, awkward)
        .distinct()
        .groupBy("subsample")
        .count()
    )
    assert dict(sizes_df.collect()) == dict.fromkeys(
        range(1, 6), features.enriched.count() * 4 // 5
    )


def make_labelled_points(spark, matrix, labels):
    rows = [(i, point, [labels[i]]) for i, point in enumerate(matrix.tolist())]
    df = create_inline_table(
        spark, rows, "id int, point array<double>, labels array<int>"
    )
    return Points(df, matrix.shape[1])
