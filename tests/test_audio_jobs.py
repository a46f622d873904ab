"""Audio feature jobs: reference SQL where the answer is fixed, invariants for
the split and principal components."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import assert_same, duck
from tunelens.plans import audio

BANDS = [f"band_{i:02d}" for i in range(1, 61)]

CASES = [
    (audio.load_audio_features, audio.LOAD_AUDIO_FEATURES_SQL, BANDS + ["instance_name"]),
    (audio.labelled_features, audio.LABELLED_FEATURES_SQL, ["track_id", "genre"] + BANDS),
    (audio.sidecar_schema, audio.SIDECAR_SCHEMA_SQL, ["position", "field_name", "spark_type", "nullable"]),
    (audio.feature_parse_quarantine, audio.FEATURE_PARSE_QUARANTINE_SQL, ["line", "source_file", "reason"]),
    (audio.feature_rows_per_track, audio.FEATURE_ROWS_PER_TRACK_SQL, ["track_id", "rows"]),
    (audio.numeric_feature_summary, audio.NUMERIC_FEATURE_SUMMARY_SQL,
     ["attribute", "count", "mean", "stddev", "min", "max"]),
    (audio.feature_correlations, audio.FEATURE_CORRELATIONS_SQL, ["attr_a", "attr_b", "corr"]),
    (audio.highly_correlated_features, audio.HIGHLY_CORRELATED_FEATURES_SQL, ["attr_a", "attr_b", "corr"]),
    (audio.electronic_class_balance, audio.ELECTRONIC_CLASS_BALANCE_SQL, ["is_electronic", "rows"]),
    (audio.genre_index, audio.GENRE_INDEX_SQL, ["genre", "rows", "label_index"]),
    (audio.genre_feature_profile, audio.GENRE_FEATURE_PROFILE_SQL, ["genre", "attribute", "rows", "mean", "stddev"]),
    (audio.standardized_features, audio.STANDARDIZED_FEATURES_SQL, ["track_id", "genre", "features"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql, columns):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql, columns)


def test_rank_correlations_match_numpy(spark, odd):
    got = {(r["attr_a"], r["attr_b"]): r["corr"] for r in audio.feature_rank_correlations(spark, odd).collect()}
    con = duck(odd)
    bands = [f"band_{i:02d}" for i in range(1, 61)]
    complete = " AND ".join(f"{b} IS NOT NULL AND NOT isnan({b})" for b in bands)
    sql = "WITH" + audio.AUDIO_FEATURES_SQL + f" SELECT {', '.join(bands)} FROM audio WHERE {complete}"
    x = np.array(con.sql(sql).fetchall(), dtype=float)

    def avg_ranks(col):
        order = col.argsort(kind="mergesort")
        ranks = np.empty(len(col))
        ranks[order] = np.arange(1, len(col) + 1)
        for v in np.unique(col):
            mask = col == v
            ranks[mask] = ranks[mask].mean()
        return ranks

    r = np.corrcoef(np.column_stack([avg_ranks(x[:, i]) for i in range(60)]), rowvar=False)
    for i, j in [(0, 1), (3, 7), (10, 59), (20, 20)]:
        assert abs(got[(bands[i], bands[j])] - r[i, j]) < 1e-9


def test_stratified_split_keeps_class_shares(spark, sf001):
    split = audio.stratified_label_split(spark, sf001)
    assert split.columns == ["track_id", "genre", "is_electronic", "split"]
    total = audio.labelled_features(spark, sf001).count()
    assert split.count() == total
    for row in split.groupBy("is_electronic").count().collect():
        n = row["count"]
        train = split.where(f"is_electronic = {row['is_electronic']} AND split = 'train'").count()
        assert abs(train - 0.7 * n) <= 4 * (0.21 * n) ** 0.5 + 1


def test_pca_shares_and_projection(spark, sf001):
    shares = [r["share"] for r in audio.pca_explained_variance(spark, sf001).orderBy("component").collect()]
    assert len(shares) == 60
    assert all(a >= b - 1e-12 for a, b in zip(shares, shares[1:]))
    assert abs(sum(shares) - 1.0) < 1e-9
    feats = np.array([r["features"] for r in audio.standardized_features(spark, sf001).collect()])
    cov = np.cov(feats, rowvar=False)
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert np.allclose(shares, eig / eig.sum(), atol=1e-9)
    proj = np.array([r["components"] for r in audio.pca_projection(spark, sf001).collect()])
    assert proj.shape == (feats.shape[0], 30)
    assert np.allclose((proj ** 2).sum(axis=0), (feats.shape[0] - 1) * eig[:30], rtol=1e-6)


def test_components_for_variance_reach_their_thresholds(spark, sf001):
    shares = [r["share"] for r in audio.pca_explained_variance(spark, sf001).orderBy("component").collect()]
    for r in audio.pca_components_for_variance(spark, sf001).collect():
        k = r["components"]
        assert sum(shares[:k]) >= r["threshold"] - 1e-9
        assert k == 1 or sum(shares[:k - 1]) < r["threshold"]
