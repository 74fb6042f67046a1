"""Feature-table analyses: reference SQL where exact, laws elsewhere."""

from __future__ import annotations

import math

import pytest

from marketlens.models.encoders import FeatureEncoder, FeatureEncoderModel
from marketlens.operators import profiling as pf
from marketlens.operators import sampling as sm
from marketlens.operators.geo import plain_name
from marketlens.plans import analysis as A
from marketlens.plans import reference_sql as Q

from .comparison import assert_same, duck

CASES = [
    ("standard_scale", Q.STANDARD_SCALE_SQL),
    ("ordinal_encode", Q.ORDINAL_ENCODE_SQL),
    ("balanced_class_weights", Q.BALANCED_CLASS_WEIGHTS_SQL),
    ("target_summary", Q.TARGET_SUMMARY_SQL),
    ("target_histogram", Q.TARGET_HISTOGRAM_SQL),
    ("table_preview", Q.TABLE_PREVIEW_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, sql):
    assert_same(getattr(A, name)(spark, sf_mid), sql, sf_mid, rel=1e-9, abs_tol=1e-9)


def test_scale_and_encoders_on_small_vectors(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b")], "x double, c string")
    m = FeatureEncoder(numericCols=["x"], oneHotCols=["c"]).fit(df)
    got = [r[0] for r in df.select(m.scaled_columns()[0]).collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    apply = spark.createDataFrame([("a",), ("b",), ("z",)], "c string")
    assert [r[0] for r in apply.select(m.one_hot("c")).collect()] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]
    o = FeatureEncoder(ordinalCols=["c"]).fit(df)
    assert [r.c_code for r in o.with_ordinal_codes(apply).collect()] == [0, 1, -1]


def test_ordinal_codes_follow_sorted_order_and_survive_storage(spark, tmp_path):
    values = [f"v{i:04d}" for i in range(600)] + ["", "a", "aa", "a\0", "é", "\U0001f600", "z" * 300]
    df = spark.createDataFrame([(v, v[:1]) for v in values] + [(None, None)], "c string, first string")
    model = FeatureEncoder(ordinalCols=["c"], oneHotCols=["first"]).fit(df)
    model.save(str(tmp_path / "encoder"))
    loaded = FeatureEncoderModel.load(str(tmp_path / "encoder"))
    expected = {v: i for i, v in enumerate(sorted(values, key=str.encode))} | {None: -1}
    for m in (model, loaded):
        assert {r.c: r.c_code for r in m.with_ordinal_codes(df).collect()} == expected
    assert loaded.transform(df).where("c = 'aa'").first().features == model.transform(df).where("c = 'aa'").first().features
    assert loaded.feature_names() == [f"first={v}" for v in ("", "a", "v", "z", "é", "\U0001f600")] + ["c"]


def test_stratified_quotas():
    assert sm.stratified_quotas({0: 80, 1: 20}, 0.2) == {0: 16, 1: 4}
    q = sm.stratified_quotas({0: 7, 1: 3, 2: 1}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 11)


def test_random_split_is_exact_and_partition_free(spark):
    rows = [(f"id{i}",) for i in range(1003)]
    a = sm.random_split(spark.createDataFrame(rows, "customer_unique_id string").repartition(7))
    b = sm.random_split(spark.createDataFrame(rows[::-1], "customer_unique_id string").coalesce(1))
    ta = {r[0] for r in a.filter("split = 'test'").collect()}
    tb = {r[0] for r in b.filter("split = 'test'").collect()}
    assert len(ta) == math.ceil(0.2 * 1003) and ta == tb
    c = sm.random_split(spark.createDataFrame(rows, "customer_unique_id string"), seed=7)
    assert {r[0] for r in c.filter("split = 'test'").collect()} != ta


def test_stratified_split_and_folds(spark, sf_mid):
    s = A.stratified_split(spark, sf_mid).toPandas()
    n = len(s)
    t = math.ceil(0.2 * n)
    counts = s.groupby("repeat_buyer").size().to_dict()
    assert (s.split == "test").sum() == t
    assert s[s.split == "test"].groupby("repeat_buyer").size().to_dict() == sm.stratified_quotas(counts, 0.2)
    folds = A.cv_folds(spark, sf_mid, k=5).toPandas().merge(s, on="customer_unique_id")
    assert len(folds) == n - t
    sizes = folds.groupby("fold").size()
    assert sizes.max() - sizes.min() <= 1
    per = folds.groupby(["repeat_buyer", "fold"]).size().unstack()
    assert ((per.max(axis=1) - per.min(axis=1)) <= 1).all()


def test_approx_quantiles_within_bound(spark, sf_mid):
    got = A.approx_target_quantiles(spark, sf_mid).collect()
    f = A._features(spark, sf_mid).toPandas()
    assert len(got) == 9
    for r in got:
        v = f[r.target].dropna().astype(float)
        n = len(v)
        assert (v < r.value).sum() <= math.floor((r.p + 0.01) * n)
        assert (v > r.value).sum() <= math.floor((1 - r.p + 0.01) * n)


def test_approx_median_hour_within_bound(spark, sf_mid):
    fact = duck("WITH x AS (" + Q.ORDER_FACT_SQL + ") SELECT customer_unique_id, hour FROM x", sf_mid)
    got = A.approx_median_purchase_hour(spark, sf_mid).toPandas().set_index("customer_unique_id")
    assert len(got) == fact.customer_unique_id.nunique()
    for person, g in fact.groupby("customer_unique_id"):
        h, n = got.loc[person, "hour_median"], len(g)
        assert h in set(g.hour)
        assert (g.hour < h).sum() <= math.floor(0.51 * n) and (g.hour > h).sum() <= math.floor(0.51 * n)


def test_one_hot_and_feature_matrix(spark, sf_mid):
    oh = A.one_hot_encode(spark, sf_mid).collect()
    assert all(sum(r.weekday_mode_onehot) == 1.0 for r in oh)
    fm = A.feature_matrix(spark, sf_mid)
    sizes = {r.model: r.n for r in fm.selectExpr("model", "size(features) AS n").distinct().collect()}
    assert sizes["freight_value"] == 9 and sizes["delivery_time"] == 10
    assert sizes["repeat_buyer"] == 10 + len(oh[0].weekday_mode_onehot) + len(oh[0].payment_type_mode_onehot)


def test_model_feature_view_columns(spark, sf_mid):
    v = A.model_feature_view(spark, sf_mid)
    assert v.columns[0] == "customer_unique_id" and v.columns[-1] == "repeat_buyer" and len(v.columns) == 14


def test_histogram_all_equal(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = pf.histogram(df, "x", 4).orderBy("bin").collect()
    assert rows[0]["count"] == 2 and all(r.lower == 3.0 and r.upper == 3.0 for r in rows)


def test_feature_target_relations(spark, sf_mid):
    assert assert_same(A.feature_target_relations(spark, sf_mid), Q.FEATURE_TARGET_RELATIONS_SQL, sf_mid) == 28
    one = spark.createDataFrame([(1.0, 2.0, 0), (1.0, 3.0, 0)], "a double, b double, repeat_buyer int")
    rows = {r.feature: tuple(r)[1:] for r in pf.target_relations(one, ["a", "b"], {"x": "b"}, "repeat_buyer").collect()}
    assert rows == {"a": (None, None, 1.0), "b": (1.0, None, 2.5)}


def test_city_spellings_of_one_city():
    assert {plain_name(n) for n in (" Sao Rita", "são rita", "SÃO RITA\t", "são rita")} == {"sao rita"}
    assert plain_name("sao  rita") != plain_name("sao rita")
