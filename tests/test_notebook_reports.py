"""The one-table notebook reports agree with the separate reports they gather."""

from __future__ import annotations

from tillroll.plans import cleaning, explore, notebook, quality


def _section(df, name):
    return df.where(df.section == name)


def test_explore_sample_sections(spark, folders):
    folder = folders["sf0.001"]
    report = notebook.explore_sample(spark, folder).cache()
    hist = {r["position"]: r["count"] for r in _section(report, "price_histogram").collect()}
    assert hist == {r["bin"]: r["count"] for r in explore.price_histogram(spark, folder).collect()}
    brands = [(r["position"], r["label"], r["count"]) for r in _section(report, "top_brands_sampled").orderBy("position").collect()]
    assert brands == [(r["rank"], r["brand"], r["count"]) for r in explore.top_brands_sampled(spark, folder).orderBy("rank").collect()]
    monthly = {r["label"]: r["value"] for r in _section(report, "monthly_revenue").collect()}
    expected = {r["year_month"]: r["total_amount"] for r in explore.monthly_revenue(spark, folder).collect()}
    assert monthly.keys() == expected.keys()
    assert all(abs(monthly[k] - expected[k]) < 1e-6 for k in expected)
    shares = {r["label"]: r["value"] for r in _section(report, "category_share").collect()}
    assert shares == {r["value"]: r["pct"] for r in explore.category_share(spark, folder).collect()}


def test_profile_report_sections(spark, folders):
    folder = folders["sf0.001"]
    report = notebook.notebook_profile_report(spark, folder).cache()
    funnel = {r["label"]: r["count"] for r in _section(report, "stage_funnel").collect()}
    assert funnel == {r["stage"]: r["rows"] for r in cleaning.stage_funnel(spark, folder).collect()}
    audit = [(r["position"], r["label"], r["count"]) for r in _section(report, "null_audit").orderBy("position").collect()]
    assert audit == [(r["position"], r["column"], r["null_count"]) for r in quality.sort_report(spark, folder).orderBy("position").collect()]
    saved = _section(report, "saved_rows").first()["count"]
    assert saved == funnel["clean"]
    assert _section(report, "scaler_std").where("label = 'quantity'").first()["value"] == 0.0
