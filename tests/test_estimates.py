"""Tests that validate sketches against exact counts, and models against held-out data and brute-force results."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from fundtrail.models import anomalies, comovement, exits, peer_groups, sectors, yields
from fundtrail.models.evaluation import area_under_roc
from fundtrail.operators import sketches
from fundtrail.plans import analytics, sql
from fundtrail.sources.tables import read_holdings
from tests.awkward_tables import write_tables
from tests.building import SEP_1, day, make_df, holdings, make_holdings_rows
from tests.comparing import assert_rows_equal, connect_duckdb

IS_BOND = "ticker <> '-' AND name IS NOT NULL"


def fetch(data_dir, query):
    return connect_duckdb(data_dir).sql(query).fetchall()


def test_approx_distinct_bonds_is_close_to_exact_counts(spark, large_sample_dir):
    exact_counts = fetch(
        large_sample_dir,
        f"""SELECT location, date_trunc('month', date_of_pull)::DATE AS month, count(DISTINCT (ticker, name))
            FROM holdings WHERE {IS_BOND} AND location IS NOT NULL GROUP BY location, ROLLUP (month)""",
    )
    estimates = {
        row[:2]: row[2]
        for row in analytics.approx_distinct_bonds(spark, large_sample_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.05, abs=2
    )


def test_bond_sketches_have_bounded_size_and_deduplicate_overlapping_loads(spark):
    def build_sketches(start, end):
        bonds_df = spark.range(start, end).selectExpr(
            "string(id) AS ticker", "'B' AS name", "'North' AS location"
        )
        return sketches.build_bond_sketches(
            bonds_df.withColumn("date_of_pull", lit(SEP_1))
        )

    sketches_df = build_sketches(0, 200_000).union(build_sketches(100_000, 300_000))
    assert all(len(row.bonds) < 17_000 for row in sketches_df.collect())
    assert [
        row[2] for row in sketches.estimate_distinct_bonds(sketches_df).collect()
    ] == pytest.approx([300_000] * 2, rel=0.03)


def test_yield_quantiles_are_observed_values_within_one_percent_rank_error(spark):
    rng = Random(1)
    sizes = {"A": 9000, None: 37, "-": 1}
    groups = {
        sector: sorted(rng.gauss(5, 2) for _ in range(size))
        for sector, size in sizes.items()
    }
    rows = [
        (sector, ytm)
        for sector, values in groups.items()
        for ytm in [*values, None, math.inf]
    ]
    result = sketches.estimate_yield_quantiles(
        holdings(spark, "sector ytm_pct", rng.sample(rows, len(rows)))
    ).collect()
    assert {row.sector: row.num_yields for row in result} == sizes
    for row in result:
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            rank = groups[row.sector].index(estimate) + 1
            assert (
                math.floor((quantile - 0.01) * row.num_yields)
                <= rank
                <= math.ceil((quantile + 0.01) * row.num_yields)
            )


def test_finds_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    total = 400_000
    counts = {"CASH": 130_000, "": 400, "just enough": 400, "too rare": 199}
    name_expr, offset = col("id").cast("string"), 0
    for name, count in counts.items():
        name_expr = when(
            (col("id") * 7919 % total).between(offset, offset + count - 1), name
        ).otherwise(name_expr)
        offset += count
    names_df = spark.range(total).select(name_expr.alias("name"))
    estimates = dict(
        sketches.find_frequent_names(
            names_df.union(spark.range(total).select(lit(None)))
        ).collect()
    )
    del counts["too rare"]
    assert estimates == pytest.approx(counts, abs=0.00025 * total)
    assert (
        sketches.find_frequent_names(
            spark.range(total).selectExpr("string(id) AS name")
        ).collect()
        == []
    )


@pytest.mark.parametrize("more_countries_than_dates", [False, True])
def test_factors_match_correlation_matrix_eigenvectors(
    spark, sample_dir, tmp_path, more_countries_than_dates
):
    if more_countries_than_dates:
        rng = Random(1)
        rows = [
            (day(n), f"T{c}", "Bond", f"C{c}", rng.randrange(64) / 8)
            for c in range(60)
            for n in range(25)
        ]
        history = make_holdings_rows("date_of_pull ticker name location ytm_pct", rows)
        sample_dir = write_tables(tmp_path, {"holdings": history})
    yield_changes = (
        connect_duckdb(sample_dir).sql(sql.get_statement("country_moves")).df()
    )
    series = yield_changes.pivot(index="date_of_pull", columns="country", values="move")
    series = series.dropna(axis="columns", thresh=20).dropna(how="all").fillna(0)
    series = series.loc[:, series.nunique() > 1]
    eigenvalues, eigenvectors = np.linalg.eigh(series.corr())
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(len(eigenvalues))]
    )
    expected = [
        (
            factor,
            country,
            eigenvectors[n, -factor],
            eigenvalues[-factor] / len(eigenvalues),
        )
        for factor in (1, 2, 3)
        for n, country in enumerate(series.columns)
    ]
    assert_rows_equal(
        comovement.country_yield_factors(read_holdings(spark, sample_dir)), expected
    )


@pytest.mark.parametrize("countries", [5, 501])
def test_perfectly_correlated_countries_produce_three_orthonormal_factors(
    spark, countries
):
    rows = [
        (day(n), f"T{c}", "Bond", f"C{c}", float(n % 3))
        for c in range(countries)
        for n in range(25)
    ]
    factors_df = comovement.country_yield_factors(
        holdings(spark, "date_of_pull ticker name location ytm_pct", rows)
    )
    table = factors_df.toPandas().pivot(index="factor", columns="country")
    assert table.loading.to_numpy() @ table.loading.to_numpy().T == pytest.approx(
        np.eye(3), abs=1e-9
    )
    assert table.explained_share.to_numpy().T == pytest.approx(
        np.tile([1, 0, 0], (countries, 1)), abs=1e-9
    )


def test_factors_drop_constant_series_and_break_sign_ties_alphabetically(spark):
    yield_fns = {
        "b": lambda n: n % 3,
        "a ": lambda n: -(n % 3),
        "steady": lambda n: n / 10,
        "-": lambda n: n % 2,
    }
    rows = [
        (day(n), f"T{country}", "Bond", country, float(ytm(n)))
        for country, ytm in yield_fns.items()
        for n in range(25)
    ]
    history = holdings(spark, "date_of_pull ticker name location ytm_pct", rows)
    loading = math.sqrt(0.5)
    expected = [
        (1, "A", loading, 1.0),
        (1, "B", -loading, 1.0),
        (2, "A", loading, 0.0),
        (2, "B", loading, 0.0),
    ]
    assert_rows_equal(comovement.country_yield_factors(history), expected)
    correlations = [
        ("A", "B", 24, -1.0),
        ("A", "STEADY", 24, None),
        ("B", "STEADY", 24, None),
    ]
    assert_rows_equal(comovement.country_yield_correlation(history), correlations)


def test_each_fund_is_assigned_to_nearest_centroid(spark, large_sample_dir):
    weights = connect_duckdb(large_sample_dir).sql(
        f"""SELECT etf_code, upper(trim(location)) AS country, sum(weight_pct) AS weight
            FROM ({sql.get_statement("latest_holdings")}) WHERE weight_pct > 0 AND country <> '-' GROUP BY ALL"""
    )
    allocations = (
        weights.df()
        .pivot(index="etf_code", columns="country", values="weight")
        .fillna(0)
    )
    allocations = allocations.div(allocations.sum(axis=1), axis=0)
    result = (
        peer_groups.cluster_funds_by_country(read_holdings(spark, large_sample_dir))
        .orderBy("etf_code")
        .toPandas()
    )
    assert list(result.etf_code) == list(allocations.index) and set(
        result.cluster
    ) == set(range(6))

    centroids = allocations.groupby(result.cluster.to_numpy()).mean().to_numpy()
    distances = np.linalg.norm(allocations.to_numpy()[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(result.cluster)
    assert list(result.distance) == pytest.approx(distances.min(axis=1), abs=1e-7)
    assert (result.distance**2).sum() <= 0.7 * (
        (allocations - allocations.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_separates_high_dimensional_allocations_differing_only_in_rare_countries(
    spark,
):
    rows = [(f"F{n}", f"Common {c}", 1.0) for n in range(7) for c in range(1024)]
    rows += [(f"F{n}", f"Rare {n}", 1.0) for n in range(6)]
    clusters_df = peer_groups.cluster_funds_by_country(
        holdings(spark, "etf_code location weight_pct", rows)
    )
    assert {row.cluster for row in clusters_df.collect()} == set(range(6))


def test_distinct_allocations_get_separate_clusters_when_fewer_than_k(spark):
    rows = [
        ("A", "north", 1.0),
        ("B", "NORTH ", 7.0),
        ("B", "South", math.inf),
        ("C", "South", 2.0),
        ("D", "-", 1.0),
    ]
    clusters_df = peer_groups.cluster_funds_by_country(
        holdings(spark, "etf_code location weight_pct", rows)
    )
    a, b, c = clusters_df.orderBy("etf_code").collect()
    assert a.cluster == b.cluster != c.cluster and {
        a.distance,
        b.distance,
        c.distance,
    } == {0.0}


def test_yield_imputation_beats_baseline_without_holdout_leakage(spark, sample_dir):
    history = read_holdings(spark, sample_dir)
    estimates, evaluation = yields.impute_missing_yields(history)
    query = f"SELECT id, ytm_pct FROM ({sql.get_statement('dated_holdings')}) WHERE maturity_date IS NOT NULL"
    actual = dict(fetch(sample_dir, query))
    rows = estimates.collect()
    assert {row.id for row in rows} == {
        row_id for row_id, ytm in actual.items() if ytm is None or row_id % 5 == 0
    }
    assert all(math.isfinite(row.estimated_ytm) for row in rows)

    mae = np.mean(
        [abs(row.estimated_ytm - actual[row.id]) for row in rows if row.held_out]
    )
    metrics = evaluation.first()
    assert (
        metrics.mean_absolute_error == pytest.approx(mae)
        and mae < 0.2 * metrics.baseline_error
    )
    perturbed_df = history.withColumn(
        "ytm_pct", expr("if(id % 5 = 0, ytm_pct + 50, ytm_pct)")
    )
    assert_rows_equal(yields.impute_missing_yields(perturbed_df).predictions, rows)


def test_yield_imputation_handles_missing_features(spark):
    labelled = [
        (1, "Known", "North", "2030-01-05", 4.0),
        (2, "Odd", "North", "2030-01-05", math.inf),
    ]
    unlabelled = [
        (3, "Known", None, "Jan 05, 2030", None),
        (4, None, None, "2040-01-05", None),
        (6, "X", None, "-", None),
    ]
    result = yields.impute_missing_yields(
        holdings(spark, "id name location maturity ytm_pct", labelled + unlabelled)
    )
    assert_rows_equal(
        result.predictions.select("id", "held_out", "estimated_ytm"),
        [(3, False, 4.0), (4, False, 4.0)],
    )


def test_imputed_yield_is_not_clamped_or_rounded(spark):
    rows = [
        (1, day(0), "Defaulted", "2030-01-05", 900.001),
        (2, day(1), "Defaulted", "2030-01-05", None),
    ]
    result = yields.impute_missing_yields(
        holdings(spark, "id date_of_pull name maturity ytm_pct", rows)
    )
    assert_rows_equal(result.predictions.select("estimated_ytm"), [(900.001,)])


def test_sector_classifier_beats_baseline_without_holdout_leakage(spark, sample_dir):
    sector_counts = defaultdict(Counter)
    first_ids = dict(fetch(sample_dir, "SELECT name, min(id) FROM holdings GROUP BY 1"))
    for name, sector in fetch(
        sample_dir,
        "SELECT name, sector FROM holdings WHERE sector <> '-' ORDER BY sector",
    ):
        sector_counts[name][sector] += 1
    held_out = {
        name: counts.most_common(1)[0][0]
        for name, counts in sector_counts.items()
        if first_ids[name] % 5 == 0
    }

    history = read_holdings(spark, sample_dir)
    predictions, evaluation = sectors.classify_missing_sectors(history)
    rows = predictions.collect()
    metrics = evaluation.first()
    assert {row.name for row in rows} == (
        held_out.keys() | first_ids.keys() - sector_counts.keys()
    ) - {None}
    accuracy = np.mean(
        [row.predicted_sector == held_out[row.name] for row in rows if row.held_out]
    )
    assert (
        metrics.accuracy == pytest.approx(accuracy)
        and accuracy > metrics.baseline_accuracy + 0.5
    )

    perturbed_sector = when(col("name").isin(list(held_out)), "Tampered").otherwise(
        col("sector")
    )
    assert_rows_equal(
        sectors.classify_missing_sectors(
            history.withColumn("sector", perturbed_sector)
        ).predictions,
        rows,
    )


def test_exit_model_exceeds_auc_threshold_without_lookahead_bias(
    spark, large_sample_dir
):
    history = read_holdings(spark, large_sample_dir)
    predictions, evaluation = exits.predict_position_exits(history, SEP_1)
    query = f"SELECT etf_code, ticker, name FROM holdings WHERE {IS_BOND} AND date_of_pull = '{SEP_1}'"
    positions = fetch(large_sample_dir, query)
    probabilities = {row[:3]: row.exit_probability for row in predictions.collect()}
    assert probabilities.keys() == set(positions) and all(
        0 <= p <= 1 for p in probabilities.values()
    )
    assert evaluation.first().area_under_roc > 0.65

    as_of_predictions = exits.predict_position_exits(
        history.where(col("date_of_pull") <= SEP_1), SEP_1
    ).predictions
    assert {
        row[:3]: row.exit_probability for row in as_of_predictions.collect()
    } == pytest.approx(probabilities, abs=1e-6)


def test_exit_model_trains_on_full_history(spark):
    old_rows = [("OLD", day(-400 + 7 * week), f"T{week}", "Bond") for week in range(20)]
    history = holdings(
        spark,
        "etf_code date_of_pull ticker name",
        [*old_rows, ("NEW", SEP_1, "T", "Bond")],
    )
    assert (
        exits.predict_position_exits(history, SEP_1)
        .predictions.first()
        .exit_probability
        > 0.9
    )


def test_exit_probability_defaults_to_half_without_training_data(spark):
    history = holdings(
        spark,
        "ticker name",
        [("T", "Bond"), ("T", "Bond"), ("-", "Cash"), (None, None)],
    )
    assert_rows_equal(
        exits.predict_position_exits(history, SEP_1).predictions,
        [("AAA", "T", "Bond", 0.5)],
    )


def test_area_under_roc_counts_ties_as_half(spark):
    scores_df = make_df(
        spark,
        "score double, hit boolean",
        [(0.1, False), (0.5, False), (0.5, True), (0.9, True)],
    )
    assert_rows_equal(area_under_roc(scores_df, "score", "hit"), [(2, 2, 3.5 / 4)])


def test_anomalous_snapshots_are_flagged_against_per_fund_baseline(spark):
    rng = Random(2)

    def make_snapshot_rows(code, n):
        # Synthetic anomalies: a truncated file, three days of 100x yields, and two days of another fund's bonds.
        size = 12 if (code, n) == ("CALM", 2) else 40
        scale = 100 if code == "CALM" and n in (11, 12, 13) else 1
        issuer = "Other" if code == "CALM" and n in (23, 24) else "Bond"
        base_yield = rng.gauss(5, 0.02 if code == "CALM" else 2)
        return [
            (code, day(n), f"T{bond}", f"{issuer} {bond}", 2.5, scale * base_yield)
            for bond in range(size)
        ]

    rows = [
        row
        for code in ("CALM", "JUMPY")
        for n in range(30)
        for row in make_snapshot_rows(code, n)
    ]
    rows += [
        ("BLANK", day(n), None, None, weight, None)
        for n, weight in enumerate([None, math.inf])
    ]
    history = holdings(
        spark, "etf_code date_of_pull ticker name weight_pct ytm_pct", rows
    )
    scores = anomalies.unusual_snapshot_scores(history).collect()
    assert len(scores) == 59 and all(math.isfinite(row.score) for row in scores)
    assert [row.turnover_pct for row in scores if row.etf_code == "BLANK"] == [math.inf]
    flagged = {
        (row.etf_code, row.date_of_pull): row.main_signal
        for row in scores
        if row.is_unusual
    }
    signals = {2: "total_weight_change", 23: "turnover_pct", 24: "names_change"}
    signals |= dict.fromkeys((11, 12, 13), "ytm_change")
    assert flagged == {("BLANK", day(1)): "turnover_pct"} | {
        ("CALM", day(n)): signal for n, signal in signals.items()
    }
