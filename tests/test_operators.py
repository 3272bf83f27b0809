"""Tests for operators, using small tables with hand-computed expected results."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from modelyard.functions.temporal import FIVE_MINUTES
from modelyard.operators import (
    alarms,
    bias,
    cleaning,
    encoding,
    evaluation,
    imputation,
    quality,
    reshape,
)
from modelyard.operators.profiling import compute_histograms, find_outliers
from tests.comparing import assert_same_rows

BASE_TIME = datetime(2024, 3, 7, 12)


def get_period_start(index: int) -> datetime:
    return BASE_TIME + index * FIVE_MINUTES


@pytest.fixture
def scores(table):
    mixed = [
        ("mixed", y, p)
        for y, p in zip([1, 1, 0, 1, 0, 0], [0.9, 0.8, 0.8, 0.6, 0.4, 0.2])
    ]
    return table(
        "model string, y int, p double",
        *mixed,
        ("one class", 1, 0.0),
        ("wrong", 0, 0.9),
        ("wrong", 1, 0.1),
    )


def test_classification_metrics(scores):
    metrics = {
        row.model: row
        for row in evaluation.compute_classification_metrics(
            scores, ["model"], "y", "p"
        ).collect()
    }
    mixed = metrics["mixed"]
    one_class = metrics["one class"]
    assert (mixed.tp, mixed.fp, mixed.fn, mixed.tn, mixed.fit_tier) == (
        3,
        1,
        0,
        2,
        "acceptable",
    )
    assert (mixed.f1, mixed.auc, mixed.log_loss) == pytest.approx(
        (6 / 7, 5 / 6, 0.530456), abs=1e-6
    )
    assert (one_class.auc, one_class.precision_rate, one_class.log_loss) == (
        None,
        0.0,
        100.0,
    )
    assert metrics["wrong"].auc == 0.0


def test_best_roc_point_is_origin_when_no_threshold_beats_chance(scores):
    best_df = (
        evaluation.compute_roc_curve(scores, ["model"], "y", "p")
        .filter("is_best")
        .select("model", "point_no", "threshold")
    )
    assert_same_rows(best_df, [("mixed", 3, 0.6), ("wrong", 0, None)])


def test_regression_metrics(table):
    rows = [("fit", y, p) for y, p in zip([1, 2, 3, 4, None], [1.5, 2, 2, 5, 1])] + [
        ("zeros", 0, 0)
    ]
    result_df = evaluation.regression_metrics(
        table("model string, y double, p double", *rows), ["model"], "y", "p"
    )
    assert_same_rows(
        result_df,
        [
            ("fit", 4, 0.75, 0.625, 0.55, 13 / 48, 13 / 48),
            ("zeros", 1, 0.0, 0.0, None, 0.0, None),
        ],
    )


def compute_bias_metrics(table, *strata):
    counts_df = table(
        ", ".join(f"{name} bigint" for name in bias.FACET_COUNT_COLUMNS), *strata
    )
    return {
        metric: (value, is_biased)
        for metric, value, is_biased in bias.compute_label_bias(counts_df).collect()
    }


def test_label_bias(table):
    metrics = {
        metric: value
        for metric, (value, _) in compute_bias_metrics(table, (25, 9, 25, 12)).items()
    }
    distances = {
        "dpl": -0.12,
        "kl": 0.029324,
        "kl_symmetric": 0.029719,
        "js": 0.007409,
        "lp": 0.169706,
        "ks": 0.12,
    }
    expected = {
        "ci": 0,
        "ci_ratio": 0.75,
        "tvd": 0.12,
        "cddl": 13 / 29 - 12 / 21,
        **distances,
    }
    assert metrics == pytest.approx(expected, abs=1e-6)


def test_label_bias_edge_cases(table):
    assert compute_bias_metrics(table, (10, 8, 10, 7))["dpl"] == (0.1, False)
    no_positives = compute_bias_metrics(table, (10, 5, 10, 0))
    assert no_positives["kl"] == no_positives["ci_ratio"] == (None, None)
    single_facet = compute_bias_metrics(table, (10, 10, 0, 0))
    assert {
        metric for metric, (value, _) in single_facet.items() if value is not None
    } == {"ci", "cddl"}


def test_quality_findings_and_score(table):
    # Deliberately invalid parcel records. The quartiles of the seven numeric weights are 2.25 and 3.75.
    items = [3, 1, 2, 2, 4, None, 1, 3]
    weights = ["2.5", "heavy", "4", "3", "250", "3.5", "2", "1.5"]
    services = ["air", None, "road", "road", "pigeon", None, "air", "road"]
    rows = [
        (i, "march", f"P{i % 7}", *values)
        for i, values in enumerate(zip(items, weights, services))
    ]
    parcels_df = table(
        "row int, delivery string, id string, items int, weight string, service string",
        *rows,
    )
    ranges = {"items": (1, 4), "weight": (0, 30)}
    rules = quality.QualityRules(
        "id",
        ranges,
        {"service": ("air", "road")},
        lengths={"id": (2, 2), "service": (3, 4)},
    )
    findings_df = quality.check_rules(parcels_df, rules, "delivery", "row").filter(
        "measure > 0"
    )
    issues = [
        ("missing", "service", 25.0),
        ("category", "service", 1.0),
        ("length", "service", 1.0),
    ]
    issues += [(rule, "weight", 1.0) for rule in ("type", "range", "outlier")]
    non_issues = [("missing", "items", 12.5), ("duplicate", "id", 1.0)]
    assert_same_rows(
        findings_df.select(
            "rule", "column_name", "measure", "is_issue", "score", "tier"
        ),
        [(*finding, finding in issues, 40, "poor") for finding in issues + non_issues],
    )


def test_schema_differences(table):
    diff = quality.diff_schema(
        table("a int, b string, x int"), table("a int, b double, c int").schema
    )
    assert diff == {
        "missing": ["c"],
        "extra": ["x"],
        "mistyped": {"b": {"expected": "double", "actual": "string"}},
    }


def test_constant_column_has_one_populated_bin_and_no_outliers(table):
    constant_df = table("id int, x double", *[(i, 0.1) for i in range(30)])
    assert_same_rows(
        compute_histograms(constant_df, ["x"], 3).select("bin_no", "n"),
        [(0, 30), (1, 0), (2, 0)],
    )
    assert find_outliers(constant_df, "id", ["x"]).isEmpty()


def test_encoding_drops_first_category_and_is_case_sensitive(spark, table, output):
    schema = "id int, x string, yes string, none string"
    df = table(
        schema,
        (1, "b", "Yes", None),
        (2, "B", "No", None),
        (3, "A", "No", None),
        [4, *[None] * 3],
    )
    encoder = encoding.FeatureEncoder(spark, output)
    encoder.learn(df.drop("id"))
    features_df = encoder.features().orderBy(*encoding.FEATURE_ORDER)
    assert [row.feature for row in features_df.collect()] == ["x_B", "x_b", "yes"]
    encoded_df = encoder.apply(df, ["id"])
    assert_same_rows(
        encoded_df.filter("scaled_value > 0").select("id", "feature"),
        [(1, "x_b"), (1, "yes"), (2, "x_B")],
    )
    assert_same_rows(
        encoded_df.groupBy("scaled_value").count(), [(3**0.5, 3), (-(3**-0.5), 9)]
    )


def test_imputation_fill_values(table):
    df = table("x int, t string", (1, "b"), (2, "a"), (4, "b"), (9, "a"), (None, None))
    assert imputation.compute_means(df, ["x"]) | imputation.compute_modes(
        df, ["t"]
    ) == {"x": 4.0, "t": "a"}
    assert imputation.compute_medians(df, ["x"]) == {"x": 3.0}


@pytest.mark.parametrize(
    ("remedy", "kept"),
    [("clip", [0, 5, None]), ("flag", [-3, 5, None]), ("remove", [5, None])],
)
def test_out_of_range_strategies(table, remedy, kept):
    result_df = cleaning.handle_out_of_range(
        table("x int", [-3], [5], [None]), {"x": (0, 9)}, remedy
    )
    assert [row.x for row in result_df.collect()] == kept


def test_pii_masking_matches_whole_sequences_in_pattern_order(table):
    # All addresses, keys and numbers are synthetic test data.
    cases = {
        "a.b+c@mail.example.org, x@y": "[EMAIL], x@y",
        "a@b.test+c@d.test": "[EMAIL][EMAIL]",
        f"{'ab12' * 8} {'1' * 32} {'f' * 31}": f"[KEY] [KEY] {'f' * 31}",
        f"{'4' * 12} x{'4' * 13}x {'4' * 19} {'4' * 20}": f"{'4' * 12} x[CARD]x [CARD] {'4' * 20}",
        "+1 (555) 555-0100\n(555) 555-01001": "[PHONE]\n[PHONE]1",
        f"{'z' * 200_000} @ a@{'b.' * 20_000}c": f"{'z' * 200_000} @ [EMAIL]",
        None: None,
    }
    masked = cleaning.mask_personal_data(
        table("text string", *[[text] for text in cases]), "text"
    ).collect()
    assert [row.text for row in masked] == list(cases.values())
    assert tuple(masked[-1]) == (None, 0, 0, 0, 0)


def test_column_name_normalisation_and_casting(table):
    renamed_df = reshape.normalise_names(
        table("`Sale Price` string, `a.B` string", ("12", "x"))
    )
    cast_df = reshape.cast_columns(
        renamed_df, {"sale_price": "int", "a_b": "double", "absent": "int"}
    )
    assert cast_df.first().asDict() == {"sale_price": 12, "a_b": None}
    with pytest.raises(ValueError, match="collide"):
        reshape.normalise_names(table("`a b` int, a_b int"))


def test_period_without_data_clears_alarm(table):
    readings = {0: 900, 1: 1100, 2: 1200, 4: 1300, 5: 1400, 6: 1500, 7: 1000, 8: 1100}
    periods_df = table(
        "id int, period_start timestamp_ntz, p99 int",
        *[(1, get_period_start(n), p) for n, p in readings.items()],
    )
    changes_df = alarms.find_state_changes(
        periods_df, ["id"], FIVE_MINUTES, "p99", 1000, 2
    ).drop("id")
    expected = [
        (3, "ALARM", 1200),
        (4, "OK", None),
        (6, "ALARM", 1400),
        (8, "OK", 1000),
    ]
    assert_same_rows(
        changes_df, [(get_period_start(period), *rest) for period, *rest in expected]
    )


def test_inactive_runs_include_leading_and_trailing_gaps(table):
    activity = [("a", 0), ("a", 3), ("a", 7), ("b", 3)]
    active_df = table(
        "id string, period_start timestamp_ntz",
        *[(key, get_period_start(period)) for key, period in activity],
    )
    gaps_df = alarms.find_inactive_runs(active_df, ["id"], FIVE_MINUTES, 3).select(
        "id", "silent_from", "periods", "ongoing"
    )
    assert_same_rows(
        gaps_df,
        [
            ("a", get_period_start(4), 3, False),
            ("b", get_period_start(0), 3, False),
            ("b", get_period_start(4), 4, True),
        ],
    )


def test_suppressed_event_does_not_reset_cooldown(spark, table):
    def make_events(*offsets):
        return [
            (key, BASE_TIME + timedelta(seconds=offset))
            for key in "ab"
            for offset in offsets
        ]

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        events_df = table(
            "id string, at timestamp_ntz", *make_events(250, 0, 60, 130, 200)
        )
        assert_same_rows(
            alarms.apply_cooldown(events_df, ["id"], "at", F.lit(120)),
            make_events(0, 130, 250),
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
