import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random
from statistics import fmean
from unittest import mock

import pytest

from tallyhawk.alerts import queries
from tallyhawk.alerts.decisions import (
    CLEARED,
    IN_REVIEW,
    PENDING,
    REFERRED,
    decision_log,
    record_decisions,
)
from tallyhawk.alerts.publication import (
    alert_log,
    compare_with_published,
    publication_log,
    publish_alerts,
)
from tallyhawk.errors import EmptyInputError
from tallyhawk.sources.frames import create_small_df
from tallyhawk.sources.tables import Log
from tests.helpers import assert_same_rows, get_data_file_mtimes, read_table, values
from tests.rows import LOADED_AT, NOW, make_alert, make_decision, make_valid_tables

YESTERDAY = LOADED_AT - timedelta(days=1)


@pytest.fixture
def publish(spark, store):
    window_rows = [(LOADED_AT, date(2023, 2, 1), date(2023, 8, 1))]

    def run_publish(deviations, **options):
        alerts_df = create_small_df(
            spark, deviations.items(), "spender_id bigint, deviation_sum int"
        ).selectExpr(
            "*",
            *(
                f"NULL AS {name}"
                for name in ("spender_name", "current_party", "state_code")
            ),
            *(
                f"1 AS {name}"
                for name in ("deviation_rank", "months_above", "months_spent")
            ),
            "0.12345D AS relative_deviation",
        )
        window_df = create_small_df(
            spark,
            window_rows,
            "data_as_of timestamp_ntz, window_start date, window_end date",
        )
        return publish_alerts(store, alerts_df, window_df, "test", NOW, **options)[-2:]

    return run_publish


def test_published_alerts_are_immutable_and_every_run_is_logged(store, publish):
    assert publish({1: 10}) == (1, 1)
    assert publish({1: 99, 3: 30}) == (2, 1)
    assert publish({1: 99, 3: 30}) == (2, 0)
    stored = values(
        alert_log(store).read(), "spender_id", "deviation_sum", "relative_deviation"
    )
    assert stored == [(1, 10, Decimal("0.1235")), (3, 30, Decimal("0.1235"))]
    runs = values(publication_log(store).read(), "origin", "rows_received", "rows_new")
    assert runs == [("test", 1, 1), ("test", 2, 0), ("test", 2, 1)]


def test_dry_run_and_empty_input_write_nothing(store, publish):
    assert publish({1: 10}, dry_run=True) == (1, 1)
    with pytest.raises(EmptyInputError):
        publish({})
    assert not get_data_file_mtimes(store.root)


@pytest.mark.parametrize("appends", [0, 1])
def test_run_log_reconciles_with_alerts_after_write_failure(store, publish, appends):
    original_append, append_results = Log.append, []

    def append_or_fail(log, df):
        if len(append_results) == appends:
            raise OSError("stopped")
        append_results.append(original_append(log, df))
        return append_results[-1]

    with mock.patch.object(Log, "append", append_or_fail), pytest.raises(OSError):
        publish({1: 10, 2: 20})
    publish({1: 10, 2: 20, 3: 30})
    runs = values(publication_log(store).read(), "rows_received", "rows_new")
    assert (
        runs == ([(2, 2), (3, 1)] if appends else [(3, 3)])
        and alert_log(store).read().count() == 3
    )


def test_run_log_includes_runs_with_no_new_rows(spark, inputs):
    catalog = inputs(
        **make_valid_tables(), alert_snapshots=[make_alert(6), make_alert(5, YESTERDAY)]
    )
    assert values(queries.publication_run_log(spark, catalog.folder)) == [
        (1, NOW + timedelta(hours=1), "manual", LOADED_AT, 6, 0),
        (2, NOW, "schedule", LOADED_AT, 6, 5),
    ]


def test_audit_desk_claims_first_pending_case(spark, store, inputs):
    decisions = [
        make_decision(7, 6, CLEARED, data_as_of=YESTERDAY),
        make_decision(8, 5, CLEARED),
    ]
    catalog = inputs(
        **make_valid_tables(),
        alert_snapshots=[make_alert(6, YESTERDAY)],
        audit_decisions=decisions,
    )
    queue_df = queries.audit_desk_cycle(spark, catalog.folder, store.root)
    assert values(
        queue_df,
        "queue_position",
        "spender_id",
        "verdict",
        "note",
        "recorded_by",
        "recorded_at",
    ) == [
        (1, 6, CLEARED, None, "someone", LOADED_AT),
        (
            2,
            5,
            IN_REVIEW,
            "receipts requested",
            "audit_desk",
            NOW + timedelta(minutes=30),
        ),
        *(
            (position, 7 - position, PENDING, None, None, None)
            for position in range(3, 7)
        ),
    ]
    assert len(set(values(decision_log(store).read(), "decision_id"))) == 2


def test_rankings_are_compared_by_position_and_membership(spark, inputs):
    published = [
        make_alert(1, rank=1),
        make_alert(3, rank=2),
        make_alert(2, rank=3),
        make_alert(5, rank=4),
        make_alert(4, YESTERDAY),
    ]
    current_df = create_small_df(
        spark, [(1, 1), (2, 2), (4, 2)], "spender_id bigint, deviation_rank bigint"
    )
    assert values(
        compare_with_published(
            current_df, inputs(alert_snapshots=published).read("alert_snapshots")
        )
    ) == [
        (1, 1, 1, True, False, False),
        (2, 2, 3, False, False, True),
        (3, 4, 2, False, True, False),
        (4, None, 5, False, False, True),
    ]


def test_only_valid_decisions_are_logged_once_with_system_audit_fields(store, inputs):
    submitted = [
        make_decision(1),
        make_decision(2, verdict="Em_analise"),
        make_decision(3, spender_id=9),
    ]
    catalog = inputs(audit_decisions=submitted, alert_snapshots=[make_alert(1)])
    for user in ("desk", "second try"):
        outcomes_df = record_decisions(
            store,
            catalog.read("audit_decisions"),
            catalog.read("alert_snapshots"),
            user,
            NOW,
        )
        assert values(
            outcomes_df, "decision_id", "outcome", "recorded_by", "recorded_at"
        ) == [
            (1, "recorded", "desk", NOW),
            (2, "bad_verdict", None, None),
            (3, "unknown_alert", None, None),
        ]
    assert values(decision_log(store).read(), "decision_id") == [1]


def test_decision_carries_over_to_later_snapshots(spark, inputs):
    decisions = [
        make_decision(1, 1, IN_REVIEW, data_as_of=YESTERDAY),
        make_decision(2, 1, CLEARED, data_as_of=YESTERDAY),
    ]
    catalog = inputs(
        alert_snapshots=[
            make_alert(1, YESTERDAY),
            make_alert(1, rank=2),
            make_alert(2),
        ],
        audit_decisions=decisions,
    )
    queue_df = queries.audit_queue(spark, catalog.folder)
    assert values(queue_df, "queue_position", "spender_id", "verdict") == [
        (1, 2, PENDING),
        (2, 1, CLEARED),
    ]


def compute_auc(scores_and_labels: list[tuple]) -> float:
    referred, cleared = (
        [score for score, label in scores_and_labels if label == target]
        for target in (1, 0)
    )
    return fmean(
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score in referred
        for neg_score in cleared
    )


def make_labelled_alerts(flip_holdout: bool = False) -> dict:
    """Generate alerts and decisions where referral probability increases with deviation, including two outliers."""
    rng, alerts, decisions = Random(6), [], []
    for i in range(800):
        is_holdout = i % 2 == 1
        deviation = round(rng.lognormvariate(-0.5, 0.6), 4)
        data_as_of = (
            datetime(2026, 8, 15) if is_holdout else datetime(2026, 8, 14, 23, 59)
        )
        is_referred = (rng.random() < 1 / (1 + math.exp(2 - 2.5 * deviation))) != (
            flip_holdout and is_holdout
        )
        alerts.append(
            make_alert(
                i,
                data_as_of,
                relative_deviation=Decimal(str(deviation)),
                months_above=rng.randrange(11),
            )
        )
        decisions.append(
            make_decision(
                i, i, REFERRED if is_referred else CLEARED, data_as_of=data_as_of
            )
        )
    alerts[0]["relative_deviation"] = Decimal("999999")
    alerts.append(make_alert(900, months_spent=0, relative_deviation=Decimal(-5)))
    return {"alert_snapshots": alerts, "audit_decisions": decisions}


def test_triage_is_accurate_on_holdout_alerts(spark, samples, inputs):
    for folder in (str(samples / "sf0.1"), inputs(**make_labelled_alerts()).folder):
        alerts = read_table(folder, "alert_snapshots")
        deviations = {
            (row["data_as_of"], row["spender_id"]): row["relative_deviation"]
            for row in alerts
        }
        scored = queries.alert_triage_model(spark, folder).collect()
        assert len(scored) == len(deviations) and all(
            0 <= row.referral_score <= 1 for row in scored
        )
        labelled = [row for row in scored if row.label is not None]
        holdout = [row for row in labelled if row.is_holdout]
        base_rate = fmean(row.label for row in labelled if not row.is_holdout)
        baseline_auc = compute_auc(
            [(deviations[row[:2]], row.label) for row in holdout]
        )
        assert (
            compute_auc([(row.referral_score, row.label) for row in holdout])
            >= baseline_auc - 0.02
        )
        brier_score = fmean((row.referral_score - row.label) ** 2 for row in holdout)
        assert brier_score < fmean((base_rate - row.label) ** 2 for row in holdout)


def test_holdout_labels_do_not_affect_scores(spark, inputs):
    folders = (inputs(**make_labelled_alerts(flip)).folder for flip in (False, True))
    assert_same_rows(
        *(
            queries.alert_triage_model(spark, folder).drop("label").collect()
            for folder in folders
        )
    )


def test_triage_returns_constant_score_without_both_classes(spark, inputs):
    scored_df = queries.alert_triage_model(
        spark, inputs(alert_snapshots=[make_alert(1)]).folder
    )
    assert values(scored_df, "referral_score") == [0.5]
