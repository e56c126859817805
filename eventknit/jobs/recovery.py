"""Reconcile a crashed worker's status table with its sent results while no traffic is arriving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.jobs.outcome_log import report_outcomes
from eventknit.jobs.outputs import Outputs
from eventknit.operators.decode import decode_states, get_valid_messages
from eventknit.operators.encode import encode_results, encode_states, outcome_entries
from eventknit.sinks.tables import (
    append_batch,
    count_versions,
    read_current,
    replace_table,
)
from eventknit.sinks.topics import send_micro_batch
from eventknit.spec import (
    COMPLETE,
    EVENT_TOPICS,
    EXPIRED,
    RESULT_TOPICS,
    TIMEOUT_MINUTES,
    CorrelationSpec,
)

MARK_CLOSED = "mark_closed"
RESEND = "resend"
EXPIRE = "expire"


def recover_states(
    saved_states: DataFrame,
    sent_results: DataFrame,
    outputs: Outputs,
    topics: Sequence[str] = EVENT_TOPICS,
    timeout_minutes: float = TIMEOUT_MINUTES,
) -> DataFrame:
    """Apply recovery actions and return the affected states with their `action` and `acted_at`.

    - `mark_closed`: the record is in `sent_results`, but the state is still open.
    - `resend`: the state is closed, but its record was never sent.
    - `expire`: the state is open, unsent and idle for longer than the timeout in wall-clock time.

    Malformed states are quarantined. The rest are stored in the `status` table, from which later
    runs resume, so they only expire states that have timed out since. Each run persists its planned
    actions before applying them, so a retry replays exactly the same actions.
    """
    spark = saved_states.sparkSession
    spec = CorrelationSpec.for_topics(topics, timeout_minutes)
    status_table = outputs.table("status")
    run_no = count_versions(spark, status_table)
    raw_states = read_current(spark, status_table) if run_no else saved_states
    with storage.scratch_folder(spark, "recovery") as scratch_dir:
        states = storage.materialize(
            decode_states(raw_states, spec, as_json=True), scratch_dir
        )
        if not run_no:
            malformed = states.filter(F.isnotnull("reason")).select(
                *raw_states.columns, "reason"
            )
            replace_table(malformed, outputs.quarantine)
        states = states.filter(F.isnull("reason"))
        plan = _plan_recovery_actions(
            states, sent_results, spec, may_have_lost=not run_no
        )
        actions_path = append_batch(plan, outputs.table("actions"), run_no)
        actions = spark.read.schema(plan.schema).parquet(actions_path)

        outcomes = actions.withColumnRenamed("acted_at", "closed_at")
        action = F.col("action")
        unsent = encode_results(
            outcomes.filter(action != MARK_CLOSED), spec, slots_are_json=True
        )
        send_micro_batch(unsent, outputs.results, run_no)
        warnings = outcome_entries(outcomes.filter(action == EXPIRE), spec)
        append_batch(warnings, outputs.outcome_log, run_no)
        report_outcomes(warnings)

        unchanged_states = states.join(actions, spec.key, "left_anti").select(
            spec.key, "state_json"
        )
        closed_states = encode_states(actions, spec, slots_are_json=True)
        replace_table(unchanged_states.union(closed_states), status_table)
    return actions


def _plan_recovery_actions(
    states: DataFrame, results: DataFrame, spec: CorrelationSpec, may_have_lost: bool
) -> DataFrame:
    sent_keys = get_valid_messages(results, RESULT_TOPICS).select(
        spec.key, F.lit(True).alias("was_sent")
    )
    is_closed = F.col("is_closed")
    was_sent = F.isnotnull("was_sent")
    is_timed_out = (
        F.unix_micros(F.current_timestamp()) - F.unix_micros("last_ts") > spec.ttl_us
    )
    action = (
        F.when(was_sent & ~is_closed, MARK_CLOSED)
        .when(~was_sent & is_closed & F.lit(may_have_lost), RESEND)
        .when(~was_sent & ~is_closed & is_timed_out, EXPIRE)
    )
    status = F.when(is_closed & (F.col("seen") == spec.all_types), COMPLETE).otherwise(
        EXPIRED
    )
    return (
        states.join(sent_keys.distinct(), spec.key, "left")
        .select(
            spec.key,
            action.alias("action"),
            status.alias("status"),
            *spec.slots,
            "seen",
            "last_ts",
            F.current_timestamp().alias("acted_at"),
        )
        .filter(F.isnotnull("action"))
    )
