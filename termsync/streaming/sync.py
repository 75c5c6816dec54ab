"""Continuous sync: apply comment deletes and inserts as withdrawal versions arrive.

Each micro-batch appends its withdrawal rows to a history log, reconciles only
the (student, term) pairs it touched (with the full history of those pairs, as
every step of the job works within one student), records the run's outputs and
publishes the new comment table, of which it reads and writes only the buckets of the
students it touched. A version is known by the stream's checkpoint and
the batch number together: a replayed batch finds its version already published and
does nothing, while another stream, a new checkpoint or a nightly run may use the same
number without losing anything.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termsync.functions.text import stamp_user
from termsync.plans.config import SyncConfig
from termsync.plans.runs import record_run
from termsync.plans.sync import KEY, apply_changes, reconcile
from termsync.sources.store import RunOutputs, VersionStore
from termsync.sources.tables import SyncTables
from termsync.streaming.withdrawals import W_COLS, EmissionLog


def continuous_sync(stream: DataFrame, identities: DataFrame, levels: DataFrame, store: VersionStore,
                    outputs: RunOutputs, history: EmissionLog, checkpoint: str, user: str,
                    config: SyncConfig | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the continuous sync; ``store`` holds the comment versions it publishes.

    ``history`` must hold the withdrawals that earlier runs have seen, if there were any,
    since the latest version of a withdrawal may have come with them.
    """
    config = config or SyncConfig()
    writer = f"stream {checkpoint}"
    outputs = replace(outputs, writer=writer)
    stamped_user = stamp_user(user, config.user_width)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.published_by(batch_id, writer) is not None:
            return
        history.write(batch.select(*W_COLS), batch_id)
        touched = batch.select(*KEY).distinct()
        students = touched.select("student_id").distinct()
        arrived = history.rows().select(*W_COLS).distinct()
        base = store.current()
        comments = store.read(base, store.buckets_of(students))
        narrowed = SyncTables(arrived.join(touched, KEY, "left_semi"),
                              comments.join(touched, KEY, "left_semi"),
                              identities.join(students, "student_id", "left_semi"),
                              levels.join(students, "student_id", "left_semi"))
        run_ts = datetime.now().replace(microsecond=0)
        totals = record_run(reconcile(narrowed, config), outputs, batch_id, config.job, run_ts,
                            None, base["version"])
        if totals["processed"] > 0:
            changes = outputs.changes(batch_id)
            store.publish_changed(changes, lambda rows: apply_changes(rows, changes, stamped_user, run_ts,
                                                                      config.delete_rules), batch_id, writer)

    sink = (stream.filter(F.col("student_id").isNotNull() & F.col("term_code").isNotNull())
            .writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle))
    if available_now:
        sink = sink.trigger(availableNow=True)
    return sink.start()
