"""Streaming inference with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from foldcast.jobs.models import TrainedModel, score_new_rows
from foldcast.modeling.spec import ModelSpec
from foldcast.operators.joins import join_lookup
from foldcast.sources.scratch import checkpoint_df
from foldcast.sources.tables import Tables
from foldcast.streaming.inbox import start
from foldcast.workspace import Workspace


def start_scoring_stream(
    stream_df: DataFrame,
    spec: ModelSpec,
    tables: Tables,
    workspace: Workspace,
    model_id: int,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a score for each new row of the spec's cohort table; all other tables are static.

    Each micro-batch runs through the batch scoring job, which skips keys that already have a score.
    A key is therefore scored once, even if a batch is replayed, a row is redelivered or the batch
    job ran first. The static tables and existing scores are filtered to the micro-batch's keys
    before they are joined.
    """
    model = TrainedModel(model_id, workspace.models.load(model_id))

    def score_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint_df(batch_df.dropDuplicates(list(spec.keys)))
        keys_df = batch_df.select(*spec.keys)
        filtered_tables = {
            name: join_lookup(tables[name], keys_df, spec.keys, "left_semi")
            for name in {spec.predictions, *spec.features} - {spec.cohorts.tbl}
        }
        batch_tables = tables.replacing({**filtered_tables, spec.cohorts.tbl: batch_df})
        score_new_rows(
            spec, batch_tables, model, workspace.current_scores, among=keys_df
        )

    return start(
        stream_df,
        score_batch,
        workspace.stream(f"scoring_{model_id}"),
        trigger_interval,
    )
