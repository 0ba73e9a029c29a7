"""Analyze per-epoch training logs."""

from functools import partial

from pyspark.sql import DataFrame

from barcast.functions.literals import literal, struct
from barcast.functions.numeric import finite_or_null, is_finite
from barcast.operators.frames import aggregate, with_columns, project
from barcast.operators.keyed import enrich_by_key
from barcast.operators.settings import DEFAULT_SETTINGS
from barcast.schemas import VERSION_KEY
from barcast.session import checkpoint


def find_best_epochs(logs: DataFrame) -> DataFrame:
    """Return each run's earliest epoch with the lowest finite validation loss, or nulls if there is none."""
    metric_exprs = {
        name: finite_or_null(name) for name in ("train_loss", "learning_rate")
    }
    epoch_struct = struct(
        {"val_loss": "val_loss", "epoch_no": "epoch_no", **metric_exprs}
    )
    runs = aggregate(
        logs.distinct(),
        VERSION_KEY,
        n_epochs="count(*)",
        best=f"min({epoch_struct}) FILTER (WHERE {is_finite('val_loss')})",
    )
    best_metrics = {name: f"best.{name}" for name in ("val_loss", *metric_exprs)}
    return project(
        runs, *VERSION_KEY, "n_epochs", best_epoch="best.epoch_no", **best_metrics
    )


def simulate_early_stopping(
    logs: DataFrame,
    patience: int = DEFAULT_SETTINGS["es_patience"],
    min_delta: float = DEFAULT_SETTINGS["es_min_delta"],
    epochs_per_pass: int = 500,
) -> DataFrame:
    """Replay early stopping on each run, returning the stop epoch, epochs saved and best loss with and without it.

    A run stops on a non-finite loss, or after `patience` consecutive epochs that fail to reduce the loss by more than
    `min_delta` relative to the last improving epoch.
    """
    epochs = project(logs, *VERSION_KEY, "epoch_no", "val_loss").distinct()
    stop_epochs = _find_stop_epochs(
        epochs.filter("val_loss IS NOT NULL"),
        _early_stopping_step(patience, min_delta),
        epochs_per_pass,
    )
    return aggregate(
        enrich_by_key(
            epochs,
            VERSION_KEY,
            lambda runs: runs.join(stop_epochs, list(VERSION_KEY), "left"),
        ),
        [*VERSION_KEY, "stop_epoch"],
        n_saved="count_if(epoch_no > stop_epoch)",
        kept_val_loss=f"min(IF(epoch_no > stop_epoch, NULL, {finite_or_null('val_loss')}))",
        best_val_loss=f"min({finite_or_null('val_loss')})",
    )


def _find_stop_epochs(
    epochs: DataFrame, step_expr: str, epochs_per_pass: int
) -> DataFrame:
    """Find each run's stop epoch by folding `step_expr` over its epochs.

    Each step depends on the previous state, so this needs a fold rather than a window function. Each pass collects at
    most `epochs_per_pass` epochs per run; the rare longer run that has not stopped resumes in the next pass.
    """
    pending = with_columns(epochs, state=_early_stopping_state("'inf'", "0", "NULL"))
    stop_epochs = None
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(VERSION_KEY)} ORDER BY epoch_no)"
    )
    while True:
        collected = aggregate(
            with_columns(pending, place=row_number).filter(
                f"place <= {epochs_per_pass}"
            ),
            VERSION_KEY,
            losses="sort_array(collect_list(struct(epoch_no, val_loss)))",
            start="first(state)",
        )
        run_states = checkpoint(
            project(
                collected,
                *VERSION_KEY,
                state=f"aggregate(losses, start, (run, epoch) -> {step_expr})",
                resume_after=f"IF(state.stop IS NULL, get(losses, {epochs_per_pass - 1}).epoch_no, NULL)",
            )
        )
        stopped = project(run_states, *VERSION_KEY, stop_epoch="state.stop").filter(
            "stop_epoch IS NOT NULL"
        )
        stop_epochs = stopped if stop_epochs is None else stop_epochs.union(stopped)
        unfinished = run_states.filter("resume_after IS NOT NULL")
        if unfinished.isEmpty():
            return stop_epochs
        resumed = enrich_by_key(
            epochs, VERSION_KEY, partial(unfinished.join, on=list(VERSION_KEY))
        )
        pending = resumed.filter("epoch_no > resume_after")


def _early_stopping_step(patience: int, min_delta: float) -> str:
    """Return a SQL expression that updates the `run` state with the next `epoch`."""
    stop_epoch_expr = f"IF(run.idle + 1 >= {patience}, epoch.epoch_no, NULL)"
    return f"""CASE WHEN run.stop IS NOT NULL THEN run
        WHEN NOT {is_finite("epoch.val_loss")} THEN {_early_stopping_state("run.mark", "run.idle", "epoch.epoch_no")}
        WHEN epoch.val_loss < run.mark - {literal(float(min_delta))} THEN {_early_stopping_state("epoch.val_loss", "0", "NULL")}
        ELSE {_early_stopping_state("run.mark", "run.idle + 1", stop_epoch_expr)} END"""


def _early_stopping_state(
    best_loss: str, epochs_since_improvement: str, stop_epoch: str
) -> str:
    """Build the state struct: the loss at the last improvement, the number of epochs since, and the stop epoch."""
    return struct(
        {
            "mark": f"double({best_loss})",
            "idle": epochs_since_improvement,
            "stop": f"bigint({stop_epoch})",
        }
    )
