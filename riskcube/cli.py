"""Find and predict high-risk groups in health surveys. Each command runs one job."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from riskcube.functions.metrics import DEFAULT_THRESHOLD
from riskcube.ml.models import (
    FOREST_BINS,
    FOREST_DEPTH,
    FOREST_TRAINING_ROWS,
    FOREST_TREES,
    MODEL_TYPES,
    load_models,
)
from riskcube.operators.classes import SEED, TEST_SHARE
from riskcube.operators.cleaning import HIGH_QUANTILE, LOW_QUANTILE
from riskcube.operators.star import audit
from riskcube.plans.cleaning import NO_CLEANING, RECORD_ID, CleaningConfig, clean_survey
from riskcube.plans.comparison import GROUP_SUPPORT, TopGroupsConfig, compare_with_model
from riskcube.plans.cubes import (
    CUBE_TABLE,
    MIN_SUPPORT,
    TOP_COUNT,
    RefreshableCube,
    save_cube,
)
from riskcube.plans.exploration import explore_survey
from riskcube.plans.intake import assess_forms
from riskcube.plans.loading import (
    check_deliveries,
    load_deliveries,
    load_survey,
    scan_deliveries,
)
from riskcube.plans.merging import merge_updates
from riskcube.plans.model_input import (
    SURVEY_ROLES,
    export_prepared_files,
    prepare_survey,
)
from riskcube.plans.monitoring import calibrate_logged_scores, intake_drift
from riskcube.plans.rebuild import RebuildPipeline
from riskcube.plans.splitting import (
    read_splits,
    split_by_holdout,
    split_warehouse,
    get_train_test_rows,
)
from riskcube.plans.training import (
    ModelOptions,
    evaluate_models,
    score_warehouse,
    train_models,
)
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import COMPARISON_DIMENSIONS, CUBE_DIMENSIONS, LABEL
from riskcube.runtime import build_session
from riskcube.schema import ColumnRoles
from riskcube.sources.storage import Folder
from riskcube.sources.tables import TABLE_TYPES
from riskcube.streaming.intake import start_assessment_stream
from riskcube.streaming.monitoring import (
    start_intake_report_stream,
    start_score_report_stream,
)
from riskcube.streaming.runner import FILES_PER_BATCH, await_all, read_parquet_stream
from riskcube.streaming.survey import (
    COMPACT_SHARE,
    start_cleaning_stream,
    start_cube_stream,
    start_warehouse_merge_stream,
    compute_warehouse_bounds,
)

Args = argparse.Namespace
Option = tuple[str, dict[str, Any]]
Job = Callable[[Args], DataFrame | None]

MAX_DISPLAY_ROWS = 50

_COMMAND_REGISTRY: dict[str, tuple[Job, Sequence[Option]]] = {}


class _PathArg(str):
    """A path argument that is converted to a :class:`Folder` once the Spark session exists."""


def _command(name: str, *options: Option) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMAND_REGISTRY[name] = job, options
        return job

    return register


def _path_option(flag: str, help_text: str, required: bool = True) -> Option:
    return flag, {
        "type": _PathArg,
        "required": required,
        "metavar": "PATH",
        "help": help_text,
    }


def _value_option(
    flag: str, arg_type: Callable[[str], Any], default: Any, help_text: str
) -> Option:
    return flag, {
        "type": arg_type,
        "default": default,
        "help": f"{help_text} (default: %(default)s)",
    }


def _flag_option(flag: str, help_text: str) -> Option:
    return flag, {"action": "store_true", "help": help_text}


def _names(listed: str) -> list[str]:
    return listed.lower().replace(",", " ").split()


WAREHOUSE_OPTION = _path_option("--warehouse", "folder of the warehouse")
MODELS_OPTION = _path_option("--models", "folder of the saved models")
OUT_OPTION = _path_option("--out", "folder for the results")
DELIVERIES_OPTION = _path_option(
    "--deliveries", "a CSV file, a folder of them, or a .parquet table of their lines"
)
FORMS_OPTION = _path_option("--forms", "Parquet table of intake forms")
UPDATES_OPTION = _path_option("--updates", "Parquet table of new answer sets")
SURVEY_OPTIONS = (
    _path_option("--survey", "the staged survey as a Parquet table", required=False),
    _path_option(
        "--deliveries", "the survey as delivered CSV files instead", required=False
    ),
)
SPLIT_INPUT_OPTIONS = (
    _path_option("--splits", "folder written by the split command", required=False),
    _path_option(
        "--study", "a Parquet table with a holdout column instead", required=False
    ),
)
CLIPPING_OPTIONS = (
    _flag_option("--no-clip", "leave outliers in the measures"),
    _value_option("--low-quantile", float, LOW_QUANTILE, "lower clipping bound"),
    _value_option("--high-quantile", float, HIGH_QUANTILE, "upper clipping bound"),
)
CLEANING_OPTIONS = (
    _flag_option("--no-clean", "neither clip outliers nor drop incomplete rows"),
    *CLIPPING_OPTIONS,
)
CUBE = (
    _value_option(
        "--dims", _names, ",".join(CUBE_DIMENSIONS), "comma-separated dimensions"
    ),
    _value_option("--min-support", int, MIN_SUPPORT, "fewest rows in a cell"),
)
TOP_OPTION = _value_option(
    "--top", int, TOP_COUNT, "how many of the highest-risk cells to report"
)
SEED_OPTION = _value_option("--seed", int, SEED, "seed of the random draws")
TEST_SHARE_OPTION = _value_option(
    "--test-share", float, TEST_SHARE, "share of rows held out for testing"
)
COLUMN_ROLE_OPTIONS = (
    _value_option(
        "--id-column", str.lower, SURVEY_ROLES.id_column, "column that names a row"
    ),
    _value_option("--label", str.lower, SURVEY_ROLES.label, "column to predict"),
    _value_option(
        "--measures",
        _names,
        ",".join(SURVEY_ROLES.measures),
        "comma-separated features to clip and scale",
    ),
    _value_option(
        "--codes",
        _names,
        ",".join(SURVEY_ROLES.codes),
        "comma-separated features to leave as they are",
    ),
)
TRAINING_OPTIONS = (
    _value_option("--trees", int, FOREST_TREES, "trees in the forest"),
    _value_option(
        "--max-depth", int, FOREST_DEPTH, "depth limit of a tree, at most 30"
    ),
    _value_option("--min-leaf-rows", int, 1, "fewest rows in a leaf"),
    _value_option("--max-bins", int, FOREST_BINS, "most split points per feature"),
    _value_option(
        "--max-training-rows",
        int,
        FOREST_TRAINING_ROWS,
        "size of the sample that the trees grow on",
    ),
    _flag_option("--no-class-weights", "don't balance the classes"),
    SEED_OPTION,
)
STREAM_OPTIONS = (
    _path_option("--inbox", "folder in which Parquet files arrive"),
    _value_option("--files-per-batch", int, FILES_PER_BATCH, "most files in one batch"),
    _value_option(
        "--interval",
        str,
        None,
        "time between batches, such as '1 minute'; without it, stop when caught up",
    ),
)


def _require_exactly_one(args: Args, first: str, second: str) -> None:
    if (getattr(args, first) is None) == (getattr(args, second) is None):
        raise ValueError(f"Give either --{first} or --{second}")


def _build_cleaning_config(args: Args) -> CleaningConfig:
    if getattr(args, "no_clean", False):
        return NO_CLEANING
    return CleaningConfig(
        clip=not args.no_clip, low=args.low_quantile, high=args.high_quantile
    )


def _read_survey(args: Args) -> DataFrame:
    _require_exactly_one(args, "survey", "deliveries")
    if args.survey:
        return args.survey.as_parquet()
    return scan_deliveries(args.deliveries, args.out).withColumnRenamed(
        "row_id", RECORD_ID
    )


def _read_split_input(args: Args) -> tuple[DataFrame, str]:
    _require_exactly_one(args, "splits", "study")
    return (
        read_splits(args.splits)
        if args.splits
        else (split_by_holdout(args.study.as_parquet()), LABEL)
    )


def _build_model_options(args: Args) -> ModelOptions:
    weight_options = {"balanced": not args.no_class_weights}
    forest_params = (
        "trees",
        "max_depth",
        "min_leaf_rows",
        "max_bins",
        "max_training_rows",
        "seed",
    )
    return {
        "lr": weight_options,
        "rf": weight_options | {name: getattr(args, name) for name in forest_params},
    }


def _read_input_stream(args: Args, table_name: str) -> DataFrame:
    return read_parquet_stream(
        args.inbox, TABLE_TYPES[table_name], args.files_per_batch
    )


@_command("check-deliveries", DELIVERIES_OPTION, OUT_OPTION)
def _check_deliveries(args: Args) -> DataFrame:
    """Validate the delivered files and report the results, rejected files first."""
    return args.out.write_table(
        "delivery_report", check_deliveries(args.deliveries)
    ).orderBy("accepted", "file_id")


@_command("explore", *SURVEY_OPTIONS, OUT_OPTION)
def _explore(args: Args) -> DataFrame:
    """Profile the raw survey."""
    return explore_survey(_read_survey(args), args.out)["column_summary"].orderBy(
        "distinct_values", "column_name"
    )


@_command("clean", *SURVEY_OPTIONS, OUT_OPTION, *CLIPPING_OPTIONS)
def _clean(args: Args) -> None:
    """Cast column types, clip outliers, drop incomplete rows and write the cleaned survey."""
    clean_survey(_read_survey(args), args.out, _build_cleaning_config(args))


@_command("load", *SURVEY_OPTIONS, WAREHOUSE_OPTION, *CLEANING_OPTIONS)
def _load(args: Args) -> None:
    """Rebuild the warehouse."""
    _require_exactly_one(args, "survey", "deliveries")
    if args.survey:
        load_survey(
            args.survey.as_parquet(),
            Warehouse(args.warehouse),
            _build_cleaning_config(args),
        )
    else:
        load_deliveries(
            args.deliveries, Warehouse(args.warehouse), _build_cleaning_config(args)
        )


@_command("audit", WAREHOUSE_OPTION)
def _audit(args: Args) -> DataFrame:
    """Audit key integrity in the warehouse."""
    return audit(Warehouse(args.warehouse).read()).orderBy("table_name")


@_command("merge", WAREHOUSE_OPTION, UPDATES_OPTION)
def _merge(args: Args) -> None:
    """Upsert new and corrected survey responses into the warehouse."""
    merge_updates(args.updates.as_parquet(), Warehouse(args.warehouse), args.warehouse)


@_command("compact", WAREHOUSE_OPTION)
def _compact(args: Args) -> None:
    """Compact the warehouse's incremental merges into full tables and list the superseded versions."""
    warehouse = Warehouse(args.warehouse)
    warehouse.compact()
    for version in warehouse.superseded():
        print(f"Superseded: {version.folder}")


@_command(
    "cube",
    WAREHOUSE_OPTION,
    _path_option(
        "--out", "folder for the cube (default: the warehouse)", required=False
    ),
    *CUBE,
    TOP_OPTION,
    _value_option("--table", str, CUBE_TABLE, "name of the saved table"),
)
def _cube(args: Args) -> DataFrame:
    """Save the iceberg cube of diabetes rates and show its top cells."""
    out_dir = args.out or args.warehouse
    _, top_cells = save_cube(
        Warehouse(args.warehouse),
        out_dir,
        args.dims,
        args.min_support,
        args.top,
        args.table,
    )
    return top_cells


@_command("refresh-cube", WAREHOUSE_OPTION, UPDATES_OPTION, OUT_OPTION, *CUBE)
def _refresh_cube(args: Args) -> None:
    """Apply updates to the cube in --out. The first run initializes it from the warehouse and the cube options."""
    cube = RefreshableCube(args.out)
    if not cube.exists():
        cube.save(Warehouse(args.warehouse), args.dims, args.min_support)
    cube.refresh(args.updates.as_parquet())


@_command(
    "split",
    WAREHOUSE_OPTION,
    OUT_OPTION,
    _value_option("--target", str.lower, LABEL, "column to stratify by"),
    TEST_SHARE_OPTION,
    SEED_OPTION,
)
def _split(args: Args) -> DataFrame:
    """Write training and test files from the warehouse."""
    split_df = split_warehouse(
        Warehouse(args.warehouse), args.out, args.target, args.test_share, args.seed
    )
    return split_df.groupBy("split", args.target).count().orderBy("split", args.target)


@_command(
    "prepare",
    *SURVEY_OPTIONS,
    OUT_OPTION,
    *COLUMN_ROLE_OPTIONS,
    *CLIPPING_OPTIONS,
    TEST_SHARE_OPTION,
    SEED_OPTION,
)
def _prepare(args: Args) -> None:
    """Build scaled train and test feature vectors from the raw survey, or any table with custom column roles."""
    roles = ColumnRoles(
        args.id_column, args.label, tuple(args.measures), tuple(args.codes)
    )
    prepared_df = prepare_survey(
        _read_survey(args),
        args.out,
        roles,
        _build_cleaning_config(args),
        args.test_share,
        args.seed,
    ).rows
    args.out.write_table(
        "model_input",
        prepared_df.select(roles.id_column, roles.label, "features", "split"),
        ["split"],
    )


@_command("export", *SPLIT_INPUT_OPTIONS, OUT_OPTION)
def _export(args: Args) -> DataFrame:
    """Write preprocessed training and test files for both models."""
    split_df, target = _read_split_input(args)
    return export_prepared_files(split_df, args.out, target).orderBy("measure", "stage")


@_command("train", *SPLIT_INPUT_OPTIONS, MODELS_OPTION, *TRAINING_OPTIONS)
def _train(args: Args) -> DataFrame:
    """Fit, save and evaluate both models, and tune their thresholds."""
    split_df, target = _read_split_input(args)
    return train_models(
        split_df, args.models, label=target, options=_build_model_options(args)
    )


@_command("evaluate", *SPLIT_INPUT_OPTIONS, MODELS_OPTION, OUT_OPTION)
def _evaluate(args: Args) -> DataFrame:
    """Write the full evaluation report for the saved models."""
    split_df, target = _read_split_input(args)
    _, test_df = get_train_test_rows(split_df)
    return evaluate_models(load_models(args.models), test_df, args.out, target)[
        "metrics"
    ].orderBy("metric", "model_name")


@_command(
    "compare",
    WAREHOUSE_OPTION,
    *SPLIT_INPUT_OPTIONS,
    MODELS_OPTION,
    OUT_OPTION,
    _value_option(
        "--dims", _names, ",".join(COMPARISON_DIMENSIONS), "comma-separated dimensions"
    ),
    _value_option("--min-support", int, GROUP_SUPPORT, "fewest rows in a group"),
    TOP_OPTION,
    (
        "--model",
        {
            "choices": list(MODEL_TYPES),
            "default": "rf",
            "help": "which saved model (default: rf)",
        },
    ),
    _value_option(
        "--threshold",
        float,
        DEFAULT_THRESHOLD,
        "probability from which a row is predicted 1",
    ),
)
def _compare(args: Args) -> DataFrame:
    """Compare the highest-risk groups with a saved model's predictions."""
    split_df, _ = _read_split_input(args)
    _, test_df = get_train_test_rows(split_df)
    warehouse = Warehouse(args.warehouse)
    groups_config = TopGroupsConfig(args.dims, args.min_support, args.top)
    return compare_with_model(
        warehouse,
        test_df,
        args.models,
        args.out,
        args.model,
        groups_config,
        args.threshold,
    )


@_command("score", WAREHOUSE_OPTION, MODELS_OPTION, OUT_OPTION)
def _score(args: Args) -> None:
    """Score every patient in the warehouse with both saved models."""
    score_warehouse(Warehouse(args.warehouse), args.models, args.out)


@_command("assess", FORMS_OPTION, MODELS_OPTION, OUT_OPTION)
def _assess(args: Args) -> DataFrame:
    """Score a table of intake forms and explain the results."""
    return (
        assess_forms(args.forms.as_parquet(), args.models, args.out)
        .groupBy("at_risk")
        .count()
    )


@_command(
    "calibrate", _path_option("--scores", "Parquet table of logged scores"), OUT_OPTION
)
def _calibrate(args: Args) -> DataFrame:
    """Write a calibration table that maps each model's logged scores to observed rates."""
    return calibrate_logged_scores(args.scores.as_parquet(), args.out).orderBy(
        "model_name", "band_no"
    )


@_command("drift", FORMS_OPTION, *SPLIT_INPUT_OPTIONS, OUT_OPTION)
def _drift(args: Args) -> DataFrame:
    """Show the sites and features with the largest drift between intake forms and training data."""
    split_df, target = _read_split_input(args)
    train_df, _ = get_train_test_rows(split_df)
    drift_df = args.out.write_table(
        "intake_drift", intake_drift(args.forms.as_parquet(), train_df, target)
    )
    return drift_df.orderBy("max_gap", ascending=False)


@_command(
    "rebuild",
    DELIVERIES_OPTION,
    OUT_OPTION,
    *CLEANING_OPTIONS,
    *TRAINING_OPTIONS,
    _flag_option("--from-scratch", "don't resume a stopped run"),
)
def _rebuild(args: Args) -> DataFrame:
    """Run load, cube, split and train in order, resuming any interrupted run."""
    pipeline = RebuildPipeline(
        args.deliveries,
        args.out,
        _build_cleaning_config(args),
        _build_model_options(args),
    )
    pipeline.run(resume=not args.from_scratch)
    return pipeline.summary()


@_command("stream-clean", *STREAM_OPTIONS, WAREHOUSE_OPTION, OUT_OPTION)
def _stream_clean(args: Args) -> None:
    """Clean streaming survey rows using clipping bounds fitted on the warehouse when the stream first started."""
    if not (args.out / "bounds.json").exists():
        args.out.write_json(
            "bounds", compute_warehouse_bounds(Warehouse(args.warehouse))
        )
    await_all(
        start_cleaning_stream(
            _read_input_stream(args, "survey_raw"),
            args.out.read_json("bounds"),
            args.out,
            args.interval,
        )
    )


@_command("stream-cube", *STREAM_OPTIONS, OUT_OPTION, *CUBE)
def _stream_cube(args: Args) -> None:
    """Incrementally update the iceberg cube from a stream of survey rows."""
    await_all(
        start_cube_stream(
            _read_input_stream(args, "survey_raw"),
            args.out,
            args.dims,
            args.min_support,
            args.interval,
        )
    )


@_command(
    "stream-merge",
    *STREAM_OPTIONS,
    WAREHOUSE_OPTION,
    _value_option(
        "--compact-share",
        float,
        COMPACT_SHARE,
        "share of changed facts at which whole tables are written",
    ),
)
def _stream_merge(args: Args) -> None:
    """Upsert a stream of survey responses into the warehouse."""
    updates_df = _read_input_stream(args, "survey_updates")
    await_all(
        start_warehouse_merge_stream(
            updates_df, Warehouse(args.warehouse), args.interval, args.compact_share
        )
    )


@_command("stream-assess", *STREAM_OPTIONS, MODELS_OPTION, OUT_OPTION)
def _stream_assess(args: Args) -> None:
    """Assess intake forms as they arrive."""
    await_all(
        *start_assessment_stream(
            _read_input_stream(args, "intake_forms"),
            args.models,
            args.out,
            args.interval,
        )
    )


@_command("stream-intake-report", *STREAM_OPTIONS, OUT_OPTION)
def _stream_intake_report(args: Args) -> None:
    """Maintain a daily report of intake forms per site."""
    await_all(
        start_intake_report_stream(
            _read_input_stream(args, "intake_forms"), args.out, args.interval
        )
    )


@_command("stream-score-report", *STREAM_OPTIONS, OUT_OPTION)
def _stream_score_report(args: Args) -> None:
    """Maintain a daily report of each model's metrics from logged scores."""
    await_all(
        start_score_report_stream(
            _read_input_stream(args, "model_scores"), args.out, args.interval
        )
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskcube", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in _COMMAND_REGISTRY.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On missing input or invalid option values, print a one-line error and return exit code 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskcube").setLevel(logging.INFO)
    spark = build_session()
    folders = {
        name: Folder(spark, str(value))
        for name, value in vars(args).items()
        if isinstance(value, _PathArg)
    }
    vars(args).update(folders)
    try:
        report_df = args.job(args)
    except (FileNotFoundError, ValueError) as error:
        print(f"riskcube: {error}", file=sys.stderr)
        return 1
    if report_df is not None:
        report_df.show(getattr(args, "top", MAX_DISPLAY_ROWS), truncate=False)
    return 0
