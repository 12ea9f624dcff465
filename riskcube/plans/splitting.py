"""Train/test splits and their CSV exports for the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.metrics import is_binary
from riskcube.functions.sql import quoted, text
from riskcube.operators.classes import SEED, TEST_SHARE, stratified_split
from riskcube.operators.cleaning import null_non_finite
from riskcube.operators.star import stack
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import CORE_FEATURES, FEATURES, LABEL
from riskcube.schema import require_columns
from riskcube.sources.storage import Folder

SPLITS = ("train", "test")
MODEL_FEATURES = {"lr": CORE_FEATURES, "rf": FEATURES}


def get_train_test_rows(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a DataFrame with a ``split`` column."""
    train_df, test_df = (
        split_df.filter(f"split = {text(split)}").drop("split") for split in SPLITS
    )
    return train_df, test_df


def split_by_holdout(study: DataFrame) -> DataFrame:
    """Add a ``split`` column to a pre-split study, derived from its ``holdout`` flag."""
    require_columns(study.columns, ["holdout"], "the study")
    return null_non_finite(study).withColumn(
        "split", F.expr("if(holdout, 'test', 'train')")
    )


def build_split_exports(
    split_df: DataFrame, columns: Sequence[str], suffix: str = ""
) -> dict[str, DataFrame]:
    """Select ``columns`` from the train and test sets, keyed as ``train<suffix>`` and ``test<suffix>``."""
    require_columns(split_df.columns, ["split", *columns])
    subsets = zip(SPLITS, get_train_test_rows(split_df))
    return {
        split + suffix: df.selectExpr(*map(quoted, columns)) for split, df in subsets
    }


def build_model_exports(
    split_df: DataFrame, model_name: str, target: str = LABEL
) -> dict[str, DataFrame]:
    """Call :func:`build_split_exports` with one model's features, followed by the target."""
    features = [name for name in MODEL_FEATURES[model_name] if name != target]
    return build_split_exports(split_df, [*features, target], f"_{model_name}")


def export_model_files(split_df: DataFrame, out: Folder, model_name: str) -> DataFrame:
    """Write one model's train and test CSVs, read them back and return their union with a leading ``split``."""
    exports = build_model_exports(split_df, model_name)
    out.write_csvs(exports)
    return stack(
        out.read_csv(name, dict(df.dtypes)).selectExpr(f"{text(split)} AS split", "*")
        for split, (name, df) in zip(SPLITS, exports.items())
    )


def split_warehouse(
    warehouse: Warehouse,
    out: Folder,
    target: str = LABEL,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Write a stratified train/test split of the denormalized warehouse, and return the stored table.

    Writes the Parquet table ``splits``, partitioned by ``split``, and CSVs with headers: ``train`` and
    ``test`` with all columns, plus the output of :func:`build_model_exports` for both models. Only
    rows labelled 0 or 1 are included; for any other target, all rows where it is not null.
    """
    flat_df = warehouse.flat(allow_empty=False)
    require_columns(flat_df.columns, [*FEATURES, target], "the warehouse")
    labelled_df = flat_df.filter(
        is_binary(target) if target == warehouse.spec.label else F.isnotnull(target)
    )
    id_column, *value_columns = flat_df.columns
    split_df = stratified_split(
        labelled_df, id_column, target, test_fraction, seed
    ).selectExpr(id_column, "split", *value_columns)
    with out.writing() as manifest:
        stored_df = out.write_table("splits", split_df, ["split"])
        exports = build_split_exports(stored_df, flat_df.columns)
        for model_name in MODEL_FEATURES:
            exports |= build_model_exports(stored_df, model_name, target)
        out.write_csvs(exports)
        manifest.update(
            target=target,
            test_share=test_fraction,
            seed=seed,
            types=dict(stored_df.dtypes),
        )
    return stored_df


def read_splits(folder: Folder) -> tuple[DataFrame, str]:
    """Return the table written by :func:`split_warehouse`, with its saved schema, and the stratification target."""
    manifest = folder.require_finished("Split data (run the split job first)")
    return folder.read_table("splits", manifest["types"]), manifest["target"]
