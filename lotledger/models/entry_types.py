"""Impute ledger entry types with a decision tree, using features of each entry and the other legs of its trade."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from lotledger.distributed.joins import lookup_join
from lotledger.functions.assets import is_euro, is_staked
from lotledger.functions.columns import derive, named
from lotledger.functions.money import ratio
from lotledger.functions.times import time_literal
from lotledger.models.training import repartition_deterministically
from lotledger.operators.ledger import deduplicate_entries
from lotledger.schemas import TRADE_KEY
from lotledger.sources.scratch import materialize
from lotledger.sources.store import VersionStore

ENTRY_COLUMNS = ("account_id", "txid", "refid", "time", "asset", "amount", "label")

# All features are low-cardinality integers, so any number of entries aggregates to a small weighted training set.
FEATURES = {
    "direction": "sign(amount)",
    "charged": "sign(fee)",
    "settled": "txid IS NOT NULL",
    "staked": is_staked("asset"),
    "euro": is_euro("asset"),
    "remark": "if(subtype IS NULL, NULL, pmod(xxhash64(subtype), 31))",
    "refid_initial": "ascii(refid) % 31",
    "incoming_legs": "if(incoming > 2, 2, incoming)",
    "outgoing_legs": "if(outgoing > 3, 3, outgoing)",
    "fee_level": "if(fee_rate > 0, greatest(0, least(30, -2 * log2(fee_rate))), NULL)",
}
_MAX_DEPTH = 10


def build_entry_features(ledger_df: DataFrame) -> DataFrame:
    """Return deduplicated entries with the normalized type as `label` and features that do not use any entry's type."""
    entries_df = materialize(deduplicate_entries(ledger_df).drop("aclass", "balance"))
    trade_groups = entries_df.dropna(subset=["txid", "refid"]).groupBy(*TRADE_KEY)
    leg_stats_df = trade_groups.agg(
        *named(
            incoming="count_if(amount > 0)",
            outgoing="count_if(amount < 0)",
            fee_rate=f"max({ratio('fee', 'abs(amount)')})",
        )
    )
    feature_exprs = {
        name: f"coalesce(int({expr}), -2)" for name, expr in FEATURES.items()
    }
    return derive(
        lookup_join(entries_df, leg_stats_df, TRADE_KEY),
        label="lower(trim(type))",
        **feature_exprs,
    ).select(*ENTRY_COLUMNS, *FEATURES)


def fit(entries_df: DataFrame) -> PipelineModel | None:
    """Train a decision tree on the labelled entries, or return None if there are none."""
    weighted_df = materialize(
        entries_df.where("label IS NOT NULL").groupBy("label", *FEATURES).count()
    )
    if weighted_df.isEmpty():
        return None
    # Keeping a class for unseen labels lets the tree train even if only one label occurs.
    indexer = StringIndexer(
        inputCol="label",
        outputCol="target",
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    indexer_model = indexer.fit(weighted_df)
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        DecisionTreeClassifier(
            labelCol="target", weightCol="count", maxDepth=_MAX_DEPTH, seed=0
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer_model.labels
        ),
    ]
    return Pipeline(stages=stages).fit(
        indexer_model.transform(repartition_deterministically(weighted_df))
    )


def predict(entries_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each entry with its `predicted` type, which is null if `model` is None."""
    predictions_df = (
        derive(entries_df, predicted="string(NULL)")
        if model is None
        else model.transform(entries_df)
    )
    return predictions_df.select(*ENTRY_COLUMNS, "predicted")


def load_model(spark: SparkSession, model_location: str) -> PipelineModel:
    """Load the latest model saved by `impute_entry_types`."""
    return PipelineModel.load(f"{VersionStore(spark, model_location).current()}/model")


def impute_entry_types(
    ledger_df: DataFrame, training_cutoff: datetime, model_location: str
) -> DataFrame:
    """Train on labelled entries before `training_cutoff`, save the model, and predict the type of all other entries."""
    entries_df = build_entry_features(ledger_df)
    training_filter = f"(label IS NOT NULL AND time < {time_literal(training_cutoff)})"
    model = fit(entries_df.where(training_filter))
    if model is not None:
        with VersionStore(
            ledger_df.sparkSession, model_location
        ).publish() as version_dir:
            model.save(f"{version_dir}/model")
    return predict(entries_df.where(f"{training_filter} IS NOT TRUE"), model)
