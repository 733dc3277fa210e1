"""Score each incoming message once, using outlier fences and models fitted on failed units."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlife.models.linear import LinearModel
from fleetlife.operators.outliers import find_outliers
from fleetlife.plans.features import feature_name_expr
from fleetlife.plans.lookups import Lookup
from fleetlife.schema import SENSORS, UNIT_CYCLE_KEY
from fleetlife.sources.keyed import APPEND_ONLY, KeyedTables
from fleetlife.streaming.runner import StreamJob, deduplicate_messages

_MESSAGE_COLUMNS = ("message_id", *UNIT_CYCLE_KEY)


class OutlierAlerts(StreamJob):
    """Appends an alert for each value outside the fixed ``fences`` from ``build_fence_lookup``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fences: Lookup,
        sensors: Sequence[str] = SENSORS,
    ) -> None:
        self.tables = KeyedTables(spark, path, alerts=APPEND_ONLY)
        super().__init__(self.tables.folder)
        self.fences = fences
        self.sensors = sensors

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_messages(stream_df.select(*_MESSAGE_COLUMNS, *self.sensors))

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = find_outliers(
            batch_df, self.fences, _MESSAGE_COLUMNS, self.sensors
        ).selectExpr(
            *_MESSAGE_COLUMNS,
            feature_name_expr(self.sensors),
            "x AS value",
            "side",
            "fence",
        )
        self.tables.upsert(batch_id, alerts=alerts_df)

    def read(self) -> DataFrame:
        return self.tables.read("alerts")


class RulScores(StreamJob):
    """Appends each message's ``predicted_rul`` from the linear model saved in ``model_dir``."""

    def __init__(self, spark: SparkSession, path: str, model_dir: str) -> None:
        self.tables = KeyedTables(spark, path, scores=APPEND_ONLY)
        super().__init__(self.tables.folder)
        self.model = LinearModel.load(spark, model_dir)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        scaler = self.model.scaler
        return deduplicate_messages(
            stream_df.select(*_MESSAGE_COLUMNS, *scaler.settings, *scaler.sensors)
        )

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        scores_df = self.model.predict(batch_df, "rul", _MESSAGE_COLUMNS).selectExpr(
            *_MESSAGE_COLUMNS, "if(rul < 0, 0D, rul) AS predicted_rul"
        )
        self.tables.upsert(batch_id, scores=scores_df)

    def read(self) -> DataFrame:
        return self.tables.read("scores")
