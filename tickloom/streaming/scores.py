"""Streaming jobs for model monitoring, delayed labelling and online training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tickloom import schemas
from tickloom.functions.prices import direction_label
from tickloom.functions.scores import LOGITS, class_weight, cross_entropy, predict_class
from tickloom.functions.stats import weighted_mean
from tickloom.learning.scoring import with_logits
from tickloom.learning.training import LEARNING_RATE, Learner, Schedule, sharded
from tickloom.operators.bars import BAR_KEYS
from tickloom.operators.labels import (
    emit_close_candidates,
    merge_close_candidates,
    pair_close_candidates,
)
from tickloom.operators.metrics import (
    SCORE_KEYS,
    compute_daily_metrics,
    aggregate_daily_sums,
    live_signals,
    unpack_scores,
)
from tickloom.schemas import (
    BAR_KEY_SCHEMA,
    BYTE,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIME,
    schema,
)
from tickloom.session import cached
from tickloom.sources.checkpoints import (
    Checkpoint,
    latest_checkpoints,
    load_checkpoint,
    save_checkpoint,
)
from tickloom.sources.dataset import read_parquet_stream
from tickloom.sources.tables import DAILY_PARTITIONS, MONTHLY_PARTITIONS
from tickloom.streaming.job import (
    AppendOnlyTable,
    IncrementalAggregateJob,
    PartitionedStateStore,
    StreamJob,
    VersionedTable,
)

SCORE_KEY_SCHEMA = schema(schema(model_name=STRING), BAR_KEY_SCHEMA)
MODEL_DAY_SCHEMA = schema(
    model_name=STRING, score_date=DATE, row_count=LONG, unusable_rows=LONG
)
LABELLED_SCORES_SCHEMA = schema(
    SCORE_KEY_SCHEMA, target=BYTE, prediction=BYTE, **dict.fromkeys(LOGITS, DOUBLE)
)
PENDING_SCORES_SCHEMA = schema(
    SCORE_KEY_SCHEMA, prediction=BYTE, close=DOUBLE, future_close=DOUBLE
)
TRAINING_LOG_SCHEMA = schema(
    epoch=INT,
    first_row=TIME,
    last_row=TIME,
    row_count=LONG,
    accuracy_before=DOUBLE,
    loss_before=DOUBLE,
    loss_after=DOUBLE,
    loss_without_updates=DOUBLE,
)


class ModelMetrics(IncrementalAggregateJob):
    """Computes daily accuracy, weighted loss and the number of unusable outputs per model from a score log.

    Scores are first deduplicated against the `seen` table, so the aggregate only needs a few sums per model and day.
    """

    input_schema = schemas.SCORES_SCHEMA
    partial_schema = schema(MODEL_DAY_SCHEMA, correct=LONG, loss=DOUBLE, weight=DOUBLE)
    result_schema = schema(MODEL_DAY_SCHEMA, accuracy=DOUBLE, weighted_loss=DOUBLE)
    keys = ("model_name", "score_date")
    partitions = MONTHLY_PARTITIONS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.seen = AppendOnlyTable(
            spark, f"{folder}/seen", LABELLED_SCORES_SCHEMA, partitions=DAILY_PARTITIONS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(unpack_scores(batch.where(col("target").isNotNull()))) as scores_df:
            days = self.seen.append_unseen(
                scores_df, SCORE_KEYS, self.seen.table.periods_of(scores_df), batch_id
            )
        super().process(self.seen.read(days, batch_id), batch_id)

    def reduce(self, batch: DataFrame) -> DataFrame:
        return aggregate_daily_sums(batch)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return compute_daily_metrics(partials_df)


class DelayedLabels(StreamJob):
    """Appends each live score with its ground-truth label, once its bar and the bar five seconds later have arrived.

    The input is the union of scores and bars built by `feed`. Either side may arrive first, with any delay.
    """

    input_schema = schema(schemas.SCORES_SCHEMA, close=DOUBLE)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.waiting = PartitionedStateStore(
            spark, f"{folder}/waiting", PENDING_SCORES_SCHEMA
        )
        self.labelled = AppendOnlyTable(
            spark, f"{folder}/table", schema(PENDING_SCORES_SCHEMA, target=BYTE)
        )

    @staticmethod
    def feed(scores_df: DataFrame, bars_df: DataFrame) -> DataFrame:
        """Union scores and bars into a single stream."""
        return scores_df.unionByName(
            bars_df.select(*BAR_KEYS, "close"), allowMissingColumns=True
        )

    def watch(self, folder: str, bar_folder: str) -> DataFrame:
        """Return a single stream of the scores in `folder` and the bars in `bar_folder`."""
        scores_df = read_parquet_stream(self.spark, folder, schemas.SCORES_SCHEMA)
        return self.feed(
            scores_df, read_parquet_stream(self.spark, bar_folder, schemas.BARS_SCHEMA)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming_df = live_signals(batch).unionByName(
            merge_close_candidates(emit_close_candidates(batch)),
            allowMissingColumns=True,
        )
        if hours := self.waiting.add(incoming_df, batch_id):
            state_df = self.waiting.written_by(hours, batch_id, batch.sparkSession)
            signals_df = state_df.select(*SCORE_KEYS, "prediction").dropna().distinct()
            labelled_df = signals_df.join(
                pair_close_candidates(state_df), BAR_KEYS
            ).withColumn("target", direction_label())
            self.labelled.append_unseen(labelled_df, SCORE_KEYS, hours, batch_id)

    def read(self) -> DataFrame:
        return self.labelled.read()


class OnlineTraining(StreamJob):
    """Fine-tunes a saved network on each micro-batch of labelled rows, saving one checkpoint per batch.

    The result has one row per batch. `loss_before` and `accuracy_before` come from the network before it was
    trained on the batch, so they are out-of-sample estimates. `loss_without_updates` is the original network's loss.
    """

    input_schema = schemas.TRAINING_TABLE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        learning_rate: float = LEARNING_RATE / 10,
        schedule: Schedule = Schedule(),
    ) -> None:
        super().__init__(spark, folder)
        self.original = load_checkpoint(spark, model_path)
        self.learning_rate = learning_rate
        self.schedule = schedule
        self.checkpoint_path = f"{folder}/checkpoints"
        self.log = VersionedTable(spark, f"{folder}/log", TRAINING_LOG_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        epoch = self.original.epoch + batch_id + 1
        (checkpoint,) = latest_checkpoints(
            self.spark, self.checkpoint_path, before=epoch
        ) or [self.original]
        learner = Learner.starting_from(
            checkpoint.network, learning_rate=self.learning_rate, freeze_statistics=True
        )
        with sharded(batch, self.schedule) as shards:
            (learner,) = shards.train_epoch([learner], epoch)
        save_checkpoint(
            self.spark, self.checkpoint_path, Checkpoint(epoch, learner.network)
        )

        scored_df, model_logits = with_logits(
            batch, [checkpoint.network, learner.network, self.original.network]
        )
        metrics_df = scored_df.agg(
            lit(epoch),
            F.min("datetime"),
            F.max("datetime"),
            count("*"),
            avg((predict_class(model_logits[0]) == col("target")).cast("int")),
            *[
                weighted_mean(cross_entropy(logits), class_weight())
                for logits in model_logits
            ],
        )
        self.log.write(metrics_df.toDF(*TRAINING_LOG_SCHEMA.names), batch_id)

    def read(self) -> DataFrame:
        return self.log.history().drop("batch")
