"""Online training from a stream, one model update per logical batch.

A *unit* is one message (or one landed line).  Units are numbered in stream
order; logical batch ``b`` holds units ``b*k .. b*k+k-1``.  Each micro-batch
of the stream is handed to :meth:`OnlineTrainer.process` by ``foreachBatch``:

* the units it carries (plus any units held back from an incomplete batch)
  are numbered after those already consumed;
* every payload is decoded once, into the examples it holds, and the units are
  trained with the distributed SGD operator, starting from the latest
  committed model, so a backlog of many units in one micro-batch gives the
  same versions as one unit per trigger;
* the new model versions (each holding its model and its metric), the
  progress record and any held-back units are committed together under the
  micro-batch's epoch id; a marker file written last makes the commit
  visible.

A replayed epoch that is already committed is skipped, so a restart neither
loses nor retrains a batch, and readers only see committed versions.  One
query writes to a state folder at a time, as with any streaming checkpoint.

A trainer begins at zero or continues a saved model.  What it began with is kept
in its state folder, so a restart continues the same run even if newer models
have been saved elsewhere since.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailpipe.functions import features as fx
from tailpipe.functions.jsoncodec import decode_bytes, decode_text
from tailpipe.operators.models import usable_versions
from tailpipe.operators.positions import add_positions
from tailpipe.operators.sgd import Settings, StartModel, models_after, unit_maps
from tailpipe.schema import FEATURES, FLAG_FEATURES, LABEL, MODEL_VERSION_SCHEMA, NUMERIC_FEATURES
from tailpipe.sources.files import FileStore
from tailpipe.sources.tables import spread

#: What a decoded unit holds besides its place in the stream.
DECODED = ["examples", "n_trained", "n_excluded"]

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("epoch", T.LongType()),
        T.StructField("units_done", T.LongType()),
        T.StructField("next_batch", T.LongType()),
        T.StructField("next_seq", T.LongType()),
        T.StructField("t", T.LongType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class Beginning:
    """The model a run starts from: zero, or a saved version that it continues.

    ``batch`` and ``seq`` are those of the saved version.  Means and scales, if
    both are set, standardise the features and never change.
    """

    model: StartModel = StartModel.zeros(len(FEATURES))
    settings: Settings = Settings()
    means: list[float] | None = None
    scales: list[float] | None = None
    run_id: str | None = None
    batch: int = -1
    seq: int | None = None

    @classmethod
    def saved(cls, versions: DataFrame, run_id: str | None = None) -> "Beginning":
        """The usable version with the highest seq, of one run if it is named; zero if there is none."""
        usable = usable_versions(versions)
        if run_id is not None:
            usable = usable.filter(F.col("run_id") == run_id)
        row = usable.orderBy(F.desc("seq")).first()
        if row is None:
            return cls()
        standardises = row["means"] is not None and row["scales"] is not None
        return cls(
            StartModel(tuple(row["weights"]), row["intercept"], row["t"]),
            Settings(row["eta0"], row["power_t"], row["alpha"]),
            *((row["means"], row["scales"]) if standardises else (None, None)),
            row["run_id"],
            row["batch"],
            row["seq"],
        )

    @classmethod
    def from_json(cls, text: str) -> "Beginning":
        """Read what :meth:`to_json` wrote."""
        values = json.loads(text)
        model = values.pop("model")
        model["weights"] = tuple(model["weights"])
        return cls(StartModel(**model), Settings(**values.pop("settings")), **values)

    def to_json(self) -> str:
        """One line of text, with every number exactly as it is."""
        return json.dumps(asdict(self))


def examples_of(records: Column) -> Column:
    """The features and label of every trainable record in a decoded array, one after the other."""

    def trainable(r: Column) -> Column:
        tests = [fx.is_finite(r[c]) for c in [LABEL, *NUMERIC_FEATURES]] + [r[c].isNotNull() for c in FLAG_FEATURES]
        return F.forall(F.array(*tests), lambda x: x)

    values = F.transform(F.filter(records, trainable), lambda r: F.array(*[r[c].cast("double") for c in [*FEATURES, LABEL]]))
    return F.coalesce(F.flatten(values), F.array().cast("array<double>"))


def decoded_units(units: DataFrame, order: Sequence[str], records: Column) -> DataFrame:
    """Units with the examples that their payloads hold; ``records`` is the decoded array of a unit."""
    found = spread(units.select(*order, records.alias("records")))
    present = F.coalesce(F.size(F.filter("records", lambda r: r.isNotNull())), F.lit(0))
    found = found.select(*order, present.alias("n"), examples_of(F.col("records")).alias("examples"))
    n_trained = (F.size("examples") / (len(FEATURES) + 1)).cast("long")
    return found.select(*order, "examples", n_trained.alias("n_trained"), (F.col("n") - n_trained).alias("n_excluded"))


def committed_folders(fs: FileStore, state_dir: str) -> list[tuple[int, str]]:
    """(commit number, attempt folder) of every finished commit of a trainer, in order.

    A commit folder may hold attempts that crashed before their marker; only
    the attempt named by the marker is read.
    """
    out = []
    commits = f"{state_dir.rstrip('/')}/commits"
    for name in fs.list_names(commits):
        if not name.startswith("commit="):
            continue
        markers = [n for n in fs.list_names(f"{commits}/{name}") if n.startswith("_COMMITTED_")]
        if markers:
            attempt = markers[0].removeprefix("_COMMITTED_")
            out.append((int(name.removeprefix("commit=")), f"{commits}/{name}/attempt={attempt}"))
    return out


def committed_versions(spark: SparkSession, state_dir: str) -> DataFrame:
    """The versions that a trainer has committed so far, also while it runs.

    Commits are only ever added, so a later read has all versions of an
    earlier one.  Empty before the first commit.
    """
    fs = FileStore(spark)
    folders = [f"{folder}/versions" for _, folder in committed_folders(fs, state_dir)]
    folders = [f for f in folders if fs.exists(f"{f}/_SUCCESS")]
    if not folders:
        return spark.createDataFrame([], MODEL_VERSION_SCHEMA)
    return spark.read.schema(MODEL_VERSION_SCHEMA).parquet(*folders)


class OnlineTrainer:
    """Trains one linear model from a stream of units and keeps a versioned model table.

    ``order`` are the unit ordering columns (e.g. topic, partition, offset);
    ``group`` the leading categorical ones and ``key`` the integer one used
    to number units without a global sort.  ``records`` is the decoded array
    of a unit.  ``beginning`` counts only for a new state folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        order: Sequence[str],
        group: Sequence[str],
        key: str,
        records: Column,
        units_per_batch: int = 1,
        beginning: Beginning = Beginning(),
    ):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.order = list(order)
        self.group = list(group)
        self.key = key
        self.records = records
        self.k = int(units_per_batch)
        self.fs = FileStore(spark)
        self.beginning = self._begin(beginning)
        self.run_id = self.beginning.run_id
        # Last committed (commit number, attempt folder, state), kept after
        # each commit so a running stream does not list its commits again.
        self._last: tuple[int, str, dict] | None = None

    # ------------------------------------------------------------ storage

    @property
    def commits(self) -> str:
        return f"{self.state_dir}/commits"

    def _begin(self, beginning: Beginning) -> Beginning:
        """What this state folder's run began with, kept at its first start."""
        kept = f"{self.state_dir}/beginning"
        if not self.fs.exists(kept):
            named = beginning if beginning.run_id else replace(beginning, run_id=str(uuid.uuid4()))
            self.fs.write_text(kept, named.to_json())
        return Beginning.from_json(self.fs.read_text(kept))

    def _state(self):
        if self._last is None:
            committed = committed_folders(self.fs, self.state_dir)
            if not committed:
                first = self.beginning
                next_seq = 0 if first.seq is None else first.seq + 1
                return None, {"units_done": 0, "next_batch": 0, "next_seq": next_seq, "epoch": -1} | asdict(first.model)
            number, folder = committed[-1]
            row = self.spark.read.parquet(f"{folder}/progress").first().asDict()
            self._last = (number, folder, row)
        _, folder, row = self._last
        pending_path = f"{folder}/pending"
        pending = self.spark.read.parquet(pending_path) if self.k > 1 and self.fs.exists(f"{pending_path}/_SUCCESS") else None
        return pending, row

    def versions(self) -> DataFrame:
        """The committed model table: one row per trained batch."""
        committed = committed_folders(self.fs, self.state_dir)
        if not committed:
            raise ValueError("no model version has been committed")
        done = committed_versions(self.spark, self.state_dir)
        # A short last group counts until a later commit trains it in full.
        provisional = f"{committed[-1][1]}/provisional"
        return done.unionByName(self.spark.read.parquet(provisional)) if self.fs.exists(f"{provisional}/_SUCCESS") else done

    # ------------------------------------------------------------ training

    def _decoded(self, batch_df: DataFrame) -> DataFrame:
        """The units of a micro-batch with the examples that they hold."""
        return decoded_units(batch_df, self.order, self.records)

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Train on one micro-batch and commit the versions, unless this epoch is committed already."""
        pending, state = self._state()
        if int(state["epoch"]) >= epoch_id:
            return
        units = self._decoded(batch_df)
        if pending is not None:
            units = pending.unionByName(units)
        units = units.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._train(units, state, epoch_id, final=False)
        finally:
            units.unpersist()

    def flush(self) -> None:
        """Train the held-back incomplete batch at the end of the input.

        Its version is provisional: the messages stay held back, and if more
        arrive, the whole batch is trained from the model before it.
        """
        pending, state = self._state()
        if pending is None or pending.isEmpty():
            return
        self._train(pending, state, int(state["epoch"]), final=True)

    def _train(self, units: DataFrame, state: dict, epoch_id: int, final: bool) -> None:
        done = int(state["units_done"])
        stats = units.agg(F.count(F.lit(1)).alias("n"), F.min(self.key).alias("lo"), F.max(self.key).alias("hi")).first()
        n_units = int(stats["n"])
        numbered = add_positions(
            units,
            key=self.key,
            order=self.order,
            group=self.group,
            counters={"_rank": None},
            stats=(n_units, stats["lo"], stats["hi"]),
            sums={"tau": F.col("n_trained")},
        )
        numbered = numbered.withColumn("_unit", F.col("_rank") + F.lit(done))
        numbered = numbered.withColumn("batch", F.floor(F.col("_unit") / F.lit(self.k)).cast("long"))
        last_unit = done + n_units
        complete_through = last_unit if final else (last_unit // self.k) * self.k
        ready = numbered.filter(F.col("_unit") < F.lit(complete_through))
        held = units if final else numbered.filter(F.col("_unit") >= F.lit(complete_through)).select(*self.order, *DECODED)

        begun = self.beginning
        start = StartModel(tuple(state["weights"]), float(state["intercept"]), int(state["t"]))
        attempt = uuid.uuid4().hex
        number = self._last[0] + 1 if self._last is not None else len(committed_folders(self.fs, self.state_dir))
        commit_dir = f"{self.commits}/commit={number:012d}"
        folder = f"{commit_dir}/attempt={attempt}"
        new_state = dict(state)
        new_state["epoch"] = int(epoch_id)
        if not final:
            new_state["units_done"] = int(complete_through)
            new_state["next_batch"] = int(complete_through // self.k)
        if complete_through > done:
            maps = unit_maps(ready, len(FEATURES), start, begun.settings, begun.means, begun.scales)
            result = models_after(maps, len(FEATURES), start)
            # Versions are numbered from the run's next seq by batch id:
            # increasing in commit order, unique, with gaps at empty batches.
            first_batch = int(state["next_batch"])
            versions = result.select(
                (F.col("batch") - F.lit(first_batch) + F.lit(int(state["next_seq"]))).alias("seq"),
                F.lit(self.run_id).alias("run_id"),
                (F.col("batch") + F.lit(begun.batch + 1)).alias("batch"),
                F.array(*[F.lit(c) for c in FEATURES]).alias("feature_names"),
                "weights",
                "intercept",
                "t",
                F.lit(begun.settings.eta0).alias("eta0"),
                F.lit(begun.settings.power_t).alias("power_t"),
                F.lit(begun.settings.alpha).alias("alpha"),
                _doubles(begun.means).alias("means"),
                _doubles(begun.scales).alias("scales"),
                "n",
                "n_excluded",
                "rmse_before",
                "rmse",
                F.lit(True).alias("committed"),
                F.current_timestamp().alias("committed_at"),
            )
            target = f"{folder}/{'provisional' if final else 'versions'}"
            versions.write.parquet(target)
        if complete_through > done and not final:
            last = self.spark.read.parquet(target).orderBy(F.col("seq").desc()).limit(1).collect()
            new_state["next_seq"] = int(state["next_seq"]) + (new_state["next_batch"] - first_batch)
            if last:
                top = last[0]
                new_state.update(
                    t=int(top["t"]),
                    weights=[float(w) for w in top["weights"]],
                    intercept=float(top["intercept"]),
                )
        if self.k > 1:
            held.write.parquet(f"{folder}/pending")
        progress = self.spark.createDataFrame([tuple(new_state[f.name] for f in PROGRESS_SCHEMA.fields)], PROGRESS_SCHEMA)
        progress.coalesce(1).write.parquet(f"{folder}/progress")
        self.fs.touch(f"{commit_dir}/_COMMITTED_{attempt}")
        self._last = (number, folder, dict(new_state))


def _doubles(values: list[float] | None) -> Column:
    return (F.lit(None) if values is None else F.array(*[F.lit(float(v)) for v in values])).cast("array<double>")


def message_trainer(spark: SparkSession, state_dir: str, units_per_batch: int = 1, beginning: Beginning = Beginning()) -> OnlineTrainer:
    """Trainer over broker frames, units ordered by (topic, partition, offset)."""
    return OnlineTrainer(
        spark,
        state_dir,
        order=["topic", "partition", "offset"],
        group=["topic", "partition"],
        key="offset",
        records=decode_bytes("value"),
        units_per_batch=units_per_batch,
        beginning=beginning,
    )


def line_trainer(spark: SparkSession, state_dir: str, beginning: Beginning = Beginning()) -> OnlineTrainer:
    """Trainer over landed lines of non-zero length, ordered by (file_name, line_no)."""
    return OnlineTrainer(
        spark,
        state_dir,
        order=["file_name", "line_no"],
        group=["file_name"],
        key="line_no",
        records=decode_text("line"),
        beginning=beginning,
    )


def run_trainer(stream: DataFrame, trainer: OnlineTrainer, checkpoint: str, available_now: bool = True):
    """Start the training query; with ``available_now`` run to the end of the input and flush."""
    writer = stream.writeStream.foreachBatch(trainer.process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        trainer.flush()
    return query
