"""Step execution and checkpointing, so that an interrupted run can be resumed."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from grantbook.sources.files import SUCCESS_MARKER, Location

log = logging.getLogger(__name__)

RowCounts = dict[str, int]
StepListener = Callable[[str], None]


class StepRunner:
    """Runs job steps and logs their row counts. ``on_step`` is called before each step starts."""

    def __init__(self, on_step: StepListener | None = None):
        self.run_id = uuid.uuid4().hex
        self._on_step = on_step

    def is_finished(self, name: str, output_dir: str) -> bool:
        """Return whether the step has already finished writing ``output_dir``."""
        return False

    def run(
        self, name: str, output_dir: str, step_fn: Callable[[], RowCounts]
    ) -> RowCounts:
        """Run ``step_fn``, which writes ``output_dir``, and return its row counts."""
        if self._on_step:
            self._on_step(name)
        counts = step_fn()
        summary = ", ".join(
            f"{count:,} rows {metric}" for metric, count in counts.items()
        )
        log.info("%s: %s", name, summary or "done")
        return counts


class ResumableStepRunner(StepRunner):
    """Records completed steps in ``checkpoint_dir`` and skips them when the run resumes.

    An unfinished run is resumed if it has the same ``settings`` and none of its ``inputs`` (name
    to fingerprint) has changed; removed inputs are allowed. Otherwise a new run starts.
    A checkpoint is valid only for the run that wrote it, and while the output size is unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        settings: str,
        inputs: dict[str, str],
        on_step: StepListener | None = None,
    ):
        super().__init__(on_step)
        self._spark = spark
        self._folder = checkpoint_dir
        last_run = self._note("run")
        self.resumed = (
            last_run.get("finished") is False
            and last_run["settings"] == settings
            and inputs.items() <= last_run["inputs"].items()
        )
        if self.resumed:
            self._run, self.run_id = last_run, last_run["id"]
            log.info("Resuming run %s", last_run["id"])
        else:
            self._run = {"id": self.run_id, "settings": settings, "inputs": inputs}
            self._leave_note("run", {**self._run, "finished": False})

    def is_finished(self, name: str, output_dir: str) -> bool:
        checkpoint = self._note(name)
        return (
            checkpoint.get("run") == self.run_id
            and Location(self._spark, f"{output_dir}/{SUCCESS_MARKER}").exists()
            and checkpoint["bytes"] == Location(self._spark, output_dir).total_size()
        )

    def run(
        self, name: str, output_dir: str, step_fn: Callable[[], RowCounts]
    ) -> RowCounts:
        if self.is_finished(name, output_dir):
            log.info("%s: already finished", name)
            return self._note(name)["counts"]
        counts = super().run(name, output_dir, step_fn)
        size_bytes = Location(self._spark, output_dir).total_size()
        self._leave_note(
            name, {"run": self.run_id, "bytes": size_bytes, "counts": counts}
        )
        return counts

    def finish(self) -> None:
        """Mark the run as finished, so that the next one starts from the beginning."""
        self._leave_note("run", {**self._run, "finished": True})

    def _file(self, name: str) -> Location:
        return Location(self._spark, f"{self._folder}/{name}.json")

    def _leave_note(self, name: str, checkpoint: dict) -> None:
        self._file(name).write_text(json.dumps(checkpoint))

    def _note(self, name: str) -> dict:
        """Read a checkpoint, returning an empty dict if it is missing or partially written."""
        file = self._file(name)
        try:
            return json.loads(file.read_text()) if file.exists() else {}
        except json.JSONDecodeError:
            return {}
