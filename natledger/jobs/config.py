"""Configuration for the loaders."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields, replace

from natledger.operators.parsing import LENIENT, STRICT, LineFormat

OUTPUTS = ("users", "devices", "search_documents", "cache")


@dataclass(frozen=True)
class LoaderConfig:
    """Settings for how a loader parses lines and which outputs it writes besides connections.

    Attributes:
        dialect, year, zone: see ``LineFormat``.
        register_hosts: match hosts to hotspot names exactly and register new hosts as hotspots.
            If false, match case-insensitively and through aliases, and reject unknown hosts.
        host_from_folder: use the file's folder name as the host instead of the parsed host.
        keep_raw_lines: store the raw log line with each connection.
        hold_back_unfinished: defer a final line with no trailing newline to a later run.
        follow_rotation: in a log tree, also read rotated files (``name.log.1``, ``name.log.2.gz``).
        outputs: the subset of ``OUTPUTS`` that each load updates.
        log_directories: root directories of the log tree.
        files_per_batch: maximum number of files per commit.
        poll_seconds: interval between scans of the tree by a polling loader.
        retry_seconds: initial backoff after a failed poll; doubles with each further failure.
    """

    dialect: str = STRICT
    year: int | None = None
    zone: str = "UTC"
    register_hosts: bool = True
    host_from_folder: bool = False
    keep_raw_lines: bool = True
    hold_back_unfinished: bool = False
    follow_rotation: bool = True
    outputs: tuple[str, ...] = ("users", "search_documents", "cache")
    log_directories: tuple[str, ...] = ()
    files_per_batch: int = 10_000
    poll_seconds: int = 30
    retry_seconds: int = 10

    def __post_init__(self) -> None:
        if unknown := set(self.outputs) - set(OUTPUTS):
            raise ValueError(
                f"unknown outputs {sorted(unknown)}; choose from {OUTPUTS}"
            )
        if self.files_per_batch < 1:
            raise ValueError("files_per_batch must be at least 1")

    @property
    def line_format(self) -> LineFormat:
        return LineFormat(self.dialect, self.year, self.zone)

    def but(self, **changes) -> LoaderConfig:
        return replace(self, **changes)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    def with_json(self, text: str) -> LoaderConfig:
        """Return a copy of this config with overrides from a JSON object applied."""
        overrides = json.loads(text)
        if unknown := set(overrides) - {field.name for field in fields(self)}:
            raise ValueError(f"unknown settings {sorted(unknown)}")
        return self.but(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
        )


BATCH_LOAD = LoaderConfig()
INCREMENTAL_LOAD = LoaderConfig(
    dialect=LENIENT, hold_back_unfinished=True, outputs=("users",)
)
STREAM_LOAD = INCREMENTAL_LOAD.but(
    register_hosts=False, keep_raw_lines=False, outputs=("users", "devices")
)
